SELECT bpronro, ternro, cliqnro, codmovper, codafp, rentaimponibleafp, cotizobligafp, aportesis, cavoluntaafp,
       renimpsustafp, tasapact, aportindem, puestrabpesado, porccotiztrabpesa, cotiztrabpesa
FROM declaration
