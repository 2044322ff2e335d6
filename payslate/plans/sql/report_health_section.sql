SELECT bpronro, ternro, cliqnro, codmovper, codinstsal, numfun, rentaimpisapre, monplanisapre, cotizpact,
       cotizobligisapre, cotizadicvolun, montogarantiasaludges
FROM declaration
