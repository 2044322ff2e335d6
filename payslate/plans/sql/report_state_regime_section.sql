SELECT bpronro, ternro, cliqnro, codmovper, codcareg, tasacotcajprev, rentaimpips, cotizobliginp, rentimpodesah,
       codcaregdesah, tasacotdesah, cotizdesah, cotizfonasa, cotizacctrab, bonleyinp, desccargfam, bonosgobierno
FROM declaration
