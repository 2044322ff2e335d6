SELECT bpronro, num_linea, ternro, empnro, codmovper, reg_pre, renta_imp, rentaimponibleafp, cotizobligafp
FROM declaration
WHERE bpronro = (SELECT max(bpronro) FROM request)
