SELECT bpronro, num_linea, ternro, pronro, codmovper, cliqnro FROM declared_line
