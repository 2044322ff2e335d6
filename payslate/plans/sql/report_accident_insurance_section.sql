SELECT bpronro, ternro, cliqnro, codmovper, codmut, rentaimpmut, cotizacctrabmut, sucpagmut FROM declaration
