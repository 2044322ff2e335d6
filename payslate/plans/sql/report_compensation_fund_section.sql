SELECT bpronro, ternro, cliqnro, codmovper, codccaf, rentaimponibleccaf, credperccaf, descdentccaf, descleasccaf,
       descvidaccaf, otrosdesccaf, cotccafnoisapre, descarfamccaf, otrosdesccaf1, otrosdesccaf2, bonosgobiernoccaf,
       codigosucursalccaf
FROM declaration
