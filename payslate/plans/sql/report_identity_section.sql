SELECT bpronro, ternro, cliqnro, codmovper, titulo, rut, dv, apellido, apellido2, nombres, sexo, nacionalidad,
       tipo_pago, periodo_desde, periodo_hasta
FROM declaration
