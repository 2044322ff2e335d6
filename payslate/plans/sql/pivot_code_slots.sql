SELECT *
FROM (SELECT bpronro, ternro, confnrocol, valor FROM request_employee LEFT JOIN code_slot USING (bpronro, ternro))
PIVOT (max(valor) FOR confnrocol IN (
    11 AS c11, 12 AS c12, 26 AS c26, 37 AS c37, 62 AS c62, 67 AS c67, 75 AS c75, 83 AS c83, 95 AS c95, 96 AS c96,
    99 AS c99, 105 AS c105
))
