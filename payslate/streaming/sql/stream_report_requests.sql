SELECT bpronro, codmovper, count(*) AS n_rows, count(DISTINCT ternro) AS n_employees,
       sum(rentaimponibleafp) AS rentaimponibleafp_total
FROM declaration
GROUP BY ALL
