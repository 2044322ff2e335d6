SELECT bpronro, confnrocol, kind, source_id, count(*) AS n_values, count(DISTINCT ternro) AS n_employees,
       sum(amount) AS signed_total
FROM request_amount
GROUP BY ALL
