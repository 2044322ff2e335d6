WITH owed AS (
    SELECT bpronro, ternro, confnrocol, coalesce(valor, 0) AS amount
    FROM (SELECT bpronro, ternro, unnest([10, 22, 28, 64, 70, 84, 90]) AS confnrocol FROM request_employee)
    LEFT JOIN amount_slot USING (bpronro, ternro, confnrocol)
),
compared AS (
    SELECT bpronro, ternro, confnrocol, amount,
           coalesce(sum(amount) FILTER (codmovper = 0 OR (confnrocol = 10 AND codmovper IS NOT NULL)), 0) AS shown
    FROM owed LEFT JOIN declared_line USING (bpronro, ternro)
    GROUP BY bpronro, ternro, confnrocol, amount
)
SELECT bpronro, confnrocol, sum(amount) AS due, sum(shown) AS declared,
       sum(greatest(shown - amount, 0)) AS overstated, sum(greatest(amount - shown, 0)) AS understated
FROM compared
GROUP BY ALL
