WITH payment AS (
    SELECT bpronro, ternro, kind, named_by, sum(valor) AS paid
    FROM amount_slot
    JOIN (
        SELECT kind, named_by, unnest(slots) AS confnrocol
        FROM (VALUES ('pension', 26, [28, 29, 30]), ('health', 75, [70, 80, 81]),
                     ('compensation_fund', 83, [85, 90]), ('accident', 96, [98])) AS kinds(kind, named_by, slots)
    ) USING (confnrocol)
    GROUP BY ALL
)
SELECT bpronro, kind, upper(rtrim(valor, ' ')) AS institution, count(*) AS n_employees, sum(paid) AS amount
FROM payment LEFT JOIN (SELECT *, confnrocol AS named_by FROM code_slot) USING (bpronro, ternro, named_by)
WHERE paid <> 0
GROUP BY ALL
