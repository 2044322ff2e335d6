WITH monthly AS (
    SELECT ternro, month, sum(amount) FILTER (confnrocol IN (28, 65)) <> 0 AS contributes
    FROM dated_payslip LEFT JOIN standard_amount USING (cliqnro)
    GROUP BY ALL
),
gap AS (
    SELECT ternro, CAST(lag(month) OVER (PARTITION BY ternro ORDER BY month) + INTERVAL 1 MONTH AS DATE) AS gap_start,
           CAST(month - INTERVAL 1 MONTH AS DATE) AS gap_end
    FROM monthly
    WHERE contributes
)
SELECT *, CAST(date_diff('month', gap_start, gap_end) + 1 AS INTEGER) AS n_months,
       (SELECT CAST(count(*) AS INTEGER)
        FROM monthly
        WHERE monthly.ternro = gap.ternro AND month BETWEEN gap_start AND gap_end) AS n_paid_months
FROM gap
WHERE gap_start <= gap_end
