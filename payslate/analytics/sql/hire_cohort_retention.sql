WITH followed AS (
    SELECT ternro, cohort,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM dated_payslip)) + 1)) AS months_after
    FROM (
        SELECT empleado AS ternro, CAST(date_trunc('month', min(altfec)) AS DATE) AS cohort
        FROM fases
        WHERE empleado IS NOT NULL
        GROUP BY empleado
    )
    WHERE cohort >= (SELECT min(month) FROM dated_payslip)
)
SELECT cohort, CAST(months_after AS INTEGER) AS months_after, count(DISTINCT followed.ternro) AS cohort_size,
       count(DISTINCT paid.ternro) AS n_paid, n_paid / cohort_size AS retention
FROM followed
LEFT JOIN dated_payslip AS paid ON paid.ternro = followed.ternro AND month = cohort + INTERVAL (months_after) MONTH
GROUP BY cohort, months_after
