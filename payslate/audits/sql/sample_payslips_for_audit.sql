SELECT cliqnro, empnro, weight, running_total,
       CAST(CAST(floor(running_total) AS HUGEINT) // 50000000
            - CAST(floor(running_total - weight) AS HUGEINT) // 50000000 AS BIGINT) AS hits
FROM (
    SELECT cliqnro, empnro, CAST(coalesce(abs(sum(amount)), 0) AS DECIMAL(19, 4)) AS weight,
           sum(coalesce(abs(sum(amount)), 0)) OVER (PARTITION BY empnro ORDER BY cliqnro) AS running_total
    FROM payslip JOIN standard_amount USING (cliqnro)
    WHERE empnro IS NOT NULL AND confnrocol = 10
    GROUP BY cliqnro, empnro
)
WHERE hits > 0
