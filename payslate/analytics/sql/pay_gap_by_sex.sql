SELECT empnro, month, count(*) FILTER (male) AS n_male, count(*) FILTER (NOT male) AS n_female,
       median(income) FILTER (male) AS median_male, median(income) FILTER (NOT male) AS median_female,
       median_female / median_male AS median_ratio
FROM (
    SELECT empnro, month, ternro, tersex IS NOT DISTINCT FROM -1 AS male, CAST(abs(sum(amount)) AS DOUBLE) AS income
    FROM dated_payslip JOIN tercero USING (ternro) JOIN standard_amount USING (cliqnro)
    WHERE empnro IS NOT NULL AND confnrocol = 10
    GROUP BY ALL
)
WHERE income > 0
GROUP BY empnro, month
