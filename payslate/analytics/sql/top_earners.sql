SELECT empnro, year,
       CAST(row_number() OVER (PARTITION BY empnro, year ORDER BY taxable DESC, ternro) AS INTEGER) AS place,
       ternro, taxable, taxable / sum(taxable) OVER (PARTITION BY empnro, year) AS share
FROM (
    SELECT empnro, CAST(year(month) AS INTEGER) AS year, ternro, CAST(abs(sum(amount)) AS DECIMAL(19, 4)) AS taxable
    FROM dated_payslip JOIN standard_amount USING (cliqnro)
    WHERE empnro IS NOT NULL AND confnrocol = 10
    GROUP BY ALL
)
WHERE taxable > 0
QUALIFY place <= 10
