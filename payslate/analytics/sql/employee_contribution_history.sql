WITH monthly AS (
    SELECT ternro, month,
           CAST(coalesce(abs(sum(amount) FILTER (confnrocol = 10)), 0) AS DECIMAL(19, 4)) AS taxable,
           CAST(coalesce(abs(sum(amount) FILTER (confnrocol = 28)), 0) AS DECIMAL(19, 4)) AS pension
    FROM dated_payslip LEFT JOIN standard_amount USING (cliqnro)
    GROUP BY ALL
)
SELECT this.ternro, this.month, this.taxable, this.pension,
       CAST(this.taxable - previous.taxable AS DECIMAL(19, 4)) AS taxable_change,
       CAST(sum(this.taxable) OVER so_far AS DECIMAL(19, 4)) AS taxable_ytd,
       CAST(sum(this.pension) OVER so_far AS DECIMAL(19, 4)) AS pension_ytd
FROM monthly AS this
LEFT JOIN monthly AS previous ON previous.ternro = this.ternro AND previous.month = this.month - INTERVAL 1 MONTH
WINDOW so_far AS (PARTITION BY this.ternro, year(this.month) ORDER BY this.month)
