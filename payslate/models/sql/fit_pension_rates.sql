WITH paid AS (
    SELECT cliqnro, code AS fund, abs(sum(amount) FILTER (confnrocol = 27)) AS base,
           abs(sum(amount) FILTER (confnrocol = 28)) AS contribution
    FROM (SELECT cliqnro, code FROM payslip_code WHERE confnrocol = 26 AND code IS NOT NULL)
    JOIN standard_amount USING (cliqnro)
    GROUP BY ALL
)
SELECT fund, count(*) AS n_payslips, min(own_rate) FILTER (2 * base_so_far >= whole_base) AS rate
FROM (
    SELECT fund, contribution / base AS own_rate, sum(base) OVER (PARTITION BY fund) AS whole_base,
           sum(base) OVER (PARTITION BY fund ORDER BY contribution / base) AS base_so_far
    FROM paid
    WHERE base > 0 AND contribution IS NOT NULL
)
GROUP BY fund
