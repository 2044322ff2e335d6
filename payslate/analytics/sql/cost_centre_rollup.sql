SELECT CAST(grouping(empnro) + grouping(code) + grouping(month) AS INTEGER) AS level, empnro, code AS cost_centre,
       month, count(DISTINCT cliqnro) AS n_payslips, count(DISTINCT ternro) AS n_employees,
       coalesce(sum(amount) FILTER (confnrocol = 10), 0) AS taxable,
       coalesce(sum(amount) FILTER (confnrocol IN (29, 71, 98, 102)), 0) AS employer_charges
FROM dated_payslip
LEFT JOIN (SELECT cliqnro, code FROM payslip_code WHERE confnrocol = 105) USING (cliqnro)
LEFT JOIN standard_amount USING (cliqnro)
WHERE empnro IS NOT NULL
GROUP BY ROLLUP (empnro, code, month)
HAVING n_payslips > 0
