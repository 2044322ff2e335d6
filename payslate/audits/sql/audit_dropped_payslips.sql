SELECT bpronro, cliqnro, ternro AS empleado,
       CASE WHEN pronro NOT IN (SELECT pronro FROM proceso) THEN 'no_run'
            WHEN ternro IS NULL THEN 'no_employee'
            WHEN ternro NOT IN (SELECT ternro FROM tercero) THEN 'no_person'
            ELSE 'no_tax_id' END AS reason,
       CAST(coalesce(income, 0) AS DECIMAL(19, 4)) AS taxable
FROM request_payslip
LEFT JOIN (SELECT cliqnro, repnro, sum(amount) AS income FROM fed_amount WHERE confnrocol = 10 GROUP BY ALL)
    USING (cliqnro, repnro)
WHERE cliqnro NOT IN (SELECT cliqnro FROM declared_line)
