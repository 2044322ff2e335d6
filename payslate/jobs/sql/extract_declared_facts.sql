SELECT source, pronro, count(*) AS n_rows, count(DISTINCT cliqnro) AS n_payslips, sum(amount) AS amount
FROM (
    SELECT 'detliq' AS source, cliqnro, dlimonto AS amount FROM detliq
    UNION ALL
    SELECT 'acu_liq', cliqnro, almonto FROM acu_liq
)
JOIN (SELECT DISTINCT cliqnro, pronro FROM request_payslip) USING (cliqnro)
GROUP BY ALL
