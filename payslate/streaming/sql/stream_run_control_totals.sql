SELECT pronro, count(DISTINCT cliqnro) AS n_payslips, count(*) AS n_details,
       coalesce(sum(dlimonto) FILTER (dlimonto > 0), 0) AS credits,
       coalesce(sum(dlimonto) FILTER (dlimonto < 0), 0) AS debits
FROM cabliq JOIN detliq USING (cliqnro)
WHERE pronro IS NOT NULL
GROUP BY pronro
