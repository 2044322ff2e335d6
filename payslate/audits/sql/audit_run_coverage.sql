SELECT pronro, known, n_payslips, n_employees,
       count(DISTINCT bpronro) FILTER (repnro = 186) AS n_186,
       count(DISTINCT bpronro) FILTER (repnro = 256) AS n_256,
       count(DISTINCT bpronro) FILTER (repnro = 257) AS n_257,
       max(bpronro) AS last_bpronro,
       CASE count(DISTINCT bpronro) WHEN 0 THEN 'undeclared' WHEN 1 THEN 'once' ELSE 'repeated' END AS status
FROM (
    SELECT coalesce(proceso.pronro, cabliq.pronro) AS pronro, count(proceso.pronro) > 0 AS known,
           count(cliqnro) AS n_payslips, count(DISTINCT empleado) AS n_employees
    FROM proceso FULL JOIN cabliq ON proceso.pronro = cabliq.pronro
    GROUP BY 1
)
LEFT JOIN request_token ON token = CAST(pronro AS VARCHAR)
WHERE pronro IS NOT NULL
GROUP BY pronro, known, n_payslips, n_employees
