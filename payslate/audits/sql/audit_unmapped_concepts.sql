SELECT repnro, concnro,
       CASE WHEN concept.concnro IS NULL THEN 'unknown_concept'
            WHEN number IS NULL THEN 'bad_code'
            ELSE 'no_rule' END AS reason,
       n_rows, n_payslips, amount
FROM (
    SELECT concnro, count(*) AS n_rows, count(DISTINCT cliqnro) AS n_payslips, sum(dlimonto) AS amount,
           unnest([186, 256, 257]) AS repnro
    FROM detliq
    WHERE concnro IS NOT NULL
    GROUP BY concnro
) AS used
LEFT JOIN concept USING (concnro)
WHERE NOT EXISTS (FROM mapping WHERE mapping.repnro = used.repnro AND kind IN ('CO', 'PCO', 'CCO') AND confval = number)
