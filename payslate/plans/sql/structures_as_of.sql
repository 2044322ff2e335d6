SELECT held.*, coalesce(codes, []) AS codes
FROM (
    SELECT bpronro, ternro, tenro, estrnro, count(*) AS n_assignments, min(htetdesde) AS since
    FROM request_employee JOIN assignment USING (ternro)
    WHERE htetdesde <= fecha_hasta AND fecha_hasta <= last_day AND estrnro IS NOT NULL
      AND EXISTS (FROM mapping WHERE mapping.repnro = request_employee.repnro AND kind = 'TE' AND confval = tenro)
    GROUP BY ALL
) AS held
LEFT JOIN (
    SELECT estrnro, list(nrocod ORDER BY nrocod) AS codes FROM structure_code WHERE nrocod IS NOT NULL GROUP BY ALL
) USING (estrnro)
