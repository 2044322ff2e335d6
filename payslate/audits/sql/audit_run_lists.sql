SELECT bpronro, CAST(token_no AS INTEGER) AS token_no, token, pronro,
       CASE WHEN pronro IS NULL THEN 'not_a_number'
            WHEN token <> CAST(pronro AS VARCHAR) THEN 'untidy'
            WHEN token_no > min(token_no) OVER (PARTITION BY bpronro, token) THEN 'repeated'
            WHEN proceso.pronro IS NULL THEN 'unknown_run'
            WHEN empnro <> empresa THEN 'other_company'
            WHEN profecfin < CAST(fecha_desde AS DATE) OR profecini > CAST(fecha_hasta AS DATE) THEN 'outside_dates'
            ELSE 'ok' END AS verdict,
       coalesce(n_payslips, 0) AS n_payslips
FROM (
    SELECT *, if(regexp_full_match(token, ' *\d{1,18} *'), try_cast(token AS BIGINT), NULL) AS pronro FROM request_token
)
JOIN request USING (bpronro)
LEFT JOIN proceso USING (pronro)
LEFT JOIN (SELECT pronro, count(*) AS n_payslips FROM cabliq GROUP BY ALL) USING (pronro)
