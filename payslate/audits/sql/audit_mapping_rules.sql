SELECT * EXCLUDE (kind),
       CASE WHEN repnro IS NULL OR repnro NOT IN (186, 256, 257) THEN 'other_report'
            WHEN kind IS NULL OR kind NOT IN ('CO', 'PCO', 'CCO', 'AC', 'TE', 'CTE') THEN 'unknown_kind'
            WHEN confnrocol IS NULL THEN 'no_slot'
            WHEN n_copies > 1 THEN 'repeated'
            WHEN n_matches = 0 THEN 'dead'
            ELSE 'ok' END AS verdict
FROM (
    SELECT *,
           CASE WHEN kind IN ('CO', 'PCO', 'CCO')
                    THEN (SELECT count(*) FROM detliq JOIN concept USING (concnro) WHERE number = confval)
                WHEN kind = 'AC' THEN (SELECT count(*) FROM acu_liq WHERE acunro = confval)
                WHEN kind = 'TE' THEN (SELECT count(*) FROM his_estructura WHERE tenro = confval)
           END AS n_matches
    FROM (SELECT *, upper(rtrim(conftipo, ' ')) AS kind, count(*) AS n_copies FROM confrep GROUP BY ALL)
)
