WITH fact_event AS (
    SELECT novtabla, novaccion, novfec, novnro, cliqnro, if(novtabla = 'detliq', concnro, acunro) AS source_id,
           if(novtabla = 'detliq', dlimonto, almonto) AS amount, if(novtabla = 'detliq', dlicant, NULL) AS quantity
    FROM (
        SELECT *, 'detliq' AS novtabla, 'add' AS novaccion FROM detliq
        UNION ALL BY NAME SELECT *, 'acu_liq' AS novtabla, 'add' AS novaccion FROM acu_liq
        UNION ALL BY NAME SELECT DISTINCT * FROM novedad WHERE novfec IS NOT NULL AND novaccion IN ('add', 'remove')
    )
),
-- Each copy of a fact is there from its filing, or from the start, until the next removal of its row.
fact_copy AS (
    SELECT *, min(novfec) FILTER (novaccion = 'remove') OVER (
               PARTITION BY novtabla, cliqnro, source_id, amount, quantity
               ORDER BY novfec DESC NULLS LAST, novnro DESC) AS removed
    FROM fact_event
    QUALIFY novaccion = 'add'
),
feed AS (
    SELECT 'detliq' AS novtabla, concnro AS source_id, repnro, confnrocol, kind
    FROM concept JOIN mapping ON confval = number WHERE kind IN ('CO', 'PCO', 'CCO')
    UNION ALL
    SELECT 'acu_liq', confval, repnro, confnrocol, kind FROM mapping WHERE kind = 'AC'
),
fed_copy AS MATERIALIZED (
    SELECT bpronro, ternro, confnrocol, novfec AS added, removed, if(kind IN ('PCO', 'CCO'), quantity, amount) AS value
    FROM fact_copy JOIN feed USING (novtabla, source_id) JOIN request_payslip USING (cliqnro, repnro)
),
moment AS (
    SELECT bpronro, ternro, confnrocol, valid_from,
           abs(coalesce(sum(value) FILTER ((added < valid_from AND valid_from <= removed) IS NOT FALSE), 0))
               AS old_valor,
           abs(coalesce(sum(value) FILTER ((added <= valid_from AND valid_from < removed) IS NOT FALSE), 0))
               AS new_valor
    FROM (SELECT DISTINCT bpronro, ternro, confnrocol, unnest([added, removed]) AS valid_from FROM fed_copy)
    JOIN fed_copy USING (bpronro, ternro, confnrocol)
    WHERE valid_from IS NOT NULL
    GROUP BY ALL
)
SELECT bpronro, ternro, confnrocol, valid_from,
       lead(valid_from) OVER (PARTITION BY bpronro, ternro, confnrocol ORDER BY valid_from) AS valid_to,
       old_valor, new_valor
FROM moment
WHERE old_valor <> new_valor
