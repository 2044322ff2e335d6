WITH pair AS (
    SELECT bpronro AS later,
           lag(bpronro) OVER (PARTITION BY empresa, fecha_desde, fecha_hasta, tipo_pago ORDER BY bpronro) AS earlier
    FROM request
    QUALIFY earlier IS NOT NULL
)
SELECT later AS bpronro, earlier AS previous_bpronro, ternro, confnrocol,
       coalesce(was.valor, 0) AS old_valor, coalesce(now.valor, 0) AS new_valor,
       CAST(new_valor - old_valor AS DECIMAL(19, 4)) AS difference
FROM (FROM pair JOIN amount_slot ON bpronro = earlier) AS was
FULL JOIN (FROM pair JOIN amount_slot ON bpronro = later) AS now USING (later, earlier, ternro, confnrocol)
WHERE old_valor <> new_valor
