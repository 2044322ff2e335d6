-- The four tables after all usable filings. An original row counts as added before any filing, and an added row
-- stays unless a later filing removes it.
WITH
filing AS (
    SELECT DISTINCT * FROM novedad WHERE novfec IS NOT NULL AND novaccion IN ('add', 'remove')
),
detliq AS (
    SELECT cliqnro, concnro, dlimonto, dlicant
    FROM (
        SELECT *, 'add' AS novaccion FROM detliq
        UNION ALL BY NAME
        SELECT * FROM filing WHERE novtabla = 'detliq'
    )
    QUALIFY bool_and(novaccion = 'add') OVER (
        PARTITION BY cliqnro, concnro, dlimonto, dlicant ORDER BY novfec DESC NULLS LAST, novnro DESC)
),
acu_liq AS (
    SELECT cliqnro, acunro, almonto
    FROM (
        SELECT *, 'add' AS novaccion FROM acu_liq
        UNION ALL BY NAME
        SELECT * FROM filing WHERE novtabla = 'acu_liq'
    )
    QUALIFY bool_and(novaccion = 'add') OVER (
        PARTITION BY cliqnro, acunro, almonto ORDER BY novfec DESC NULLS LAST, novnro DESC)
),
emp_lic AS (
    SELECT empleado, elfechadesde, elfechahasta
    FROM (
        SELECT *, 'add' AS novaccion FROM emp_lic
        UNION ALL BY NAME
        SELECT * FROM filing WHERE novtabla = 'emp_lic'
    )
    QUALIFY bool_and(novaccion = 'add') OVER (
        PARTITION BY empleado, elfechadesde, elfechahasta ORDER BY novfec DESC NULLS LAST, novnro DESC)
),
his_estructura AS (
    SELECT ternro, tenro, estrnro, htetdesde, htethasta
    FROM (
        SELECT *, 'add' AS novaccion FROM his_estructura
        UNION ALL BY NAME
        SELECT * FROM filing WHERE novtabla = 'his_estructura'
    )
    QUALIFY bool_and(novaccion = 'add') OVER (
        PARTITION BY ternro, tenro, estrnro, htetdesde, htethasta ORDER BY novfec DESC NULLS LAST, novnro DESC)
),
