WITH usable AS (
    SELECT DISTINCT ternro, tenro, estrnro, htetdesde, last_day
    FROM assignment
    WHERE ternro IS NOT NULL AND tenro IS NOT NULL AND estrnro IS NOT NULL AND htetdesde <= last_day
),
-- The winner, or null, on each day on which it can change.
turning_day AS (
    SELECT edge.ternro, edge.tenro, day, first(estrnro ORDER BY htetdesde DESC, estrnro DESC) AS estrnro
    FROM (SELECT DISTINCT ternro, tenro, unnest([htetdesde, last_day + 1]) AS day FROM usable) AS edge
    LEFT JOIN usable ON usable.ternro = edge.ternro AND usable.tenro = edge.tenro AND day BETWEEN htetdesde AND last_day
    GROUP BY ALL
),
changed AS (
    SELECT * FROM turning_day
    QUALIFY estrnro IS DISTINCT FROM lag(estrnro) OVER (PARTITION BY ternro, tenro ORDER BY day)
)
SELECT ternro, tenro, day AS valid_from, lead(day) OVER (PARTITION BY ternro, tenro ORDER BY day) - 1 AS valid_to,
       estrnro
FROM changed
QUALIFY estrnro IS NOT NULL
