SELECT tenro, CAST(year(htetdesde) AS INTEGER) AS year, from_estrnro, estrnro AS to_estrnro,
       count(*) AS n_transfers, count(DISTINCT ternro) AS n_persons, avg(days) AS mean_days
FROM (
    SELECT *, lag(estrnro) OVER history AS from_estrnro, htetdesde - lag(htetdesde) OVER history AS days
    FROM (SELECT DISTINCT ternro, tenro, htetdesde, estrnro FROM his_estructura)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW history AS (PARTITION BY ternro, tenro ORDER BY htetdesde, estrnro)
)
WHERE from_estrnro <> estrnro
GROUP BY ALL
