SELECT empnro, month, count(present) AS headcount, count(*) FILTER (earlier IS NULL) AS joiners,
       count(*) FILTER (present IS NULL) AS leavers, count(*) FILTER (earlier IS NULL AND hired) AS hires
FROM (
    SELECT *, true AS present,
           EXISTS (FROM fases WHERE empleado = ternro AND date_trunc('month', altfec) = month) AS hired
    FROM staff
)
FULL JOIN (SELECT empnro, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, ternro, true AS earlier FROM staff)
    USING (empnro, month, ternro)
WHERE month <= (SELECT max(month) FROM staff)
GROUP BY empnro, month
