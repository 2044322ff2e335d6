SELECT empnro, month, count(DISTINCT ternro) AS n_staff, count(DISTINCT ternro) FILTER (away) AS n_absent,
       count(*) FILTER (away) AS leave_days, leave_days / count(*) AS absence_rate
FROM (
    SELECT *,
           EXISTS (FROM emp_lic WHERE empleado = ternro AND day BETWEEN elfechadesde AND coalesce(elfechahasta, day))
               AS away
    FROM (SELECT *, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS day FROM staff)
)
GROUP BY empnro, month
