SELECT window_start, window_start + 27 AS window_end, count(*) AS n_leaves,
       count(*) FILTER (elfechahasta IS NULL) AS n_open,
       CAST(sum(if(elfechahasta >= elfechadesde, elfechahasta - elfechadesde + 1, 0)) AS BIGINT) AS leave_days
FROM (
    SELECT *, CAST(date_trunc('week', elfechadesde) AS DATE) - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM emp_lic WHERE empleado IS NOT NULL AND elfechadesde IS NOT NULL)
)
GROUP BY window_start
