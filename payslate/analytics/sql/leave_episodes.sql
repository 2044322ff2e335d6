WITH leave AS (
    SELECT DISTINCT empleado, elfechadesde, elfechahasta
    FROM emp_lic
    WHERE empleado IS NOT NULL AND elfechadesde <= coalesce(elfechahasta, elfechadesde)
),
-- An episode opens on a start day whose eve no leave covers.
opening AS (
    SELECT DISTINCT empleado, elfechadesde AS episode_start
    FROM leave AS this
    WHERE NOT EXISTS (
        FROM leave AS other
        WHERE other.empleado = this.empleado AND other.elfechadesde < this.elfechadesde
          AND coalesce(other.elfechahasta >= this.elfechadesde - 1, true)
    )
)
SELECT leave.empleado, episode_start, if(count(elfechahasta) = count(*), max(elfechahasta), NULL) AS episode_end,
       CAST(episode_end - episode_start + 1 AS INTEGER) AS n_days, count(*) AS n_leaves
FROM leave ASOF JOIN opening ON leave.empleado = opening.empleado AND elfechadesde >= episode_start
GROUP BY leave.empleado, episode_start
