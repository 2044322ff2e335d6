WITH RECURSIVE holding AS (
    SELECT DISTINCT ternro, tidnro, upper(regexp_replace(nrodoc, '[^0-9A-Za-z]', '', 'g')) AS number
    FROM ter_doc
    WHERE ternro IS NOT NULL
),
link AS (
    SELECT a.ternro AS one, b.ternro AS other
    FROM holding AS a JOIN holding AS b USING (tidnro, number)
    WHERE ltrim(number, '0') <> ''
),
reach (ternro, origin) AS (
    SELECT ternro, ternro FROM holding
    UNION
    SELECT other, origin FROM reach JOIN link ON one = ternro WHERE origin < other
)
SELECT ternro, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach
GROUP BY ternro
