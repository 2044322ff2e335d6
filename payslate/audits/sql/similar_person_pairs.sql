WITH named AS (
    SELECT ternro,
           upper(concat_ws(' ', trim(terape, ' '), nullif(trim(terape2, ' '), ''), trim(ternom, ' '))) AS name
    FROM tercero
    WHERE trim(terape, ' ') <> '' AND trim(ternom, ' ') <> ''
),
-- Two names are within one edit if they agree before and after a gap of at most one character in each.
gapped AS (
    SELECT ternro, name, left(name, place) AS head, substr(name, place + 1 + unnest([0, 1])) AS tail
    FROM (SELECT *, unnest(range(length(name) + 1)) AS place FROM named)
)
SELECT DISTINCT a.ternro AS ternro_a, b.ternro AS ternro_b, if(a.name = b.name, 0, 1) AS distance
FROM gapped AS a JOIN gapped AS b USING (head, tail)
WHERE a.ternro < b.ternro
