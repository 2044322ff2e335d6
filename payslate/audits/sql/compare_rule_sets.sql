WITH unit AS (
    SELECT pronro, empleado, confnrocol,
           coalesce(abs(sum(amount) FILTER (repnro = 186)), 0) AS base,
           [coalesce(abs(sum(amount) FILTER (repnro = 256)), 0),
            coalesce(abs(sum(amount) FILTER (repnro = 257)), 0)] AS alternatives
    FROM cabliq JOIN fed_amount USING (cliqnro)
    WHERE pronro IS NOT NULL AND empleado IS NOT NULL
    GROUP BY pronro, empleado, confnrocol
)
SELECT repnro, confnrocol, count(*) FILTER (other > base) AS n_raised, count(*) FILTER (other < base) AS n_lowered,
       sum(base) AS base_total, sum(other) AS other_total
FROM (SELECT confnrocol, base, unnest([256, 257]) AS repnro, unnest(alternatives) AS other FROM unit)
GROUP BY repnro, confnrocol
HAVING n_raised + n_lowered > 0
