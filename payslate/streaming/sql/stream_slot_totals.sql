SELECT pronro, empleado AS ternro, confnrocol, count(*) AS n_values, CAST(abs(sum(amount)) AS DECIMAL(19, 4)) AS valor
FROM cabliq JOIN standard_amount USING (cliqnro)
WHERE pronro IS NOT NULL AND empleado IS NOT NULL
GROUP BY ALL
