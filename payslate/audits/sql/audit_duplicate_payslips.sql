SELECT cliqnro, min(cliqnro) OVER (PARTITION BY pronro, empleado, content) AS original_cliqnro, pronro, empleado,
       n_details, amount
FROM (
    SELECT cliqnro, pronro, empleado, count(*) AS n_details, CAST(sum(dlimonto) AS DECIMAL(19, 4)) AS amount,
           list_sort(list(CAST((concnro, dlimonto, dlicant) AS VARCHAR))) AS content
    FROM cabliq JOIN detliq USING (cliqnro)
    WHERE pronro IS NOT NULL AND empleado IS NOT NULL
    GROUP BY ALL
)
QUALIFY cliqnro > original_cliqnro
