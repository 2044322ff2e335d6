SELECT cliqnro, concnro, dlimonto, median_amount,
       CAST(quantile_disc(abs(dlimonto - median_amount), 0.5) OVER (PARTITION BY concnro) AS DECIMAL(19, 4)) AS mad
FROM (
    SELECT *, quantile_disc(dlimonto, 0.5) OVER (PARTITION BY concnro) AS median_amount
    FROM detliq
    WHERE concnro IS NOT NULL AND dlimonto IS NOT NULL
)
QUALIFY mad > 0 AND abs(dlimonto - median_amount) > 20 * mad
