WITH established AS (
    SELECT bpronro, count(*) AS n_rows, sum(renta_imp) AS renta_imp, sum(cotizobligafp) AS cotizobligafp,
           sum(aportindem) AS aportindem
    FROM declaration
    GROUP BY bpronro
),
corrected AS (
    SELECT bpronro, count(*) AS n_rows_corrected, coalesce(sum(income), 0) AS renta_imp_corrected,
           coalesce(sum(pension) FILTER (codmovper <> 3), 0) AS cotizobligafp_corrected,
           coalesce(sum(indemnity), 0) AS aportindem_corrected
    FROM identified_line LEFT JOIN run_total USING (bpronro, ternro, pronro)
    GROUP BY bpronro
)
SELECT * FROM established JOIN corrected USING (bpronro)
