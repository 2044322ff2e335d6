WITH hired AS (
    SELECT *, (SELECT max(altfec) FROM fases WHERE empleado = ternro AND altfec <= profecfin) AS last_hire
    FROM payslip
    WHERE ternro IS NOT NULL AND profecini <= profecfin
),
judged AS (
    SELECT *, (SELECT max(bajfec) FROM bajas
               WHERE empleado = ternro AND coalesce(altfec <= bajfec, true)
                 AND last_hire <= bajfec AND bajfec < profecini) AS exit_date
    FROM hired
)
SELECT cliqnro, ternro, pronro, if(last_hire IS NULL, 'not_hired', 'after_exit') AS reason, last_hire, exit_date,
       (SELECT coalesce(sum(amount), 0) FROM standard_amount
        WHERE cliqnro = judged.cliqnro AND confnrocol = 10) AS taxable
FROM judged
WHERE last_hire IS NULL OR exit_date IS NOT NULL
