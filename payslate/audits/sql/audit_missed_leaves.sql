SELECT bpronro, cliqnro, ternro, count(*) AS n_leaves, count(*) FILTER (elfechahasta IS NULL) AS n_open,
       min(elfechadesde) AS first_start, CAST(profecfin - profecini + 1 AS INTEGER) AS period_days
FROM request_payslip JOIN payslip_leave USING (cliqnro, ternro)
WHERE spans
GROUP BY ALL
