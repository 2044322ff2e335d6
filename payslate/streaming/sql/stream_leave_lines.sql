SELECT DISTINCT cliqnro, ternro AS empleado, elfechadesde, elfechahasta, fechadesde, fechahasta
FROM payslip_leave
WHERE touches
