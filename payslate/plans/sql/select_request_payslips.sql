SELECT bpronro, cliqnro, pronro, ternro AS empleado FROM request_payslip
