SELECT bpronro, ternro, cliqnro, codmovper, pronro, empnro, if(codmovper = 0, 0, 1) AS tipodelinea,
       fechadesde, fechahasta
FROM request_payslip JOIN payslip_line USING (cliqnro)
WHERE NOT only_spans
