SELECT bpronro, status, titulo, runs, empresa, fecha_desde, fecha_hasta, tipo_pago, repnro
FROM request_status LEFT JOIN request USING (bpronro)
