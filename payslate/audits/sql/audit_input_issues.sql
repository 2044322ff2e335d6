SELECT bpronro, 'tax_id_without_hyphen' AS issue, ternro, nrodoc AS value
FROM request_employee JOIN tax_id USING (ternro)
WHERE NOT contains(nrodoc, '-')
UNION
SELECT bpronro, 'non_numeric_concept_code', ternro, conccod
FROM request_payslip JOIN detliq USING (cliqnro) JOIN concept USING (concnro) JOIN catalogo USING (concnro)
WHERE number IS NULL AND conccod IS NOT NULL
UNION
SELECT bpronro, 'non_numeric_fund_code', ternro, valor
FROM code_slot
WHERE confnrocol = 26 AND trim(valor, ' ') <> ''
  AND NOT (regexp_full_match(valor, ' *[+-]?\d+ *') AND try_cast(valor AS INTEGER) IS NOT NULL)
