SELECT bpronro, ternro, confnrocol, count(DISTINCT canonical) AS n_codes, valor AS winner,
       NOT bool_or(assigned AND canonical = upper(rtrim(valor, ' '))) AS constant_won
FROM request_code JOIN code_slot USING (bpronro, ternro, confnrocol)
WHERE code IS NOT NULL
GROUP BY bpronro, ternro, confnrocol, valor
HAVING n_codes > 1
