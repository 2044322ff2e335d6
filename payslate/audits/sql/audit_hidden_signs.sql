SELECT bpronro, ternro, confnrocol,
       if(avg(CAST(total < 0 AS INTEGER)) OVER (PARTITION BY repnro, confnrocol) > 0.5, -1, 1) AS usual_sign,
       total AS signed_total, abs(total) AS valor
FROM (SELECT bpronro, repnro, ternro, confnrocol, sum(amount) AS total FROM request_amount GROUP BY ALL)
WHERE total <> 0
QUALIFY sign(total) <> usual_sign
