WITH cleaned AS (
    SELECT DISTINCT ternro, nrodoc, replace(replace(replace(nrodoc, '.', ''), ' ', ''), 'k', 'K') AS normalized
    FROM tax_id
    WHERE ternro IS NOT NULL
),
weighed AS (
    SELECT *, reverse(split_part(normalized, '-', 1)) AS digits,
           if(regexp_full_match(normalized, '\d{1,12}-[\dK]'),
              11 - list_sum([try_cast(digits[i + 1] AS INTEGER) * (2 + i % 6) FOR i IN range(12)]) % 11, NULL) AS rest
    FROM cleaned
)
SELECT ternro, nrodoc, normalized,
       CASE rest WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE CAST(rest AS VARCHAR) END AS expected_dv,
       CASE WHEN coalesce(normalized, '') = '' THEN 'missing'
            WHEN NOT contains(normalized, '-') THEN 'no_hyphen'
            WHEN rest IS NULL THEN 'bad_form'
            WHEN normalized[-1] <> expected_dv THEN 'bad_check'
            ELSE 'ok' END AS verdict
FROM weighed
