-- Definitions that the cross-check statements share. DuckDB evaluates only those that a statement uses.
WITH
request_field AS (
    SELECT bpronro, unnest(string_split(bprcparam2, '@')) AS raw, unnest(range(1, 7)) AS place, trim(raw, ' ') AS field
    FROM batch_proceso
    WHERE len(string_split(bprcparam2, '@')) = 6
),
request_parts AS (
    SELECT bpronro,
           list(raw ORDER BY place) AS texts,
           list(CASE WHEN field = '' THEN 0
                     WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INTEGER)
                END ORDER BY place) AS numbers,
           list(CASE WHEN regexp_full_match(field, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d:\d\d)?') AND field NOT LIKE '%/0000%'
                     THEN try_strptime(field, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])
                END ORDER BY place) AS moments
    FROM request_field
    GROUP BY bpronro
),
request_status AS (
    SELECT *,
           CASE WHEN bprcparam2 IS NULL THEN 'missing'
                WHEN texts IS NULL THEN 'bad_field_count'
                WHEN numbers[3] IS NULL OR numbers[6] IS NULL THEN 'bad_number'
                WHEN moments[4] IS NULL OR moments[5] IS NULL THEN 'bad_date'
                ELSE 'valid' END AS status
    FROM batch_proceso LEFT JOIN request_parts USING (bpronro)
),
request AS (
    SELECT bpronro, texts[1] AS titulo, string_split(texts[2], ',') AS runs, numbers[3] AS empresa,
           moments[4] AS fecha_desde, moments[5] AS fecha_hasta, numbers[6] AS tipo_pago,
           coalesce(MAP {2: 256, 3: 257}[numbers[6]], 186) AS repnro
    FROM request_status
    WHERE status = 'valid'
),
request_token AS (
    SELECT bpronro, repnro, unnest(runs) AS token, generate_subscripts(runs, 1) AS token_no FROM request
),
request_payslip AS (
    SELECT DISTINCT bpronro, repnro, cliqnro, pronro, empleado AS ternro
    FROM request_token JOIN cabliq ON token = CAST(pronro AS VARCHAR)
),
request_employee AS (
    SELECT DISTINCT bpronro, repnro, ternro, fecha_hasta
    FROM request_payslip JOIN request USING (bpronro, repnro)
    WHERE ternro IS NOT NULL
),
payslip AS (
    SELECT cliqnro, pronro, empleado AS ternro, empnro, profecini, profecfin,
           CAST(date_trunc('month', profecfin) AS DATE) AS month
    FROM cabliq JOIN proceso USING (pronro)
),
dated_payslip AS (
    SELECT * FROM payslip WHERE ternro IS NOT NULL AND month IS NOT NULL
),
staff AS (
    SELECT DISTINCT empnro, month, ternro FROM dated_payslip WHERE empnro IS NOT NULL
),
mapping AS (
    SELECT *, upper(rtrim(conftipo, ' ')) AS kind FROM confrep WHERE confnrocol IS NOT NULL
),
concept AS (
    SELECT DISTINCT concnro,
           CASE WHEN trim(conccod, ' ') = '' THEN 0
                WHEN regexp_full_match(conccod, ' *[+-]?[0-9]+ *') THEN try_cast(conccod AS INTEGER) END AS number
    FROM catalogo
    WHERE concnro IS NOT NULL
),
structure_code AS (
    SELECT DISTINCT estrnro, nrocod FROM catalogo WHERE estrnro IS NOT NULL
),
assignment AS (
    SELECT *, coalesce(htethasta, DATE '2100-12-31') AS last_day FROM his_estructura
),
fed_amount AS (
    SELECT cliqnro, repnro, confnrocol, kind, concnro AS source_id, if(kind = 'CO', dlimonto, dlicant) AS amount
    FROM detliq JOIN concept USING (concnro) JOIN mapping ON confval = number
    WHERE kind IN ('CO', 'PCO', 'CCO')
    UNION ALL
    SELECT cliqnro, repnro, confnrocol, kind, acunro, almonto
    FROM acu_liq JOIN mapping ON confval = acunro
    WHERE kind = 'AC'
),
standard_amount AS (
    SELECT * FROM fed_amount WHERE repnro = 186
),
request_amount AS (
    SELECT * FROM request_payslip JOIN fed_amount USING (cliqnro, repnro) WHERE ternro IS NOT NULL
),
amount_slot AS (
    SELECT bpronro, ternro, confnrocol, CAST(abs(sum(amount)) AS DECIMAL(19, 4)) AS valor
    FROM request_amount
    GROUP BY ALL
),
run_total AS (
    SELECT bpronro, ternro, pronro,
           abs(sum(amount) FILTER (confnrocol = 10)) AS income,
           abs(sum(amount) FILTER (confnrocol = 33)) AS indemnity,
           abs(sum(amount) FILTER (confnrocol = 28)) AS pension
    FROM request_amount
    GROUP BY ALL
),
assigned_code AS (
    SELECT repnro, confnrocol, ternro, htetdesde, last_day, nrocod AS code
    FROM assignment JOIN structure_code USING (estrnro) JOIN mapping ON confval = tenro
    WHERE kind = 'TE'
),
constant_code AS (
    SELECT repnro, confnrocol, if(trim(confval2, ' ') <> '', confval2, CAST(confval AS VARCHAR)) AS code
    FROM mapping
    WHERE kind = 'CTE'
),
request_code AS (
    SELECT bpronro, ternro, confnrocol, code, upper(rtrim(code, ' ')) AS canonical, true AS assigned
    FROM request_employee JOIN assigned_code USING (repnro, ternro)
    WHERE htetdesde <= fecha_hasta AND fecha_hasta <= last_day
    UNION ALL
    SELECT bpronro, ternro, confnrocol, code, upper(rtrim(code, ' ')), false
    FROM request_employee JOIN constant_code USING (repnro)
),
code_slot AS (
    SELECT bpronro, ternro, confnrocol, first(code ORDER BY canonical DESC NULLS LAST, code DESC) AS valor
    FROM request_code
    GROUP BY ALL
),
payslip_code AS (
    SELECT cliqnro, confnrocol, first(code ORDER BY upper(rtrim(code, ' ')) DESC NULLS LAST, code DESC) AS code
    FROM (
        SELECT cliqnro, confnrocol, code
        FROM dated_payslip JOIN assigned_code USING (ternro)
        WHERE repnro = 186 AND htetdesde <= profecfin AND profecfin <= last_day
        UNION ALL
        SELECT cliqnro, confnrocol, code FROM dated_payslip JOIN constant_code ON repnro = 186
    )
    GROUP BY ALL
),
payslip_leave AS (
    SELECT payslip.*, elfechadesde, elfechahasta,
           greatest(elfechadesde, profecini) AS fechadesde, least(elfechahasta, profecfin) AS fechahasta,
           (profecini <= elfechadesde AND elfechadesde <= profecfin)
               OR (profecini <= elfechahasta AND elfechahasta <= profecfin) AS touches,
           profecini <= profecfin AND elfechadesde < profecini AND coalesce(elfechahasta > profecfin, true) AS spans
    FROM payslip JOIN emp_lic ON empleado = ternro
),
payslip_line AS (
    SELECT cliqnro, empnro, if(min(altfec) IS NULL, 0, 1) AS codmovper, min(altfec) AS fechadesde,
           CAST(NULL AS DATE) AS fechahasta, false AS only_spans
    FROM payslip LEFT JOIN fases ON empleado = ternro AND profecini <= altfec AND altfec <= profecfin
    GROUP BY cliqnro, empnro
    UNION ALL
    SELECT cliqnro, empnro, 3, fechadesde, fechahasta, touches IS NOT TRUE FROM payslip_leave WHERE touches OR spans
),
tax_id AS (
    SELECT ternro, nrodoc FROM ter_doc WHERE tidnro = 1
),
identified_line AS (
    SELECT *
    FROM request_payslip JOIN payslip_line USING (cliqnro) JOIN tercero USING (ternro) JOIN tax_id USING (ternro)
),
declared_line AS (
    SELECT *, row_number() OVER (
               PARTITION BY bpronro
               ORDER BY ternro, pronro, codmovper, cliqnro, fechadesde, fechahasta, nrodoc NULLS FIRST) AS num_linea
    FROM identified_line
    WHERE NOT only_spans
),
-- a[n] and c[n] are the employee's amount and code in slot n; shift leads from a slot to its leave version.
filled_line AS (
    SELECT *, CAST(codmovper = 0 AS INTEGER) AS main, if(codmovper = 3, 2000, 0) AS shift,
           upper(rtrim(c[11], ' ')) = 'IPS' AND a[100 + shift] <> 0 AS insured
    FROM declared_line
    JOIN request USING (bpronro, repnro)
    LEFT JOIN (SELECT bpronro, ternro, map_from_entries(list((confnrocol, valor))) AS a FROM amount_slot GROUP BY ALL)
        USING (bpronro, ternro)
    LEFT JOIN (SELECT bpronro, ternro, map_from_entries(list((confnrocol, valor))) AS c FROM code_slot GROUP BY ALL)
        USING (bpronro, ternro)
),
declaration AS (
    SELECT cliqnro, bpronro, ternro, num_linea, titulo,
           CAST(NULL AS INTEGER) AS pliqnro_desde, CAST(NULL AS INTEGER) AS pliqnro_hasta, empnro,
           if(contains(nrodoc, '-'), split_part(nrodoc, '-', 1), NULL) AS rut, nrodoc[-1] AS dv,
           terape AS apellido, terape2 AS apellido2, ternom AS nombres, if(tersex = -1, 'M', 'F') AS sexo,
           if(nacionalnro IN (SELECT nacionalnro FROM catalogo WHERE nacionaldefault = -1), 0, 1) AS nacionalidad,
           tipo_pago, strftime(fecha_desde, '%-m%Y') AS periodo_desde, strftime(fecha_hasta, '%-m%Y') AS periodo_hasta,
           coalesce(a[10], 0) AS renta_imp, c[11] AS reg_pre, c[12] AS tiptrabajador, coalesce(a[13], 0) AS diastrab,
           1 - main AS tipodelinea, codmovper, fechadesde, fechahasta,
           coalesce(['A', 'B', 'C'][list_position([1, 2, 3], a[18])], 'D') AS tramoasigfam,
           coalesce(a[19], 0) AS numcargassim, coalesce(a[20], 0) AS numcargasmat, coalesce(a[21], 0) AS numcargasinv,
           if(main, coalesce(a[22], 0), 0) AS asigfam, coalesce(a[23], 0) AS asigfamretro,
           coalesce(a[24], 0) AS reintcarfam, 'N' AS solicsubsidiotrabjoven,
           coalesce(a[26], if(regexp_full_match(c[26], ' *[+-]?\d+ *'), try_cast(c[26] AS INTEGER), NULL), 0) AS codafp,
           coalesce(a[27 + shift], 0) AS rentaimponibleafp, if(main, coalesce(a[28], 0), 0) AS cotizobligafp,
           coalesce(a[29 + shift], 0) AS aportesis, coalesce(a[30], 0) AS cavoluntaafp,
           coalesce(a[31], 0) AS renimpsustafp, coalesce(a[32], 0) AS tasapact, coalesce(a[24], 0) AS aportindem,
           0 AS numperiodos, CAST(NULL AS VARCHAR) AS peridesdeafp, CAST(NULL AS VARCHAR) AS perihastaafp,
           coalesce(c[37][:40], '') AS puestrabpesado, coalesce(a[38], 0) AS porccotiztrabpesa,
           coalesce(a[39], 0) AS cotiztrabpesa,
           0 AS instautapv, 0 AS numcontratoapvi, 0 AS forpagapv, 0 AS cotizapv, 0 AS cotizdepconv,
           0 AS codinstautorizadaapvc, 0 AS numcontratoapvc, 0 AS fpagoapvc, 0 AS cotiztrabajadorapvc,
           0 AS cotizempleadorapvc, '' AS rutafvolunt, '' AS dvafvolunt, '' AS apepatvolunt, '' AS apematvolunt,
           '' AS nombvolunt, 0 AS codmovpersvolunt, CAST(NULL AS DATE) AS fecdesdevolunt,
           CAST(NULL AS DATE) AS fechastavolunt, 0 AS codafpvolunt, 0 AS montocapvolunt, 0 AS montoahorrovolunt,
           0 AS numpervolunt,
           coalesce(c[62], '0') AS codcareg, coalesce(a[63], 0) AS tasacotcajprev,
           if(main, coalesce(a[64], 0), 0) AS rentaimpips, coalesce(a[65], 0) AS cotizobliginp,
           coalesce(a[66], 0) AS rentimpodesah, coalesce(c[67], '0') AS codcaregdesah,
           coalesce(a[68], 0) AS tasacotdesah, coalesce(a[69], 0) AS cotizdesah,
           if(main, coalesce(a[70], 0), 0) AS cotizfonasa, coalesce(a[71], 0) AS cotizacctrab,
           coalesce(a[72], 0) AS bonleyinp, coalesce(a[73], 0) AS desccargfam, coalesce(a[74], 0) AS bonosgobierno,
           coalesce(c[75], '0') AS codinstsal, '0' AS numfun, coalesce(a[77], 0) AS rentaimpisapre,
           coalesce(a[78], 0) AS monplanisapre, coalesce(a[79], 0) AS cotizpact, coalesce(a[80], 0) AS cotizobligisapre,
           coalesce(a[81], 0) AS cotizadicvolun, coalesce(a[82], 0) AS montogarantiasaludges,
           coalesce(c[83], '0') AS codccaf, if(main, coalesce(a[84], 0), 0) AS rentaimponibleccaf,
           coalesce(a[85], 0) AS credperccaf, coalesce(a[86], 0) AS descdentccaf, coalesce(a[87], 0) AS descleasccaf,
           coalesce(a[88], 0) AS descvidaccaf, coalesce(a[89], 0) AS otrosdesccaf,
           if(main, coalesce(a[90], 0), 0) AS cotccafnoisapre, coalesce(a[91], 0) AS descarfamccaf,
           coalesce(a[92], 0) AS otrosdesccaf1, coalesce(a[93], 0) AS otrosdesccaf2,
           coalesce(a[94], 0) AS bonosgobiernoccaf, coalesce(c[95], '0') AS codigosucursalccaf,
           coalesce(c[96], '0') AS codmut, coalesce(a[97 + shift], 0) AS rentaimpmut,
           coalesce(a[98 + shift], 0) AS cotizacctrabmut, c[99] AS sucpagmut,
           if(insured OR codmovper = 3, coalesce(a[100 + shift], 0), 0) AS renttotimp,
           if(insured, coalesce(a[101], 0), 0) AS aportrabseg,
           if(insured OR codmovper = 3, coalesce(a[102 + shift], 0), 0) AS aporempseg,
           0 AS rutpag, CAST(NULL AS VARCHAR) AS dvpag, c[105] AS centrocosto, 0 AS auxdeci
    FROM filled_line
)
