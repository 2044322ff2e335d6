SELECT table_name, column_name, n_rows, n_rows - n_filled AS n_nulls
FROM (
    FROM (SELECT 'batch_proceso' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM batch_proceso)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'proceso' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM proceso)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'confrep' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM confrep)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'catalogo' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM catalogo)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'tercero' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM tercero)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'ter_doc' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM ter_doc)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'fases' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM fases)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'emp_lic' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM emp_lic)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'his_estructura' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM his_estructura)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'cabliq' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM cabliq)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'detliq' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM detliq)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
    UNION ALL
    FROM (SELECT 'acu_liq' AS table_name, count(*) AS n_rows, count(COLUMNS(*)) FROM acu_liq)
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, n_rows))))
)
