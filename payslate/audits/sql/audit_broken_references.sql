WITH link AS (
    SELECT 'cabliq.pronro' AS name, pronro AS id, pronro IN (SELECT pronro FROM proceso) AS found FROM cabliq
    UNION ALL SELECT 'detliq.cliqnro', cliqnro, cliqnro IN (SELECT cliqnro FROM cabliq) FROM detliq
    UNION ALL SELECT 'acu_liq.cliqnro', cliqnro, cliqnro IN (SELECT cliqnro FROM cabliq) FROM acu_liq
    UNION ALL SELECT 'cabliq.empleado', empleado, empleado IN (SELECT ternro FROM tercero) FROM cabliq
    UNION ALL SELECT 'fases.empleado', empleado, empleado IN (SELECT ternro FROM tercero) FROM fases
    UNION ALL SELECT 'emp_lic.empleado', empleado, empleado IN (SELECT ternro FROM tercero) FROM emp_lic
    UNION ALL SELECT 'ter_doc.ternro', ternro, ternro IN (SELECT ternro FROM tercero) FROM ter_doc
    UNION ALL SELECT 'his_estructura.ternro', ternro, ternro IN (SELECT ternro FROM tercero) FROM his_estructura
    UNION ALL SELECT 'detliq.concnro', concnro, concnro IN (SELECT concnro FROM catalogo) FROM detliq
    UNION ALL SELECT 'his_estructura.estrnro', estrnro, estrnro IN (SELECT estrnro FROM catalogo) FROM his_estructura
    UNION ALL SELECT 'ter_doc.tidnro', tidnro, tidnro IN (SELECT tidnro FROM catalogo) FROM ter_doc
    UNION ALL SELECT 'tercero.nacionalnro', nacionalnro, nacionalnro IN (SELECT nacionalnro FROM catalogo) FROM tercero
)
SELECT split_part(listed, '.', 1) AS table_name, split_part(listed, '.', 2) AS column_name,
       count(name) AS n_rows, count(name) - count(id) AS n_null,
       count(id) FILTER (found IS NOT TRUE) AS n_orphans, count(DISTINCT id) FILTER (found IS NOT TRUE) AS n_orphan_ids
FROM unnest(['cabliq.pronro', 'detliq.cliqnro', 'acu_liq.cliqnro', 'cabliq.empleado', 'fases.empleado',
             'emp_lic.empleado', 'ter_doc.ternro', 'his_estructura.ternro', 'detliq.concnro', 'his_estructura.estrnro',
             'ter_doc.tidnro', 'tercero.nacionalnro']) AS names(listed)
LEFT JOIN link ON name = listed
GROUP BY listed
