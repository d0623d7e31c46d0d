-- schema_validate: reference result, appended to the commission chain.
WITH s AS (SELECT path, sheet, max(row_no >= 1) AS has_data FROM catalog_sheet WHERE sheet IN ('Margen_Tarifario', 'clientes') GROUP BY path, sheet), req AS (SELECT unnest(['Cliente', 'KAM', 'Plan Comisiones', 'Mes Inicio', 'Año Inicio']) AS col) SELECT path, sheet, 'empty' AS problem, NULL::VARCHAR AS column FROM s WHERE NOT has_data UNION ALL SELECT s.path, s.sheet, 'missing', req.col FROM s, req WHERE s.has_data AND NOT EXISTS (SELECT 1 FROM hdr h WHERE h.path = s.path AND h.sheet = s.sheet AND h.field = req.col)
