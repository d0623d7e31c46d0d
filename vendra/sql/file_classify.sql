-- file_classify: reference result, appended to the commission chain.
SELECT path, name, CASE WHEN v THEN CASE WHEN starts_with(name, 'Margen_Tarifario') THEN 'main' WHEN starts_with(name, 'Catalogo BWMS') THEN 'fallback' WHEN starts_with(name, 'Concentrado_Facturas') THEN 'invoices' WHEN starts_with(name, 'Asiento contable') THEN 'payments' END END AS source, CASE WHEN v THEN CASE WHEN starts_with(name, 'Margen_Tarifario') THEN 'Margen_Tarifario.xlsx' WHEN starts_with(name, 'Catalogo BWMS') THEN 'Catalogo BWMS.xlsx' WHEN starts_with(name, 'Concentrado_Facturas') THEN 'Concentrado_Facturas.xlsx' WHEN starts_with(name, 'Asiento contable') THEN 'Asiento contable.xlsx' END END AS canonical_name, v AS valid, size > 26214400 AS oversize, length(path) - length(replace(path, '/', '')) = 1 AS top_level FROM (SELECT *, ends_with(name, '.xlsx') AND NOT starts_with(name, '~$') AS v FROM file_manifest)
