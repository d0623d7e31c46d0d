-- global_summary: reference result, appended to the commission chain.
SELECT seller, clients, base, net, CAST(gross - net AS DECIMAL(18, 2)) AS impact, CASE WHEN base = 0 THEN 0.0::DOUBLE ELSE CAST(net AS DOUBLE) / CAST(base AS DOUBLE) END AS effective_rate, 'Comisiones_' || replace(regexp_replace(regexp_replace(seller, '[^\p{L}\p{N}_\s\x{0B}\x{85}\p{Z}-]', '', 'g'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ' ', '_') || '_01-01-2025_31-03-2025.xlsx' AS file_name FROM seller_tot UNION ALL SELECT '⬛ TOTAL', sum(clients), CAST(sum(base) AS DECIMAL(18, 2)), CAST(sum(net) AS DECIMAL(18, 2)), NULL, CASE WHEN sum(base) = 0 THEN 0.0::DOUBLE ELSE CAST(sum(net) AS DOUBLE) / CAST(sum(base) AS DOUBLE) END, '' FROM seller_tot
