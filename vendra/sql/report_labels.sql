-- report_labels: reference result, appended to the commission chain.
SELECT seller, '01/01/2025 – 31/03/2025' AS period_label, '01/01/2025 — 31/03/2025' AS statement_period, replace(regexp_replace(regexp_replace(seller, '[^\p{L}\p{N}_\s\x{0B}\x{85}\p{Z}-]', '', 'g'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ' ', '_') AS slug, 'Comisiones_' || replace(regexp_replace(regexp_replace(seller, '[^\p{L}\p{N}_\s\x{0B}\x{85}\p{Z}-]', '', 'g'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ' ', '_') || '_01-01-2025_31-03-2025.xlsx' AS file_name, 'Resumen_Global_01-01-2025_31-03-2025.xlsx' AS global_name FROM (SELECT DISTINCT seller FROM rep)
