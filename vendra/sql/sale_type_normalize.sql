-- sale_type_normalize: reference result, appended to the commission chain.
SELECT m.path, m.sheet, m.row_no, m.sale_type AS raw_sale_type, CASE WHEN starts_with(upper(t_sale), 'OUTBOUND') THEN 'Outbound Sale' WHEN starts_with(upper(t_sale), 'INBOUND') THEN 'Inbound Sale' ELSE nullif(t_sale, '') END AS sale_type FROM mapped m JOIN trimmed t USING (path, sheet, row_no)
