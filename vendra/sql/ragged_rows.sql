-- ragged_rows: reference result, appended to the commission chain.
SELECT d.path, d.sheet, d.row_no, h.field, CASE WHEN d.sheet <> 'clientes' AND d.cells[h.pos + 1] IN (SELECT m FROM markers) THEN NULL ELSE d.cells[h.pos + 1] END AS value FROM catalog_sheet d JOIN hdr h ON h.path = d.path AND h.sheet = d.sheet LEFT JOIN hp ON hp.path = d.path AND hp.sheet = d.sheet WHERE d.row_no >= 1 AND NOT (d.sheet = 'clientes' AND coalesce(regexp_replace(d.cells[hp.p_cliente + 1], '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') = '')
