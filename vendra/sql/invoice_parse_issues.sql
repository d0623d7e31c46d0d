-- invoice_parse_issues: reference result, appended to the commission chain.
SELECT c.invoice_no, r.invoiced_at AS raw_invoiced_at, r.total AS raw_total, c.invoice_no IS NULL AS blank_number, coalesce(regexp_replace(r.invoiced_at, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') <> '' AND c.invoiced_at IS NULL AS bad_date, (CASE WHEN regexp_full_match(regexp_replace(r.total, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.total, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NULL AS bad_total FROM invoice_register r POSITIONAL JOIN inv_clean c WHERE c.invoice_no IS NULL OR (coalesce(regexp_replace(r.invoiced_at, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') <> '' AND c.invoiced_at IS NULL) OR (CASE WHEN regexp_full_match(regexp_replace(r.total, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(r.total, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END) IS NULL
