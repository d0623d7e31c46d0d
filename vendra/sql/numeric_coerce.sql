-- numeric_coerce: reference result, appended to the commission chain.
SELECT path, sheet, row_no, coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(t_month, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_month AS DOUBLE) END) AS INTEGER), 1) AS start_month, coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(t_year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t_year AS DOUBLE) END) AS INTEGER), 2024) AS start_year, coalesce(CASE WHEN regexp_full_match(regexp_replace(margin, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(margin, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END, 0.30::DOUBLE) AS margin FROM mapped m JOIN trimmed t USING (path, sheet, row_no)
