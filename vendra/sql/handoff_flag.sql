-- handoff_flag: reference result, appended to the commission chain.
SELECT source, path, row_no, handoff, coalesce(upper(regexp_replace(handoff, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') NOT IN ('', 'NAN', 'NONE') AS is_handoff FROM merged
