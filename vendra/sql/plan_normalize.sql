-- plan_normalize: reference result, appended to the commission chain.
SELECT m.path, m.sheet, m.row_no, m.plan AS raw_plan, CASE WHEN u_plan IN ('A', 'B', 'C', 'D') THEN u_plan WHEN regexp_matches(u_plan, 'PLAN[\s\x{0B}\x{85}\p{Z}]+[A-D]') THEN regexp_extract(u_plan, 'PLAN[\s\x{0B}\x{85}\p{Z}]+([A-D])', 1) ELSE 'D' END AS plan FROM mapped m JOIN trimmed t USING (path, sheet, row_no)
