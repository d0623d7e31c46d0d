-- lifecycle_normalize: reference result, appended to the commission chain.
SELECT m.path, m.sheet, m.row_no, m.lifecycle AS raw_lifecycle, CASE WHEN t_life IN ('Hunter', 'Farmer', 'Whale', 'Executive Sponsor', 'Transition') THEN t_life ELSE 'Transition' END AS lifecycle FROM mapped m JOIN trimmed t USING (path, sheet, row_no)
