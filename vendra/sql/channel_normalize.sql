-- channel_normalize: reference result, appended to the commission chain.
SELECT m.path, m.row_no, m.channel AS raw_channel, CASE WHEN u_channel IN ('WING', 'WMS') THEN u_channel ELSE 'WING' END AS channel FROM mapped m JOIN trimmed t USING (path, sheet, row_no) WHERE m.sheet = 'Wing'
