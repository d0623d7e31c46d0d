-- catalog_quarantine: reference result, appended to the commission chain.
SELECT a.path, a.sheet, a.row_no, CASE WHEN d.row_no IS NULL THEN 'blank_client' ELSE 'seller' END AS reason, a.seller FROM mapped_all a LEFT JOIN decided d ON d.path = a.path AND d.sheet = a.sheet AND d.row_no = a.row_no WHERE d.row_no IS NULL OR NOT d.kept
