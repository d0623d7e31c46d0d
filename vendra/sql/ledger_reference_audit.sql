-- ledger_reference_audit: reference result, appended to the commission chain.
SELECT line_id, invoice_no, paid_at, CASE WHEN invoice_no IS NULL THEN 'blank' WHEN contains(invoice_no, ',') THEN 'several' ELSE 'unknown' END AS reason FROM paid_lines WHERE invoice_no IS NULL OR invoice_no NOT IN (SELECT invoice_no FROM inv WHERE invoice_no IS NOT NULL)
