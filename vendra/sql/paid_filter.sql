-- paid_filter: reference result, appended to the commission chain.
SELECT line_id, invoice_no, paid_at FROM paid_lines
