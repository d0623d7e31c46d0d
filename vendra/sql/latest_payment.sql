-- latest_payment: reference result, appended to the commission chain.
SELECT invoice_no, paid_at FROM latest
