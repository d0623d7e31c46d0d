-- invoice_payment_join: reference result, appended to the commission chain.
SELECT invoice_no, partner, invoiced_at, total, paid_at FROM joined
