-- days_late: reference result, appended to the commission chain.
SELECT invoice_no, invoiced_at, paid_at, days_late FROM amounts
