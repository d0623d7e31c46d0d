-- paid_invoices: reference result, appended to the commission chain.
SELECT partner, invoice_no, invoiced_at, paid_at, total, base, days_late FROM paid
