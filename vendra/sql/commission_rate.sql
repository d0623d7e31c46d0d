-- commission_rate: reference result, appended to the commission chain.
SELECT invoice_no, role, rate, note FROM detail_out
