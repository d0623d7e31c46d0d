-- commission_amounts: reference result, appended to the commission chain.
SELECT invoice_no, base, rate, gross, factor, net FROM detail_out
