-- commission_detail: reference result, appended to the commission chain.
SELECT invoice_no, seller, period, client, fiscal_name, plan, sale_type, channel, lifecycle, age, collected, base, rate, gross, days_late, band, factor, net, note, role FROM detail_out
