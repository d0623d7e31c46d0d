-- rate_lookup: reference result, appended to the commission chain.
SELECT invoice_no, channel, plan, inbound_base, inbound_high, outbound FROM detail_out
