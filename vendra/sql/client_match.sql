-- client_match: reference result, appended to the commission chain.
SELECT p.invoice_no, p.partner, o.alias IS NOT NULL AS matched, o.source, o.path, o.row_no, o.client, o.seller FROM paid p LEFT JOIN alias_owner o ON o.alias = p.partner
