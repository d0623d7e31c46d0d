-- report_order: reference result, appended to the commission chain.
SELECT seller, net, CAST(row_number() OVER (ORDER BY seller = '⬛ TOTAL', net DESC, seller) AS INTEGER) AS position FROM (SELECT seller, net FROM seller_tot UNION ALL SELECT '⬛ TOTAL', CAST(sum(net) AS DECIMAL(18, 2)) FROM seller_tot)
