-- collection_aging: reference result, appended to the commission chain.
SELECT seller, band, count(*) AS invoices, CAST(sum(base) AS DECIMAL(18, 2)) AS base, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross, CAST(sum(net) AS DECIMAL(18, 2)) AS net, CAST(sum(gross) - sum(net) AS DECIMAL(18, 2)) AS impact FROM rep GROUP BY seller, band
