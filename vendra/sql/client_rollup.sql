-- client_rollup: reference result, appended to the commission chain.
SELECT seller, client, fiscal_name, plan, sale_type, channel, lifecycle, age, count(*) AS invoices, sum(collected) AS collected, CAST(sum(base) AS DECIMAL(18, 2)) AS base, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross, CAST(sum(net) AS DECIMAL(18, 2)) AS net, CASE WHEN sum(base) = 0 THEN 0.0::DOUBLE ELSE CAST(sum(gross) AS DOUBLE) / CAST(sum(base) AS DOUBLE) END AS rate FROM rep GROUP BY seller, client, fiscal_name, plan, sale_type, channel, lifecycle, age
