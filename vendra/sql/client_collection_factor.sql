-- client_collection_factor: reference result, appended to the commission chain.
SELECT seller, client, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross, CAST(sum(net) AS DECIMAL(18, 2)) AS net, CASE WHEN sum(gross) = 0 THEN 1.0::DOUBLE ELSE CAST(sum(net) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS factor FROM rep GROUP BY seller, client
