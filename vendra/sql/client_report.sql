-- client_report: reference result, appended to the commission chain.
WITH cr AS (SELECT seller, client, fiscal_name, plan, sale_type, channel, lifecycle, age, count(*) AS invoices, sum(collected) AS collected, CAST(sum(base) AS DECIMAL(18, 2)) AS base, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross, CAST(sum(net) AS DECIMAL(18, 2)) AS net, CASE WHEN sum(base) = 0 THEN 0.0::DOUBLE ELSE CAST(sum(gross) AS DOUBLE) / CAST(sum(base) AS DOUBLE) END AS rate FROM rep GROUP BY seller, client, fiscal_name, plan, sale_type, channel, lifecycle, age), cf AS (SELECT seller, client, CAST(sum(gross) AS DECIMAL(18, 2)) AS gross, CAST(sum(net) AS DECIMAL(18, 2)) AS net, CASE WHEN sum(gross) = 0 THEN 1.0::DOUBLE ELSE CAST(sum(net) AS DOUBLE) / CAST(sum(gross) AS DOUBLE) END AS factor FROM rep GROUP BY seller, client), bm AS (SELECT * FROM (WITH pb AS (SELECT seller, client, band, sum(base) AS b FROM rep GROUP BY seller, client, band), top AS (SELECT seller, client, band AS top_band FROM (SELECT *, row_number() OVER (PARTITION BY seller, client ORDER BY b DESC, band ASC) AS rn FROM pb) WHERE rn = 1) SELECT pb.seller, pb.client, CASE WHEN count(*) FILTER (WHERE b > 0) >= 2 THEN 'Mixto (' || CAST(CAST(round_even(CASE WHEN sum(b) = 0 THEN 0.0::DOUBLE ELSE CAST(coalesce(sum(b) FILTER (WHERE band IN ('Pago adelantado', '0-30 días  (puntual)')), 0) AS DOUBLE) / CAST(sum(b) AS DOUBLE) END * 100, 0) AS BIGINT) AS VARCHAR) || '% puntual)' ELSE any_value(t.top_band) END AS band FROM pb JOIN top t ON t.seller = pb.seller AND t.client IS NOT DISTINCT FROM pb.client GROUP BY pb.seller, pb.client)) SELECT cr.seller, DATE '2025-01-01' AS period_start, DATE '2025-03-31' AS period_end, cr.client, cr.fiscal_name, cr.plan, cr.sale_type, cr.channel, cr.lifecycle, cr.age, cr.invoices, cr.collected, cr.base, cr.rate, cr.gross, coalesce(bm.band, '—') AS band, coalesce(cf.factor, 1.0) AS factor, cr.net, CAST(cr.gross - cr.net AS DECIMAL(18, 2)) AS impact FROM cr LEFT JOIN bm ON bm.seller = cr.seller AND bm.client IS NOT DISTINCT FROM cr.client LEFT JOIN cf ON cf.seller = cr.seller AND cf.client IS NOT DISTINCT FROM cr.client
