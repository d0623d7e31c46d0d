-- commission_backfill: reference result, appended to the commission chain.
WITH per AS (SELECT request_id AS pid, period_start AS p_start, period_end AS p_end FROM period_requests WHERE period_end >= period_start), ppaid AS (SELECT per.pid, per.p_start, per.p_end, a.* FROM amounts a JOIN per ON a.paid_at BETWEEN CAST(per.p_start AS TIMESTAMP) AND CAST(per.p_end AS TIMESTAMP) + INTERVAL 86399 SECOND), pvol AS (SELECT pid, p_end, partner, CAST(sum(base) AS DECIMAL(18, 2)) AS volume FROM ppaid GROUP BY pid, p_end, partner), ppart AS (SELECT v.pid, v.partner, v.volume, o.seller, o.client, o.plan, o.sale_type, o.lifecycle, o.channel, greatest(1, (year(v.p_end) - o.start_year) * 12 + (month(v.p_end) - o.start_month) + 1) AS age, coalesce(upper(regexp_replace(o.handoff, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') NOT IN ('', 'NAN', 'NONE') AS is_handoff, r.inbound_base, r.inbound_high, r.outbound FROM pvol v JOIN alias_owner o ON o.alias = v.partner LEFT JOIN rates r ON r.r_channel = (CASE WHEN o.channel IN ('WING', 'WMS') THEN o.channel ELSE 'WING' END) AND r.r_plan = o.plan), prate AS (SELECT *, CASE WHEN lifecycle IN ('Whale', 'Executive Sponsor') THEN 0.01::DOUBLE WHEN lifecycle = 'Farmer' THEN 0.01::DOUBLE WHEN lifecycle = 'Transition' AND age > 12 THEN 0.01::DOUBLE WHEN coalesce(sale_type = 'Outbound Sale', false) THEN outbound WHEN volume > 150000 THEN inbound_high WHEN age <= 6 THEN inbound_base WHEN is_handoff THEN 0.0::DOUBLE ELSE inbound_base END AS rate FROM ppart), pband AS (SELECT p.*, r.seller, r.client, r.rate, b.factor FROM ppaid p JOIN prate r ON r.pid = p.pid AND r.partner = p.partner JOIN (SELECT coalesce(max_days, 2147483647) AS hi, coalesce(lag(max_days) OVER (ORDER BY coalesce(max_days, 2147483647)), -2147483648) AS lo, factor FROM collection_bands) b ON p.days_late > b.lo AND p.days_late <= b.hi), pg AS (SELECT *, base_amount * rate AS gx FROM pband), pg2 AS (SELECT *, CASE WHEN abs(gx * 100 - round_even(gx * 100, 0)) = 0.5 AND ((gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx)) * 100 - gx * 100 + (gx - (gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx))) * 100) <> 0 THEN (gx * 100 + sign((gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx)) * 100 - gx * 100 + (gx - (gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx))) * 100) * 0.5::DOUBLE) / 100 ELSE round_even(gx * 100, 0) / 100 END AS g FROM pg), pn AS (SELECT *, g * factor AS nx FROM pg2), pn2 AS (SELECT *, CASE WHEN abs(nx * 100 - round_even(nx * 100, 0)) = 0.5 AND ((nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx)) * 100 - nx * 100 + (nx - (nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx))) * 100) <> 0 THEN (nx * 100 + sign((nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx)) * 100 - nx * 100 + (nx - (nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx))) * 100) * 0.5::DOUBLE) / 100 ELSE round_even(nx * 100, 0) / 100 END AS n FROM pn), prep AS (SELECT pid, p_start, p_end, seller, client, base, CAST(g AS DECIMAL(18, 2)) AS gross, CAST(n AS DECIMAL(18, 2)) AS net FROM pn2 WHERE seller IS NOT NULL AND seller NOT IN ('', 'nan', 'None', '—')), ptot AS (SELECT pid, p_start, p_end, seller, count(*) AS clients, CAST(sum(b) AS DECIMAL(18, 2)) AS base, CAST(sum(gg) AS DECIMAL(18, 2)) AS gross, CAST(sum(nn) AS DECIMAL(18, 2)) AS net FROM (SELECT pid, p_start, p_end, seller, client, sum(base) AS b, sum(gross) AS gg, sum(net) AS nn FROM prep GROUP BY ALL) GROUP BY ALL) SELECT pid AS request_id, p_start AS period_start, p_end AS period_end, seller, clients, base, net, CAST(gross - net AS DECIMAL(18, 2)) AS impact, CASE WHEN base = 0 THEN 0.0::DOUBLE ELSE CAST(net AS DOUBLE) / CAST(base AS DOUBLE) END AS effective_rate, 'Comisiones_' || replace(regexp_replace(regexp_replace(seller, '[^\p{L}\p{N}_\s\x{0B}\x{85}\p{Z}-]', '', 'g'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), ' ', '_') || '_' || strftime(p_start, '%d-%m-%Y') || '_' || strftime(p_end, '%d-%m-%Y') || '.xlsx' AS file_name FROM ptot
