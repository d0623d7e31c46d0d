-- client_band_mix: reference result, appended to the commission chain.
WITH pb AS (SELECT seller, client, band, sum(base) AS b FROM rep GROUP BY seller, client, band), top AS (SELECT seller, client, band AS top_band FROM (SELECT *, row_number() OVER (PARTITION BY seller, client ORDER BY b DESC, band ASC) AS rn FROM pb) WHERE rn = 1) SELECT pb.seller, pb.client, CASE WHEN count(*) FILTER (WHERE b > 0) >= 2 THEN 'Mixto (' || CAST(CAST(round_even(CASE WHEN sum(b) = 0 THEN 0.0::DOUBLE ELSE CAST(coalesce(sum(b) FILTER (WHERE band IN ('Pago adelantado', '0-30 días  (puntual)')), 0) AS DOUBLE) / CAST(sum(b) AS DOUBLE) END * 100, 0) AS BIGINT) AS VARCHAR) || '% puntual)' ELSE any_value(t.top_band) END AS band FROM pb JOIN top t ON t.seller = pb.seller AND t.client IS NOT DISTINCT FROM pb.client GROUP BY pb.seller, pb.client
