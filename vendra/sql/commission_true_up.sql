-- commission_true_up: reference result, appended to the commission chain.
-- Every request is priced twice, from the lines posted by then and from all lines.
WITH per AS (
  SELECT request_id AS pid, period_start AS p_start, period_end AS p_end, requested_at, known
  FROM period_requests, (SELECT unnest(['then', 'now']) AS known) WHERE period_end >= period_start
),
lines AS (
  SELECT nullif(regexp_replace(invoice_no, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS invoice_no, paid_at, posted_at
  FROM payment_ledger
  WHERE regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'Pagado'
),
lpaid AS (
  SELECT pid, p_start, p_end, known, invoice_no, max(paid_at) AS paid_at
  FROM per JOIN lines ON known = 'now' OR posted_at <= requested_at
  WHERE invoice_no IS NOT NULL GROUP BY ALL
  HAVING max(paid_at) BETWEEN CAST(p_start AS TIMESTAMP) AND CAST(p_end AS TIMESTAMP) + INTERVAL 86399 SECOND
),
ppaid AS (
  SELECT l.*, v.partner, round_even((v.total / 1.16::DOUBLE) * 100, 0) / 100 AS base_amount,
    CASE WHEN v.invoiced_at IS NULL THEN 0
         ELSE CAST(floor((epoch_us(l.paid_at) - epoch_us(v.invoiced_at)) / 86400000000.0) AS INTEGER) END AS days_late
  FROM lpaid l JOIN valid v ON v.invoice_no = l.invoice_no
),
ppart AS (
  SELECT v.*, o.seller, o.plan, o.sale_type, o.lifecycle, r.inbound_base, r.inbound_high, r.outbound,
    greatest(1, (year(v.p_end) - o.start_year) * 12 + (month(v.p_end) - o.start_month) + 1) AS age,
    coalesce(upper(regexp_replace(o.handoff, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '') NOT IN ('', 'NAN', 'NONE') AS is_handoff
  FROM (SELECT pid, p_end, known, partner, sum(CAST(base_amount AS DECIMAL(18, 2))) AS volume FROM ppaid GROUP BY ALL) v
  JOIN alias_owner o ON o.alias = v.partner
  LEFT JOIN rates r ON r.r_channel = (CASE WHEN o.channel IN ('WING', 'WMS') THEN o.channel ELSE 'WING' END) AND r.r_plan = o.plan
),
prate AS (
  SELECT pid, known, partner, seller, CASE
    WHEN lifecycle IN ('Whale', 'Executive Sponsor', 'Farmer') OR lifecycle = 'Transition' AND age > 12 THEN 0.01::DOUBLE
    WHEN coalesce(sale_type = 'Outbound Sale', false) THEN outbound
    WHEN volume > 150000 THEN inbound_high
    WHEN age > 6 AND is_handoff THEN 0.0::DOUBLE ELSE inbound_base END AS rate
  FROM ppart WHERE seller IS NOT NULL AND seller NOT IN ('', 'nan', 'None', '—')
),
priced AS (
  SELECT p.pid, p.known, r.seller, p.base_amount * r.rate AS gross, b.factor
  FROM ppaid p JOIN prate r ON r.pid = p.pid AND r.known = p.known AND r.partner = p.partner
  JOIN (SELECT coalesce(max_days, 2147483647) AS hi, coalesce(lag(max_days) OVER (ORDER BY coalesce(max_days, 2147483647)), -2147483648) AS lo, factor
        FROM collection_bands) b ON p.days_late > b.lo AND p.days_late <= b.hi
),
-- Gross and net are rounded to cents by their exact binary value, ties to even.
gross_amounts_parts AS (
  SELECT *, gross * 100 AS p, gross * 134217729.0::DOUBLE - (gross * 134217729.0::DOUBLE - gross) AS high FROM priced
),
gross_amounts_error AS (
  SELECT *, (high * 100 - p) + (gross - high) * 100 AS err FROM gross_amounts_parts
),
gross_amounts AS (
  SELECT pid, known, seller, factor, CASE WHEN abs(p - round_even(p, 0)) = 0.5 AND err <> 0 THEN p + sign(err) * 0.5::DOUBLE ELSE round_even(p, 0) END / 100 AS cents
  FROM gross_amounts_error
),
products AS (
  SELECT pid, known, seller, cents * factor AS net FROM gross_amounts
),
net_amounts_parts AS (
  SELECT *, net * 100 AS p, net * 134217729.0::DOUBLE - (net * 134217729.0::DOUBLE - net) AS high FROM products
),
net_amounts_error AS (
  SELECT *, (high * 100 - p) + (net - high) * 100 AS err FROM net_amounts_parts
),
net_amounts AS (
  SELECT pid, known, seller, CASE WHEN abs(p - round_even(p, 0)) = 0.5 AND err <> 0 THEN p + sign(err) * 0.5::DOUBLE ELSE round_even(p, 0) END / 100 AS cents
  FROM net_amounts_error
),
sums AS (
  SELECT pid, seller, coalesce(sum(CAST(cents AS DECIMAL(18, 2))) FILTER (WHERE known = 'then'), 0) AS net_then,
    coalesce(sum(CAST(cents AS DECIMAL(18, 2))) FILTER (WHERE known = 'now'), 0) AS net_now
  FROM net_amounts GROUP BY ALL
)
SELECT pid AS request_id, seller, CAST(net_then AS DECIMAL(18, 2)) AS net_then, CAST(net_now AS DECIMAL(18, 2)) AS net_now,
  CAST(net_now - net_then AS DECIMAL(18, 2)) AS adjustment
FROM sums
