-- collection_worklist: reference result, appended to the commission chain.
WITH unpaid AS (
  SELECT i.*, CASE WHEN invoiced_at IS NULL THEN 0
      ELSE CAST(floor((epoch_us(TIMESTAMP '2025-03-31 23:59:59') - epoch_us(invoiced_at)) / 86400000000.0) AS INTEGER) END AS days_open
  FROM inv_clean i
  WHERE status = 'Registrado' AND cfdi_status = 'Firmado' AND sat_status = 'Validado'
    AND (invoiced_at IS NULL OR invoiced_at <= TIMESTAMP '2025-03-31 23:59:59')
    AND NOT EXISTS (SELECT 1 FROM paid_lines l WHERE l.invoice_no = i.invoice_no AND l.paid_at <= TIMESTAMP '2025-03-31 23:59:59')
)
SELECT u.invoice_no, u.partner, o.client, o.seller,
  CAST(round_even((u.total / 1.16::DOUBLE) * 100, 0) / 100 AS DECIMAL(18, 2)) AS base, u.days_open, b.band, b.factor,
  CASE WHEN u.days_open <= 30 THEN 30 - u.days_open WHEN u.days_open <= 60 THEN 60 - u.days_open
       WHEN u.days_open <= 90 THEN 90 - u.days_open END AS days_left
FROM unpaid u LEFT JOIN alias_owner o ON o.alias = u.partner
JOIN (SELECT coalesce(max_days, 2147483647) AS hi, coalesce(lag(max_days) OVER (ORDER BY coalesce(max_days, 2147483647)), -2147483648) AS lo,
             factor, band FROM collection_bands) b ON u.days_open > b.lo AND u.days_open <= b.hi
