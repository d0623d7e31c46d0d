-- Reference chain of the commission rules in plain SQL (DuckDB dialect), over the
-- input tables registered as views under their names.  Each reference query
-- appends one SELECT to these definitions.  Rows are processed in catalog order
-- one at a time for the priority merge, which states the rule directly.
-- Period of the period-priced queries: 2025-01-01 00:00:00 to 2025-03-31 23:59:59.
params AS (
  SELECT DATE '2025-01-01' AS p_start, DATE '2025-03-31' AS p_end,
         TIMESTAMP '2025-01-01 00:00:00' AS p_lo, TIMESTAMP '2025-03-31 23:59:59' AS p_hi
),
hdr AS (
  SELECT path, sheet, field, min(pos) AS pos FROM (
    SELECT path, sheet, i - 1 AS pos,
           regexp_replace(h, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS field
    FROM (SELECT path, sheet, generate_subscripts(cells, 1) AS i, unnest(cells) AS h
          FROM catalog_sheet WHERE row_no = 0))
  WHERE field IS NOT NULL AND field <> ''
  GROUP BY path, sheet, field
),
hp AS (
  SELECT path, sheet,
    max(pos) FILTER (WHERE field = 'Cliente') AS p_cliente,
    max(pos) FILTER (WHERE field = 'Nombre Fiscal') AS p_fiscal,
    max(pos) FILTER (WHERE field = 'Partner/Nombre') AS p_partner,
    max(pos) FILTER (WHERE field = 'KAM') AS p_kam,
    max(pos) FILTER (WHERE field = 'Plan Comisiones') AS p_plan_com,
    max(pos) FILTER (WHERE field = 'Tipo de Venta') AS p_tipo,
    max(pos) FILTER (WHERE field = 'Mes Inicio') AS p_mes,
    max(pos) FILTER (WHERE field = 'Año Inicio') AS p_anio,
    max(pos) FILTER (WHERE field = 'Sales Lifecycle') AS p_life,
    max(pos) FILTER (WHERE field = 'Handoff') AS p_handoff,
    max(pos) FILTER (WHERE field = 'Margen') AS p_margen,
    max(pos) FILTER (WHERE field = 'Name') AS p_name,
    max(pos) FILTER (WHERE field = 'Nombre2') AS p_nombre2,
    max(pos) FILTER (WHERE field = 'Vendedor') AS p_vendedor,
    max(pos) FILTER (WHERE field = 'Plan') AS p_plan,
    max(pos) FILTER (WHERE field = 'Canal') AS p_canal
  FROM hdr GROUP BY path, sheet
),
raw_mapped AS (
  SELECT d.path, d.sheet, d.row_no,
    CASE WHEN d.sheet = 'Wing' THEN d.cells[h.p_name + 1] ELSE d.cells[h.p_cliente + 1] END AS client,
    d.cells[h.p_fiscal + 1] AS fiscal_name,
    CASE WHEN d.sheet = 'Wing' THEN d.cells[h.p_nombre2 + 1] ELSE d.cells[h.p_partner + 1] END AS alt_name,
    CASE WHEN d.sheet = 'Wing' THEN d.cells[h.p_vendedor + 1] ELSE d.cells[h.p_kam + 1] END AS seller,
    CASE WHEN d.sheet = 'Wing' THEN d.cells[h.p_plan + 1] ELSE d.cells[h.p_plan_com + 1] END AS plan,
    d.cells[h.p_tipo + 1] AS sale_type,
    d.cells[h.p_mes + 1] AS start_month,
    d.cells[h.p_anio + 1] AS start_year,
    d.cells[h.p_life + 1] AS lifecycle,
    CASE WHEN d.sheet = 'clientes' THEN NULL ELSE d.cells[h.p_handoff + 1] END AS handoff,
    CASE WHEN d.sheet = 'Wing' THEN d.cells[h.p_canal + 1] END AS channel,
    d.cells[h.p_margen + 1] AS margin
  FROM catalog_sheet d LEFT JOIN hp h ON h.path = d.path AND h.sheet = d.sheet
  WHERE d.row_no >= 1 AND d.sheet IN ('Margen_Tarifario', 'clientes', 'Wing')
),
markers AS (
  SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                 '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                 'nan', 'null']) AS m
),
mapped_all AS (
  SELECT path, sheet, row_no,
    CASE WHEN sheet <> 'clientes' AND client IN (SELECT m FROM markers) THEN NULL ELSE client END AS client,
    CASE WHEN sheet <> 'clientes' AND fiscal_name IN (SELECT m FROM markers) THEN NULL ELSE fiscal_name END AS fiscal_name,
    CASE WHEN sheet <> 'clientes' AND alt_name IN (SELECT m FROM markers) THEN NULL ELSE alt_name END AS alt_name,
    CASE WHEN sheet <> 'clientes' AND seller IN (SELECT m FROM markers) THEN NULL ELSE seller END AS seller,
    CASE WHEN sheet <> 'clientes' AND plan IN (SELECT m FROM markers) THEN NULL ELSE plan END AS plan,
    CASE WHEN sheet <> 'clientes' AND sale_type IN (SELECT m FROM markers) THEN NULL ELSE sale_type END AS sale_type,
    CASE WHEN sheet <> 'clientes' AND start_month IN (SELECT m FROM markers) THEN NULL ELSE start_month END AS start_month,
    CASE WHEN sheet <> 'clientes' AND start_year IN (SELECT m FROM markers) THEN NULL ELSE start_year END AS start_year,
    CASE WHEN sheet <> 'clientes' AND lifecycle IN (SELECT m FROM markers) THEN NULL ELSE lifecycle END AS lifecycle,
    CASE WHEN sheet <> 'clientes' AND handoff IN (SELECT m FROM markers) THEN NULL ELSE handoff END AS handoff,
    CASE WHEN sheet <> 'clientes' AND channel IN (SELECT m FROM markers) THEN NULL ELSE channel END AS channel,
    CASE WHEN sheet <> 'clientes' AND margin IN (SELECT m FROM markers) THEN NULL ELSE margin END AS margin
  FROM raw_mapped
),
mapped AS (
  SELECT * FROM mapped_all
  WHERE NOT (sheet = 'clientes'
             AND coalesce(regexp_replace(client, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') = '')
),
trimmed AS (
  SELECT path, sheet, row_no,
    nullif(regexp_replace(client, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS t_client,
    nullif(regexp_replace(fiscal_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS t_fiscal,
    nullif(regexp_replace(alt_name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS t_alt,
    regexp_replace(seller, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_seller,
    upper(regexp_replace(plan, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS u_plan,
    regexp_replace(sale_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_sale,
    regexp_replace(start_month, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_month,
    regexp_replace(start_year, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_year,
    regexp_replace(lifecycle, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_life,
    nullif(regexp_replace(handoff, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS t_handoff,
    upper(regexp_replace(channel, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS u_channel
  FROM mapped
),
titled AS (
  SELECT *,
    CASE WHEN t_seller IS NULL THEN NULL ELSE array_to_string(list_transform(
      regexp_extract_all(t_seller, '\p{L}+|\P{L}+'),
      lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END
      AS title_seller
  FROM trimmed
),
decided AS (
  SELECT *,
    CASE sheet
      WHEN 'Margen_Tarifario' THEN coalesce(t_seller, '') <> ''
        AND upper(t_seller) NOT IN ('NAN', 'NONE', 'NAT')
        AND len(regexp_split_to_array(t_seller, '[\s\x{0B}\x{85}\p{Z}]+')) <= 4
      WHEN 'clientes' THEN coalesce(t_seller, '') NOT IN ('', 'nan', 'None', 'NaN')
      ELSE coalesce(title_seller, 'Nan') NOT IN ('', 'nan', 'None', 'NaN', 'Nan')
    END AS kept
  FROM titled
),
catalogs AS (
  SELECT
    CASE sheet WHEN 'Margen_Tarifario' THEN 'main' WHEN 'clientes' THEN 'fallback' ELSE 'wing' END AS source,
    CASE sheet WHEN 'Margen_Tarifario' THEN 0 WHEN 'clientes' THEN 1 ELSE 2 END AS src_rank,
    path, row_no, t_client AS client, t_fiscal AS fiscal_name, t_alt AS alt_name,
    CASE WHEN sheet = 'Wing' THEN title_seller ELSE t_seller END AS seller,
    CASE WHEN u_plan IN ('A', 'B', 'C', 'D') THEN u_plan
         WHEN regexp_matches(u_plan, 'PLAN[\s\x{0B}\x{85}\p{Z}]+[A-D]')
           THEN regexp_extract(u_plan, 'PLAN[\s\x{0B}\x{85}\p{Z}]+([A-D])', 1)
         ELSE 'D' END AS plan,
    CASE WHEN starts_with(upper(t_sale), 'OUTBOUND') THEN 'Outbound Sale'
         WHEN starts_with(upper(t_sale), 'INBOUND') THEN 'Inbound Sale'
         ELSE nullif(t_sale, '') END AS sale_type,
    coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(t_month, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN TRY_CAST(t_month AS DOUBLE) END) AS INTEGER), 1) AS start_month,
    coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(t_year, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           THEN TRY_CAST(t_year AS DOUBLE) END) AS INTEGER), 2024) AS start_year,
    CASE WHEN t_life IN ('Hunter', 'Farmer', 'Whale', 'Executive Sponsor', 'Transition') THEN t_life
         ELSE 'Transition' END AS lifecycle,
    CASE WHEN sheet = 'clientes' THEN NULL ELSE t_handoff END AS handoff,
    CASE WHEN sheet = 'Wing' THEN (CASE WHEN u_channel IN ('WING', 'WMS') THEN u_channel ELSE 'WING' END)
         ELSE 'WMS' END AS channel
  FROM decided WHERE kept
),
cleaned AS (
  SELECT *, list_sort(list_distinct(list_filter(
      [upper(client), upper(fiscal_name), upper(alt_name)],
      lambda k: k IS NOT NULL AND k <> '' AND k NOT IN ('NAN', 'NONE')))) AS aliases
  FROM catalogs
),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY src_rank, path, row_no) AS k FROM cleaned WHERE src_rank > 0
),
main_claims AS (
  SELECT coalesce(list(DISTINCT a), []::VARCHAR[]) AS claimed
  FROM (SELECT unnest(aliases) AS a FROM cleaned WHERE src_rank = 0)
),
walk(k, claimed, kept) AS (
  SELECT 0::BIGINT, (SELECT claimed FROM main_claims), NULL::BOOLEAN
  UNION ALL
  SELECT o.k,
    CASE WHEN list_has_any(w.claimed, o.aliases) THEN w.claimed ELSE list_concat(w.claimed, o.aliases) END,
    NOT list_has_any(w.claimed, o.aliases)
  FROM walk w JOIN ordered o ON o.k = w.k + 1
),
merged AS (
  SELECT * FROM cleaned WHERE src_rank = 0
  UNION ALL
  SELECT o.* EXCLUDE (k) FROM ordered o JOIN walk w ON w.k = o.k WHERE w.kept
),
offers AS (
  SELECT unnest(aliases) AS alias, * FROM merged
),
alias_owner AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY alias
                                 ORDER BY start_year DESC, start_month DESC, src_rank DESC,
                                          path DESC, row_no DESC) AS rn
    FROM offers) WHERE rn = 1
),
inv AS (
  SELECT
    nullif(regexp_replace(invoice_no, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS invoice_no,
    upper(nullif(regexp_replace(partner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '')) AS partner,
    regexp_replace(invoiced_at, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_inv,
    regexp_replace(due_at, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_due,
    nullif(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS status,
    nullif(regexp_replace(cfdi_status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS cfdi_status,
    nullif(regexp_replace(sat_status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS sat_status,
    regexp_replace(total, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS t_total
  FROM invoice_register
),
inv_clean AS (
  SELECT invoice_no, partner,
    coalesce(
      CASE WHEN regexp_full_match(t_inv, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t_inv, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(t_inv, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t_inv, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(t_inv, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t_inv, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(t_inv, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t_inv, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(t_inv, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(t_inv, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(t_inv, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(t_inv, '%Y/%m/%d') END
    ) AS invoiced_at,
    coalesce(
      CASE WHEN regexp_full_match(t_due, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t_due, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match(t_due, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(t_due, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(t_due, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(t_due, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(t_due, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(t_due, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(t_due, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(t_due, '%d-%m-%Y') END,
      CASE WHEN regexp_full_match(t_due, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(t_due, '%Y/%m/%d') END
    ) AS due_at,
    status, cfdi_status, sat_status,
    coalesce(CASE WHEN regexp_full_match(t_total, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(t_total AS DOUBLE) END, 0.0::DOUBLE) AS total
  FROM inv
),
valid AS (
  SELECT * FROM inv_clean
  WHERE status = 'Registrado' AND cfdi_status = 'Firmado' AND sat_status = 'Validado'
    AND invoice_no IS NOT NULL
),
paid_lines AS (
  SELECT line_id,
    nullif(regexp_replace(invoice_no, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '') AS invoice_no,
    paid_at
  FROM payment_ledger
  WHERE regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'Pagado'
),
latest AS (
  SELECT invoice_no, max(paid_at) AS paid_at FROM paid_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
),
joined AS (
  SELECT v.invoice_no, v.partner, v.invoiced_at, v.total, l.paid_at
  FROM valid v JOIN latest l ON l.invoice_no = v.invoice_no
),
amounts AS (
  SELECT *,
    round_even((total / 1.16::DOUBLE) * 100, 0) / 100 AS base_amount,
    CAST(round_even((total / 1.16::DOUBLE) * 100, 0) / 100 AS DECIMAL(18, 2)) AS base,
    CASE WHEN invoiced_at IS NULL OR paid_at IS NULL THEN 0
         ELSE CAST(floor((epoch_us(paid_at) - epoch_us(invoiced_at)) / 86400000000.0) AS INTEGER) END AS days_late
  FROM joined
),
paid AS (
  SELECT a.* FROM amounts a, params p WHERE a.paid_at BETWEEN p.p_lo AND p.p_hi
),
volume AS (
  SELECT partner, count(*) AS invoices, CAST(sum(base) AS DECIMAL(18, 2)) AS volume
  FROM paid GROUP BY partner
),
rates AS (
  SELECT channel AS r_channel, plan AS r_plan,
    max(rate) FILTER (WHERE schedule = 'inbound_base') AS inbound_base,
    max(rate) FILTER (WHERE schedule = 'inbound_high') AS inbound_high,
    max(rate) FILTER (WHERE schedule = 'outbound') AS outbound
  FROM rate_card GROUP BY channel, plan
),
priced_partner AS (
  SELECT v.partner, v.volume, o.*,
    greatest(1, (year(p.p_end) - o.start_year) * 12 + (month(p.p_end) - o.start_month) + 1) AS age,
    coalesce(upper(regexp_replace(o.handoff, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '')
      NOT IN ('', 'NAN', 'NONE') AS is_handoff,
    r.inbound_base, r.inbound_high, r.outbound
  FROM volume v JOIN alias_owner o ON o.alias = v.partner
  CROSS JOIN params p
  LEFT JOIN rates r ON r.r_channel = (CASE WHEN o.channel IN ('WING', 'WMS') THEN o.channel ELSE 'WING' END)
                   AND r.r_plan = o.plan
),
ruled AS (
  SELECT *,
    CASE
      WHEN lifecycle IN ('Whale', 'Executive Sponsor') THEN {'role': 'Executive Sponsor', 'rate': 0.01::DOUBLE, 'note': 'Executive Sponsor'}
      WHEN lifecycle = 'Farmer' THEN {'role': 'Farmer', 'rate': 0.01::DOUBLE, 'note': 'Farmer'}
      WHEN lifecycle = 'Transition' AND age > 12 THEN {'role': 'Farmer', 'rate': 0.01::DOUBLE, 'note': 'Farmer (mes ' || age || ')'}
      WHEN coalesce(sale_type = 'Outbound Sale', false) THEN {'role': 'Hunter', 'rate': outbound, 'note': 'Hunter Outbound Plan ' || plan}
      WHEN volume > 150000 THEN {'role': 'Hunter', 'rate': inbound_high, 'note': 'Hunter Inbound >150,000 MXN'}
      WHEN age <= 6 THEN {'role': 'Hunter', 'rate': inbound_base, 'note': 'Hunter Inbound base mes ' || age}
      WHEN is_handoff THEN {'role': 'Hunter', 'rate': 0.0::DOUBLE, 'note': 'Hunter Inbound Handoff mes ' || age || ' (0%)'}
      ELSE {'role': 'Hunter', 'rate': inbound_base, 'note': 'Hunter Inbound mes ' || age}
    END AS rule
  FROM priced_partner
),
banded AS (
  SELECT p.*, b.band, b.factor,
    r.rule.role AS role, r.rule.rate AS rate, r.rule.note AS note,
    r.source, r.path, r.row_no, r.client, r.fiscal_name, r.seller, r.plan, r.sale_type,
    r.channel, r.lifecycle, r.age, r.inbound_base, r.inbound_high, r.outbound
  FROM paid p JOIN ruled r ON r.partner = p.partner
  JOIN (SELECT coalesce(max_days, 2147483647) AS hi,
               coalesce(lag(max_days) OVER (ORDER BY coalesce(max_days, 2147483647)), -2147483648) AS lo,
               factor, band FROM collection_bands) b
    ON p.days_late > b.lo AND p.days_late <= b.hi
),
gross_step AS (
  SELECT *, base_amount * rate AS gx FROM banded
),
gross_rounded AS (
  SELECT *,
    CASE WHEN abs(gx * 100 - round_even(gx * 100, 0)) = 0.5
              AND ((gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx)) * 100 - gx * 100
                   + (gx - (gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx))) * 100) <> 0
         THEN (gx * 100 + sign((gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx)) * 100 - gx * 100
                   + (gx - (gx * 134217729.0::DOUBLE - (gx * 134217729.0::DOUBLE - gx))) * 100) * 0.5::DOUBLE) / 100
         ELSE round_even(gx * 100, 0) / 100 END AS gross_amount
  FROM gross_step
),
net_step AS (
  SELECT *, gross_amount * factor AS nx FROM gross_rounded
),
detail AS (
  SELECT *,
    CASE WHEN abs(nx * 100 - round_even(nx * 100, 0)) = 0.5
              AND ((nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx)) * 100 - nx * 100
                   + (nx - (nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx))) * 100) <> 0
         THEN (nx * 100 + sign((nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx)) * 100 - nx * 100
                   + (nx - (nx * 134217729.0::DOUBLE - (nx * 134217729.0::DOUBLE - nx))) * 100) * 0.5::DOUBLE) / 100
         ELSE round_even(nx * 100, 0) / 100 END AS net_amount,
    CAST(gross_amount AS DECIMAL(18, 2)) AS gross,
    '01/01/2025 – 31/03/2025' AS period,
    total AS collected
  FROM net_step
),
detail_out AS (
  SELECT *, CAST(net_amount AS DECIMAL(18, 2)) AS net FROM detail
),
rep AS (
  SELECT * FROM detail_out WHERE seller IS NOT NULL AND seller NOT IN ('', 'nan', 'None', '—')
),
seller_tot AS (
  SELECT seller, count(*) AS clients,
    CAST(sum(b) AS DECIMAL(18, 2)) AS base, CAST(sum(g) AS DECIMAL(18, 2)) AS gross,
    CAST(sum(n) AS DECIMAL(18, 2)) AS net,
    sum(h) AS hunter, sum(f) AS farmer, sum(es) AS executive_sponsor, sum(tr) AS transition
  FROM (SELECT seller, client, sum(base) AS b, sum(gross) AS g, sum(net) AS n,
               max(CASE WHEN lifecycle = 'Hunter' THEN 1 ELSE 0 END) AS h,
               max(CASE WHEN lifecycle = 'Farmer' THEN 1 ELSE 0 END) AS f,
               max(CASE WHEN lifecycle = 'Executive Sponsor' THEN 1 ELSE 0 END) AS es,
               max(CASE WHEN lifecycle = 'Transition' THEN 1 ELSE 0 END) AS tr
        FROM rep GROUP BY seller, client)
  GROUP BY seller
)
