-- period_kpis: reference result, appended to the commission chain.
SELECT (SELECT count(*) FROM paid) AS total_invoices, coalesce(CAST(sum(base) AS DECIMAL(18, 2)), 0) AS total_base, coalesce(CAST(sum(net) AS DECIMAL(18, 2)), 0) AS total_commission, '01/01/2025 – 31/03/2025' AS period FROM seller_tot
