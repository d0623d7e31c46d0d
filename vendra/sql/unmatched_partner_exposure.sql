-- unmatched_partner_exposure: reference result, appended to the commission chain.
SELECT p.partner, count(*) AS invoices, CAST(sum(p.base) AS DECIMAL(18, 2)) AS base, min(p.paid_at) AS first_paid, max(p.paid_at) AS last_paid FROM paid p LEFT JOIN alias_owner o ON o.alias = p.partner WHERE o.alias IS NULL GROUP BY p.partner
