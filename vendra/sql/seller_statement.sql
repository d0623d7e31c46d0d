-- seller_statement: reference result, appended to the commission chain.
SELECT seller, line_no, concept, text_value, num_value FROM (SELECT seller, 1 AS line_no, 'Vendedor' AS concept, seller AS text_value, NULL::DECIMAL(18, 2) AS num_value FROM seller_tot UNION ALL SELECT seller, 2, 'Período', '01/01/2025 — 31/03/2025', NULL FROM seller_tot UNION ALL SELECT seller, 3, 'Clientes activos', NULL, clients FROM seller_tot UNION ALL SELECT seller, 4, '  — Hunter', NULL, hunter FROM seller_tot UNION ALL SELECT seller, 5, '  — Farmer', NULL, farmer FROM seller_tot UNION ALL SELECT seller, 6, '  — Executive Sponsor', NULL, executive_sponsor FROM seller_tot UNION ALL SELECT seller, 7, '  — Transition', NULL, transition FROM seller_tot UNION ALL SELECT seller, 8, 'Base Comisionable MXN (÷1.16)', NULL, base FROM seller_tot UNION ALL SELECT seller, 9, 'Comisión base MXN', NULL, gross FROM seller_tot UNION ALL SELECT seller, 10, 'Impacto cobranza MXN', NULL, gross - net FROM seller_tot UNION ALL SELECT seller, 11, 'TOTAL COMISIÓN MXN', NULL, net FROM seller_tot)
