-- unmatched_partners: reference result, appended to the commission chain.
SELECT DISTINCT p.partner FROM paid p LEFT JOIN alias_owner o ON o.alias = p.partner WHERE o.alias IS NULL
