-- alias_owner_conflicts: reference result, appended to the commission chain.
SELECT f.alias, count(*) AS rows, list_sort(list(DISTINCT f.seller)) AS sellers, any_value(o.seller) AS owner_seller FROM offers f JOIN alias_owner o ON o.alias = f.alias GROUP BY f.alias HAVING count(DISTINCT f.seller) >= 2
