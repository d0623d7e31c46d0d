-- duplicate_invoice_audit: reference result, appended to the commission chain.
SELECT invoice_no, count(*) AS rows, count(DISTINCT total) AS distinct_totals, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM valid v2 WHERE v2.invoice_no = v.invoice_no)) AS exact_copies, coalesce(list_sort(list(DISTINCT partner) FILTER (WHERE partner IS NOT NULL)), []::VARCHAR[]) AS partners FROM valid v GROUP BY invoice_no HAVING count(*) >= 2
