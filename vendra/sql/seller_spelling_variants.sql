-- seller_spelling_variants: reference result, appended to the commission chain.
SELECT seller_key, list_sort(list(DISTINCT seller)) AS spellings, count(*) AS rows FROM (SELECT regexp_replace(lower(regexp_replace(seller, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g') AS seller_key, seller FROM merged) GROUP BY seller_key HAVING count(DISTINCT seller) >= 2
