-- seller_filter: reference result, appended to the commission chain.
SELECT path, sheet, row_no, CASE WHEN sheet = 'Wing' THEN nullif(title_seller, '') ELSE nullif(t_seller, '') END AS seller, kept FROM decided
