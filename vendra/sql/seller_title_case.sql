-- seller_title_case: reference result, appended to the commission chain.
SELECT path, row_no, m.seller AS raw_seller, d.title_seller AS seller FROM mapped m JOIN titled d USING (path, sheet, row_no) WHERE sheet = 'Wing' AND m.seller IS NOT NULL
