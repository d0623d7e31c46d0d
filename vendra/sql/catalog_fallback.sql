-- catalog_fallback: reference result, appended to the commission chain.
SELECT source, path, row_no, client, fiscal_name, alt_name, seller, plan, sale_type, start_month, start_year, lifecycle, handoff, channel FROM catalogs WHERE source = 'fallback'
