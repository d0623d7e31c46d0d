-- alias_index: reference result, appended to the commission chain.
SELECT alias, source, path, row_no, client, fiscal_name, seller, plan, sale_type, start_month, start_year, lifecycle, handoff, channel FROM alias_owner
