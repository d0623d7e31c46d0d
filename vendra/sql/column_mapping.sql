-- column_mapping: reference result, appended to the commission chain.
SELECT path, sheet, row_no, client, fiscal_name, alt_name, seller, plan, sale_type, start_month, start_year, lifecycle, handoff, channel, margin FROM mapped
