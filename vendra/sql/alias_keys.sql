-- alias_keys: reference result, appended to the commission chain.
SELECT source, path, row_no, aliases FROM cleaned
