-- date_parse: reference result, appended to the commission chain.
SELECT r.invoiced_at AS raw, c.invoiced_at FROM invoice_register r POSITIONAL JOIN inv_clean c
