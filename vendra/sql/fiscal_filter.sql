-- fiscal_filter: reference result, appended to the commission chain.
SELECT invoice_no, partner, invoiced_at, due_at, status, cfdi_status, sat_status, total FROM inv_clean WHERE status = 'Registrado' AND cfdi_status = 'Firmado' AND sat_status = 'Validado'
