-- invoice_validity_breakdown: reference result, appended to the commission chain.
SELECT status, cfdi_status, sat_status, count(*) AS rows, sum(total) AS total, coalesce(status = 'Registrado' AND cfdi_status = 'Firmado' AND sat_status = 'Validado', false) AS valid FROM inv_clean GROUP BY ALL
