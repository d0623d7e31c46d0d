-- period_filter: reference result, appended to the commission chain.
SELECT invoice_no, paid_at FROM latest, params WHERE paid_at BETWEEN p_lo AND p_hi
