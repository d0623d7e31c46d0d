-- late_payment_shift: reference result, appended to the commission chain.
SELECT invoice_no, min(paid_at) FILTER (WHERE paid_at BETWEEN p_lo AND p_hi) AS first_paid_in_period, max(paid_at) AS latest_paid FROM paid_lines, params WHERE invoice_no IN (SELECT invoice_no FROM joined) GROUP BY invoice_no, p_hi, p_lo HAVING first_paid_in_period IS NOT NULL AND max(paid_at) > p_hi
