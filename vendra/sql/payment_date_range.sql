-- payment_date_range: reference result, appended to the commission chain.
SELECT CAST(min(paid_at) AS DATE) AS first_date, CAST(max(paid_at) AS DATE) AS last_date FROM paid_lines
