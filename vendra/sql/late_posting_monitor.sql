-- late_posting_monitor: reference result, appended to the commission chain.
SELECT CAST(posted_at AS DATE) AS posting_date, count(*) AS lines, count(*) FILTER (WHERE paid_at IS NOT NULL AND posted_at > paid_at + INTERVAL 30 DAY) AS late_lines, count(*) FILTER (WHERE paid_at IS NOT NULL AND posted_at > paid_at + INTERVAL 30 DAY AND regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = 'Pagado') AS paid_late_lines FROM payment_ledger GROUP BY ALL
