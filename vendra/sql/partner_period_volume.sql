-- partner_period_volume: reference result, appended to the commission chain.
SELECT partner, invoices, volume, volume > 150000 AS high_volume FROM volume
