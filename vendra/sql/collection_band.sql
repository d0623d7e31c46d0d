-- collection_band: reference result, appended to the commission chain.
SELECT DISTINCT a.days_late, b.band FROM amounts a JOIN (SELECT coalesce(max_days, 2147483647) AS hi, coalesce(lag(max_days) OVER (ORDER BY coalesce(max_days, 2147483647)), -2147483648) AS lo, factor, band FROM collection_bands) b ON a.days_late > b.lo AND a.days_late <= b.hi
