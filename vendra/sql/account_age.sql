-- account_age: reference result, appended to the commission chain.
SELECT alias, start_month, start_year, CAST(greatest(1, (2025 - start_year) * 12 + 3 - start_month + 1) AS INTEGER) AS age FROM alias_owner
