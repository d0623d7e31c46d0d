-- tax_exclusive_base: reference result, appended to the commission chain.
SELECT invoice_no, total, CAST(round_even((total / 1.16::DOUBLE) * 100, 0) / 100 AS DECIMAL(18, 2)) AS base FROM inv_clean
