-- seller_list: reference result, appended to the commission chain.
SELECT DISTINCT seller FROM rep
