-- lifecycle_counts: reference result, appended to the commission chain.
SELECT seller, clients AS active_clients, hunter, farmer, executive_sponsor, transition FROM seller_tot
