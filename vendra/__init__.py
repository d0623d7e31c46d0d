"""vendra: sales-commission and collections analytics on Spark.

The library turns raw client catalogs, an invoice register and a payment
ledger into per-invoice commission detail and per-client, per-seller and
company-wide reports.  Every step is a DataFrame transformation, so the same
code runs on a laptop and on a cluster.
"""

from vendra.plans.periods import Period

__all__ = ["Period"]
