"""dashcart: quick-commerce analytics on Spark.

Staging, star schema, customer scoring, metric tables, reports, data tests and
streams over nine raw operational feeds, as DataFrame jobs. Start with
``dashcart.plans.jobs`` (one function per query) or ``dashcart.plans.warehouse.Warehouse``.
"""

__version__ = "0.1.0"
