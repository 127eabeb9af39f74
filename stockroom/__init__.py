"""stockroom: retail sales and inventory analytics on Apache Spark.

Reports over a clothing retailer's ERP extracts (order headers, till
entries, the stock ledger and the product catalog), expressed as lazy
DataFrame plans so Catalyst and AQE choose the physical strategy:

* ``stockroom.plans.stock``      stock on hand and value per variant
* ``stockroom.plans.outflow``    cancellation-aware sales and returns
* ``stockroom.plans.sales``      daily, weekday and period sales reports
* ``stockroom.plans.catalog``    catalog valuation and product dimension
* ``stockroom.plans.refresh``    incremental loads and keyed upserts
* ``stockroom.streaming``        the same jobs as Structured Streaming
* ``stockroom.jobs``             ready-to-run jobs of (spark, tables_dir)
"""

__version__ = "0.1.0"
