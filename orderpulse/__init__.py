"""orderpulse: order-fulfillment analytics on Spark.

The library loads delivery orders into a typed table, checks the table's
integrity rules, lays the data out for selective reads and computes the
fulfillment KPIs (average processing time, fulfillment rate, cancellation
rate) and their breakdowns. Everything is expressed with DataFrame and
Spark SQL operators so that Catalyst and AQE choose the physical plan.

Layout of the package:

- ``schema``      declared columns and types of the stored tables
- ``functions``   column expressions (processing minutes, exact ratios, text parsing)
- ``sources``     readers for the stored tables and the versioned orders table
- ``operators``   DataFrame -> DataFrame jobs (KPIs, checks, feed intake, layouts, models)
- ``plans``       named jobs that read tables from a folder and run operators
- ``streaming``   Structured Streaming intake of feed batches and running KPIs
"""

from orderpulse.schema import ORDER_COLUMNS, ORDERS_SCHEMA, FEED_SCHEMA, STATUSES

__all__ = ["ORDER_COLUMNS", "ORDERS_SCHEMA", "FEED_SCHEMA", "STATUSES"]
