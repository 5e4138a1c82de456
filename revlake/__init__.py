"""revlake: product-review analytics on Spark.

The library turns raw review and product feeds into cleaned staging data, a
review-to-product join and a set of reporting marts. Every step is a
DataFrame-in, DataFrame-out function, so the same code runs on a laptop and on
a cluster; jobs that read or write storage take their paths as arguments.

Layout:

* ``functions``  column expressions for cleaning, rounding and JSON keys
* ``sources``    input tables, JSON Lines feeds and the dated snapshot store
* ``operators``  staging, the join, marts and analytical reports
* ``plans``      whole jobs: ingest, mart refresh, backfills, SQL publishing
* ``streaming``  Structured Streaming versions of ingest, dedup and refresh
"""

__version__ = "0.1.0"
