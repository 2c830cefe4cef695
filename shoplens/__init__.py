"""shoplens: real-time analytics for an online shop, built on Spark DataFrames.

Raw inputs are the app log (``log_lines``) and the shop database's change feed
(``db_changes``). From them the library derives the daily-active-device table,
the order table, coupon-abuse alerts and the sale-detail table, and answers the
dashboard's questions over them: cards, hourly curves, province sales and the
keyword sale search with age and gender shares.

Layout:

* ``functions``  column expressions (JSON bodies, clock fields, text tokens)
* ``operators``  DataFrame -> DataFrame transforms shared by batch and streams
* ``sources``    table readers, replay of recorded feeds, keyed Parquet sinks
* ``streaming``  the continuous jobs (Structured Streaming)
* ``plans``      ready-to-run jobs over a folder of input tables
"""

__version__ = "0.1.0"
