"""shelfsight: stock-out risk analytics for retail inventory on Apache Spark.

The library turns a daily store-item panel (sales, closing stock, shipments,
price, promotion and holiday flags) into stock ledgers, stock-out labels,
time-series features, a time split, a boosted-tree classifier, evaluation
reports and batch or streaming scores.  Every step is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, window
functions and MLlib, so Catalyst plans and distributes the work.
"""

__version__ = "0.2.0"
