"""tillroll: sales analytics for order and line-item data on Apache Spark.

The library answers the questions a music store asks of its sales tables
(genre shares, representative performance, market metrics, whole-album
purchases, data quality, trends) as lazy DataFrame plans. Every operator
takes DataFrames or a loaded :class:`~tillroll.sources.store.Store` and
returns a DataFrame; nothing is collected to the driver.
"""

__version__ = "0.1.0"
