"""Marketplace analytics on Spark.

Cleans raw order, item, payment, review, product, seller, customer and
location tables; computes revenue, delivery and review KPIs; segments
customers by recency and spend; and keeps those results current from
streams. Every operator is a function from DataFrames to a DataFrame built
from Spark's own functions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
