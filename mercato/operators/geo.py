"""Zip-prefix centroids attached to customers and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.cleaning import geolocation_centroids


def prefix_centroids(geolocation: DataFrame, prefix: str) -> DataFrame:
    """The centroid of each zip prefix, named ``prefix``: lat and lng."""
    return geolocation_centroids(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias(prefix),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
    )


def attach_centroids(df: DataFrame, key: str, prefix: str, geolocation: DataFrame) -> DataFrame:
    """``key``, ``prefix`` and the prefix's centroid (null when none).

    Centroids are at most one row per prefix; adaptive execution broadcasts
    them when their measured size allows and shuffles otherwise.
    """
    return df.select(key, prefix).join(prefix_centroids(geolocation, prefix), prefix, "left").select(key, prefix, "lat", "lng")


def customer_centroids(customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    return attach_centroids(customers, "customer_id", "customer_zip_code_prefix", geolocation)


def seller_centroids(sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    return attach_centroids(sellers, "seller_id", "seller_zip_code_prefix", geolocation)


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

_CENTROIDS = """(SELECT geolocation_zip_code_prefix AS prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1)"""

CUSTOMER_CENTROIDS_SQL = f"""
SELECT c.customer_id, c.customer_zip_code_prefix, g.lat, g.lng
FROM customers c LEFT JOIN {_CENTROIDS} g ON g.prefix = c.customer_zip_code_prefix
"""

SELLER_CENTROIDS_SQL = f"""
SELECT s.seller_id, s.seller_zip_code_prefix, g.lat, g.lng
FROM sellers s LEFT JOIN {_CENTROIDS} g ON g.prefix = s.seller_zip_code_prefix
"""
