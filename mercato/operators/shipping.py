"""How far and how long parcels travel: profiles by distance, and the range of
days that can be promised on a route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.sqltext import DELAY, DELIVERED_ITEMS_CTE, DELIVERY
from mercato.functions.timefn import floor_days, timestamp_literal
from mercato.operators.facts import DELIVERED, delivered_items, delivered_orders
from mercato.operators.geo import prefix_centroids

EARTH_KM = 6371.0
BAND_KM = 100

# Orders from here on are new to what is learned from past ones.
CUTOFF = "2018-05-01 00:00:00"


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Kilometres between two points on a sphere; null if one is unknown."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))


def prefix_distances(pairs: DataFrame, geolocation: DataFrame) -> DataFrame:
    """``pairs`` (customer and seller zip prefix, and more) with ``km``."""
    for prefix, mark in (("customer_zip_code_prefix", "c"), ("seller_zip_code_prefix", "s")):
        points = prefix_centroids(geolocation, prefix).withColumnsRenamed({"lat": f"_{mark}_lat", "lng": f"_{mark}_lng"})
        pairs = pairs.join(points, prefix, "left")
    km = great_circle_km(*(F.col(c) for c in ("_c_lat", "_c_lng", "_s_lat", "_s_lng")))
    return pairs.withColumn("km", km).drop("_c_lat", "_c_lng", "_s_lat", "_s_lng")


def shipping_distance_profile(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame, band_km: int = BAND_KM
) -> DataFrame:
    """Freight, delivery days and late share of delivered items per band of
    distance between seller and customer; items without a known distance are
    in the band null.

    Items are summed per pair of zip prefixes first, so a hot seller or zip
    prefix is small before any centroid is joined.
    """
    start, end = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    base = delivered_items(orders, items).select(
        "customer_id", "seller_id", "freight_value", floor_days(end, start).alias("days"), floor_days(end, F.col("order_estimated_delivery_date")).alias("delay")
    )
    base = base.join(customers.select("customer_id", "customer_zip_code_prefix"), "customer_id").join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id")
    sums = {"items": F.count(F.lit(1)), "freight": F.sum("freight_value"), "days": F.sum("days"), "dated": F.count("days"), "late": F.count_if(F.col("delay") >= 1), "timed": F.count("delay")}
    per_pair = base.groupBy("customer_zip_code_prefix", "seller_zip_code_prefix").agg(*(c.alias(n) for n, c in sums.items()))
    band = (F.floor(F.col("km") / band_km) * band_km).cast("int")
    per_band = prefix_distances(per_pair, geolocation).groupBy(band.alias("band_km")).agg(*(F.sum(n).alias(n) for n in sums))
    ratio = lambda a, b: F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))
    return per_band.select(
        "band_km", "items", ratio("freight", "items").alias("avg_freight"), ratio("days", "dated").alias("avg_delivery_days"), (100 * ratio("late", "timed")).alias("late_pct")
    )


def delivery_estimate_ranges(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, cutoff: str = CUTOFF, share: float = 0.9
) -> DataFrame:
    """Per route from seller state to customer state the range of days in which
    ``share`` of its past orders arrived, and how later orders fared in it.

    Past orders were purchased and delivered before ``cutoff``. A route's orders
    are counted per number of days; such counts add up over tasks and runs, and
    give exact quantiles however many orders there are.
    """
    at, delivered = timestamp_literal(cutoff), F.col("order_delivered_customer_date")
    timed = delivered_orders(orders, DELIVERED).select("order_id", "customer_id", "order_purchase_timestamp", delivered, floor_days(delivered, F.col("order_purchase_timestamp")).alias("days"))
    timed = timed.where("days is not null").join(customers.select("customer_id", "customer_state"), "customer_id")
    routes = items.select("order_id", "seller_id").join(sellers.select("seller_id", "seller_state"), "seller_id").select("order_id", "seller_state").distinct()
    later = F.col("order_purchase_timestamp") >= at
    past = (F.col("order_purchase_timestamp") < at) & (delivered < at)
    route = ["seller_state", "customer_state"]
    counts = timed.join(routes, "order_id").groupBy(*route, "days").agg(F.count_if(past).alias("past"), F.count_if(later).alias("later"))

    # One row per route and number of days from here on.
    whole = Window.partitionBy(*route)
    below = F.sum("past").over(whole.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"below": below, "orders": F.sum("past").over(whole)}).where("orders > 0")
    value_at = lambda level: F.min(F.when((F.col("past") > 0) & (F.col("below") >= level * F.col("orders")), F.col("days"))).over(whole)
    ranged = ranked.withColumns({"low_days": value_at((1 - share) / 2), "high_days": value_at((1 + share) / 2)})
    within = F.when(F.col("days").between(F.col("low_days"), F.col("high_days")), F.col("later")).otherwise(0)
    return ranged.groupBy(*route, "orders", "low_days", "high_days").agg(F.sum("later").alias("later_orders"), F.sum(within).alias("later_within"))


def share_within(ranges: DataFrame) -> DataFrame:
    """The share of all later orders that arrived within their route's range."""
    return ranges.agg(F.sum("later_orders").alias("later_orders"), F.try_divide(F.sum("later_within"), F.sum("later_orders")).alias("share_within"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

_POINTS = "(SELECT geolocation_zip_code_prefix AS prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng FROM geolocation GROUP BY 1)"

SHIPPING_DISTANCE_PROFILE_SQL = f"""
WITH {DELIVERED_ITEMS_CTE},
placed AS (
  SELECT d.*, {DELIVERY} AS days, {DELAY} AS delay,
    sin(radians(b.lat - a.lat) / 2) ** 2 + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2 AS half
  FROM delivered_items d JOIN customers c ON c.customer_id = d.customer_id JOIN sellers s ON s.seller_id = d.seller_id
  LEFT JOIN {_POINTS} a ON a.prefix = c.customer_zip_code_prefix LEFT JOIN {_POINTS} b ON b.prefix = s.seller_zip_code_prefix)
SELECT CAST(floor(2 * 6371 * asin(sqrt(CASE WHEN half > 1 THEN 1 ELSE half END)) / 100) * 100 AS INT) AS band_km, COUNT(*) AS items,
  AVG(CAST(freight_value AS DOUBLE)) AS avg_freight, AVG(days) AS avg_delivery_days,
  100.0 * COUNT(*) FILTER (WHERE delay >= 1) / NULLIF(COUNT(delay), 0) AS late_pct
FROM placed GROUP BY 1
"""

DELIVERY_ESTIMATE_RANGES_SQL = f"""
WITH trips AS (
  SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, {DELIVERY} AS days,
    order_purchase_timestamp >= '{CUTOFF}' AS later,
    order_purchase_timestamp < '{CUTOFF}' AND order_delivered_customer_date < '{CUTOFF}' AS past
  FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id JOIN order_items i ON i.order_id = o.order_id
  JOIN sellers s ON s.seller_id = i.seller_id
  WHERE o.order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
ranges AS (
  SELECT seller_state, customer_state, COUNT(*) AS orders,
    quantile_disc(days, 0.05) AS low_days, quantile_disc(days, 0.95) AS high_days
  FROM trips WHERE past GROUP BY 1, 2)
SELECT r.*, COUNT(t.order_id) AS later_orders, COUNT(t.order_id) FILTER (WHERE t.days BETWEEN low_days AND high_days) AS later_within
FROM ranges r LEFT JOIN trips t ON t.later AND t.seller_state = r.seller_state AND t.customer_state = r.customer_state
GROUP BY ALL
"""
