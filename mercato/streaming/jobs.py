"""The streaming jobs. Each takes the folders where raw files arrive, a
folder for its state and output, and returns its current result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.timefn import floor_days, month_key
from mercato.operators.cleaning import delivery_durations, review_rank, review_rank_type
from mercato.operators.metrics import delay_bucket
from mercato.schemas import MONEY_SUM, RAW_SCHEMAS
from mercato.streaming.changelog import TRIGGER_INTERVAL, ChangelogTable, raw_stream, run_update_stream

_REVIEW_COLUMNS = RAW_SCHEMAS["reviews"].fieldNames()


def stream_clean_orders(
    spark: SparkSession,
    orders_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Clean orders as they arrive into a Parquet table at ``root/clean``.

    Cleaning is row by row, so the file sink's commit log gives exactly-once
    output across stops and restarts; late rows are ordinary rows. With
    ``continuous`` the stream keeps running after the call."""
    orders = raw_stream(spark, orders_path, "shop_orders", max_files_per_trigger)
    writer = (
        delivery_durations(orders)
        .writeStream.format("parquet")
        .option("path", f"{root}/clean")
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(processingTime=TRIGGER_INTERVAL) if continuous else writer.trigger(availableNow=True)
    query = writer.start()
    if continuous:
        query.processAllAvailable()
    else:
        query.awaitTermination()
    return spark.read.parquet(f"{root}/clean")


def latest_reviews_table(spark: SparkSession, root: str) -> ChangelogTable:
    return ChangelogTable(spark, f"{root}/latest", ["order_id"])


def stream_latest_reviews(
    spark: SparkSession,
    reviews_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Keep each order's latest review as reviews arrive, in any order.

    The state holds the maximum of the review ranking struct per order, so an
    arriving review replaces the stored one exactly when it ranks higher."""
    reviews = raw_stream(spark, reviews_path, "reviews", max_files_per_trigger)
    latest = reviews.groupBy("order_id").agg(F.max(review_rank(_REVIEW_COLUMNS)).alias("_latest"))
    table = latest_reviews_table(spark, root)
    run_update_stream(latest, table, f"{root}/checkpoint", available_now=not continuous)
    current = table.current()
    return current.select(
        *[F.col(c) if c == "order_id" else F.col(f"_latest.{c}").alias(c) for c in _REVIEW_COLUMNS]
    )


def stream_monthly_revenue(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Monthly delivered revenue kept current as orders and items arrive in
    any order. State is one row per order: its status and month from the
    order row, the sum and count of its items."""
    orders = raw_stream(spark, orders_path, "shop_orders", max_files_per_trigger).select(
        "order_id",
        F.col("order_status").alias("status"),
        month_key(F.col("order_purchase_timestamp")).alias("month"),
        F.lit(None).cast(RAW_SCHEMAS["order_items"]["price"].dataType).alias("price"),
    )
    items = raw_stream(spark, items_path, "order_items", max_files_per_trigger).select(
        "order_id", F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("month"), "price"
    )
    per_order = orders.unionByName(items).groupBy("order_id").agg(
        F.max("status").alias("status"),
        F.max("month").alias("month"),
        F.sum("price").alias("revenue"),
        F.count("price").alias("items"),
    )
    table = ChangelogTable(spark, f"{root}/orders", ["order_id"])
    run_update_stream(per_order, table, f"{root}/checkpoint", available_now=not continuous)
    delivered = table.current().filter((F.col("status") == "delivered") & (F.col("items") > 0))
    return (
        delivered.groupBy("month")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast(MONEY_SUM).alias("revenue"))
        .orderBy("month")
    )


def stream_delay_vs_review(
    spark: SparkSession,
    orders_path: str,
    reviews_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Delay buckets with unrounded mean review, kept current as orders and
    reviews arrive; a review may come long before or after its order. State
    is one row per order: status and delay from the order row, and the
    highest-ranked review so far."""
    rank_type = review_rank_type()
    orders = raw_stream(spark, orders_path, "shop_orders", max_files_per_trigger).select(
        "order_id",
        F.col("order_status").alias("status"),
        floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")).alias("delay_days"),
        F.lit(None).cast(rank_type).alias("review"),
    )
    reviews = raw_stream(spark, reviews_path, "reviews", max_files_per_trigger).select(
        "order_id",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("bigint").alias("delay_days"),
        review_rank().alias("review"),
    )
    per_order = orders.unionByName(reviews).groupBy("order_id").agg(
        F.max("status").alias("status"), F.max("delay_days").alias("delay_days"), F.max("review").alias("review")
    )
    table = ChangelogTable(spark, f"{root}/orders", ["order_id"])
    run_update_stream(per_order, table, f"{root}/checkpoint", available_now=not continuous)
    base = table.current().filter(
        (F.col("status") == "delivered") & F.col("delay_days").isNotNull() & F.col("review").isNotNull()
    )
    return (
        base.groupBy(delay_bucket(F.col("delay_days")).alias("delivery_bucket"))
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("review.review_score").alias("avg_review_score"))
        .orderBy("delivery_bucket")
    )


def stream_geolocation_centroids(
    spark: SparkSession,
    geolocation_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Zip-prefix centroids kept current as points arrive; every row counts,
    copies included, null prefixes dropped."""
    prefix = "geolocation_zip_code_prefix"
    points = raw_stream(spark, geolocation_path, "geolocation", max_files_per_trigger)
    centroids = (
        points.filter(F.col(prefix).isNotNull())
        .groupBy(prefix)
        .agg(F.avg("geolocation_lat").alias("geolocation_lat"), F.avg("geolocation_lng").alias("geolocation_lng"))
    )
    table = ChangelogTable(spark, f"{root}/centroids", [prefix])
    run_update_stream(centroids, table, f"{root}/checkpoint", available_now=not continuous)
    return table.current()
