"""Cleaning and profiling queries over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import cleaning, quality
from mercato.concurrency import in_parallel
from mercato.plans.runs import observed_write
from mercato.sources.tables import read_stored, read_table, read_tables


def delivery_durations(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.delivery_durations(read_table(spark, folder, "shop_orders"))


def latest_review_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_review_per_order(read_table(spark, folder, "reviews"))


def rename_product_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.rename_product_columns(read_table(spark, folder, "products"))


def translate_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.translate_categories(
        read_table(spark, folder, "products"), read_table(spark, folder, "category_translation")
    )


def geolocation_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.geolocation_centroids(read_table(spark, folder, "geolocation"))


def clean_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Produce the eight clean tables in full, every column of every row, and
    return the row and column count of each."""
    clean = cleaning.clean_catalog(read_tables(spark, folder))
    produce = lambda df: df.write.format("noop").mode("overwrite").save()
    rows = in_parallel({name: (lambda d=df: observed_write(d, produce)) for name, df in clean.items()})
    shapes = [(name, rows[name], len(df.columns)) for name, df in clean.items()]
    return spark.createDataFrame(shapes, "table_name string, n_rows bigint, n_cols int")


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_shapes(read_stored(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Columns with nulls in the raw tables and in the clean products table."""
    catalog = read_stored(spark, folder)
    catalog["products_clean"] = translate_categories(spark, folder)
    return quality.null_profile(catalog)


def table_preview(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    return quality.table_preview(read_table(spark, folder, "shop_orders"), "order_id", n)


def duplicate_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_row_counts(read_stored(spark, folder))


def cleaning_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_tables(spark, folder)
    return quality.cleaning_row_audit(raw, cleaning.clean_catalog(raw))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.order_status_counts(read_table(spark, folder, "shop_orders"))


def raw_catalog_profile(spark: SparkSession, folder: str, preview_rows: int = 2) -> DataFrame:
    """Per stored table and column: rows, columns and nulls; prints the first
    rows of each table."""
    raw = read_stored(spark, folder)
    for name, df in raw.items():
        print(f"--- {name}")
        df.limit(preview_rows).show(truncate=40, vertical=False)
    return quality.catalog_profile(raw)
