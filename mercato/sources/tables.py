"""Read the marketplace tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from mercato.schemas import RAW_SCHEMAS, RAW_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_stored(spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables with the columns that their files really have, for
    profiling what was delivered."""
    return {name: spark.read.parquet(table_path(folder, name)) for name in names}


def read_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = RAW_TABLES
) -> dict[str, DataFrame]:
    """A catalog of raw tables by name. Reads are lazy: only the columns a
    query uses are scanned, and its filters reach the Parquet reader."""
    return {name: read_table(spark, folder, name) for name in names}
