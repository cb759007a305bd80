"""Run SQL text over a catalog of tables registered under their names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view named after it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """The result of ``text`` over ``tables``, planned by Catalyst like any
    DataFrame query."""
    register_views(tables)
    return spark.sql(text)
