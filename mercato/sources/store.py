"""Serving stores that hold one table per name and replace it on load.

``ParquetTableStore`` keeps each table as a Parquet dataset under a root
folder; ``JdbcTableStore`` writes to a database through Spark's JDBC source.
Both drop and recreate a table on every load, so reruns never append. The
database takes ``batch_rows`` rows per round trip; Parquet files are as large
as the tasks that write them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 10_000


class ParquetTableStore:
    """Tables as Parquet datasets under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


class JdbcTableStore:
    """Tables in a database reached by ``url``; each load drops and recreates
    the table and inserts ``batch_rows`` rows per round trip."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        batch_rows: int = BATCH_ROWS,
        column_types: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.batch_rows = batch_rows
        self.column_types = dict(column_types or {})

    def replace(self, name: str, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("batchsize", str(self.batch_rows)).option("truncate", "false")
        if name in self.column_types:
            writer = writer.option("createTableColumnTypes", self.column_types[name])
        writer.jdbc(self.url, name, properties=self.properties)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.properties)

    def query(self, text: str) -> DataFrame:
        """The result of SQL ``text`` run by the database."""
        return self.spark.read.format("jdbc").option("url", self.url).option("query", text).options(**self.properties).load()


def load_tables(store, tables: Mapping[str, DataFrame]) -> None:
    """Replace every table in ``store``."""
    for name, df in tables.items():
        store.replace(name, df)


# Join key of each clean table: tables sharing a key share its buckets.
BUCKET_KEYS: dict[str, str] = {
    "shop_orders": "order_id",
    "order_items": "order_id",
    "payments": "order_id",
    "reviews": "order_id",
    "customers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "geolocation": "geolocation_zip_code_prefix",
}


class BucketedTableStore:
    """Catalog tables under ``root``, hash-bucketed and sorted by their join
    key (``BUCKET_KEYS``). Orders, items, payments and reviews share the
    ``order_id`` buckets, so joins between stored tables on that key need no
    shuffle. Each load drops and recreates the table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "marketplace",
        buckets: int = 64,
        keys: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.buckets = buckets
        self.keys = dict(BUCKET_KEYS if keys is None else keys)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def replace(self, name: str, df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("path", f"{self.root}/{name}")
        key = self.keys.get(name)
        if key:
            writer = writer.bucketBy(self.buckets, key).sortBy(key)
        writer.format("parquet").saveAsTable(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))
