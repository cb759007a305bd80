"""Load a new delivery by replacing only the partitions that it changes.

A table is a Parquet dataset partitioned by ``load_partition``. Beside it lies one
row for each partition: its number of rows and two sums of row hashes, which
don't depend on the rows' order. A partition is rewritten if these differ from the
new delivery's. While partitions are being replaced they are marked as unknown
there, so a load that was stopped is finished by the next one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITION = "load_partition"
_PRINTS = f"{PARTITION} string, n_rows long, first decimal(38,0), second decimal(38,0)"


def partition_prints(df: DataFrame) -> dict[str, tuple]:
    """Rows and hash sums of each partition of ``df``."""
    columns = [F.col(f"`{c}`") for c in df.columns if c != PARTITION]
    facts = [*columns, *(c.isNull() for c in columns)]  # hashes alone pass over nulls
    total = lambda salt: F.sum(F.xxhash64(F.lit(salt), *facts).cast("decimal(38,0)"))
    rows = df.groupBy(PARTITION).agg(F.count(F.lit(1)), total(1), total(2)).collect()  # a row for each partition
    return {r[0]: tuple(r)[1:] for r in rows}


class PartitionedTables:
    """Tables under ``root`` that are updated partition by partition."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def _known(self, name: str) -> dict[str, tuple]:
        try:
            rows = self.spark.read.schema(_PRINTS).parquet(f"{self.root}/prints/{name}").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r[0]: tuple(r)[1:] for r in rows}

    def _remember(self, name: str, prints: dict[str, tuple]) -> None:
        rows = self.spark.createDataFrame([(p, *v) for p, v in prints.items()], _PRINTS)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/prints/{name}")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The stored rows of a table, with their partition."""
        whole = T.StructType([f for f in schema.fields if f.name != PARTITION]).add(PARTITION, "string")
        return self.spark.read.schema(whole).parquet(f"{self.root}/tables/{name}")

    def update(self, name: str, df: DataFrame) -> set[str]:
        """Make the stored table equal to ``df``, which has ``load_partition``;
        returns the partitions that had to be written."""
        old, new = self._known(name), partition_prints(df)
        changed = {p for p in old.keys() | new.keys() if old.get(p) != new.get(p)}
        if old and not changed:
            return changed
        path = f"{self.root}/tables/{name}"
        self._remember(name, {p: (-1, None, None) if p in changed else old[p] for p in old.keys() | new.keys()})
        fresh = df.where(F.col(PARTITION).isin(sorted(changed & new.keys()))).hint("rebalance", PARTITION)
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION).parquet(path)
        for gone in changed - new.keys():
            df.drop(PARTITION).limit(0).write.mode("overwrite").parquet(f"{path}/{PARTITION}={gone}")
        self._remember(name, new)
        return changed
