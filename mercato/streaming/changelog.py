"""A keyed table kept as a changelog of micro-batch updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.schemas import RAW_SCHEMAS

BATCH_COLUMN = "_batch"
SNAPSHOT_COLUMN = "upto"

# Batches between snapshots of a changelog table.
COMPACT_EVERY = 100

# How often a continuously running stream looks for new files.
TRIGGER_INTERVAL = "30 seconds"


def raw_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw table ``name`` read as a stream of Parquet files arriving at
    ``path`` (a folder or glob), oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


class ChangelogTable:
    """Rows keyed by ``keys``; each micro-batch appends its updated rows under
    ``path/_batch=<id>``, replacing that folder if the batch is replayed.

    ``compact`` writes the current rows as a snapshot, ``<path>_snapshots/
    upto=<id>``; reads then take the newest snapshot plus only the batches
    after it, so reading does not slow down as the log grows. Batches and
    snapshots count only once Spark has marked them as complete: what a
    stopped job left half written is ignored, and written again when the batch
    is replayed. Nothing is deleted."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.snapshots = f"{self.path}_snapshots"
        self.keys = list(keys)

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def _complete(self, root: str, column: str) -> list[int]:
        """Ids of the folders ``root/<column>=<id>`` that were fully written."""
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{column}=*/_SUCCESS")
        found = mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(mark) or []
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def _log(self, before: int | None = None) -> DataFrame:
        """All batches, earlier ones as the newest snapshot (taken ``before``
        that batch, if given)."""
        snapshots = [s for s in self._complete(self.snapshots, SNAPSHOT_COLUMN) if before is None or s < before]
        upto = snapshots[-1] if snapshots else -1
        recent = [b for b in self._complete(self.path, BATCH_COLUMN) if b > upto]
        parts = []
        if recent:
            folders = [f"{self.path}/{BATCH_COLUMN}={b}" for b in recent]
            parts.append(self.spark.read.option("basePath", self.path).parquet(*folders))
        if snapshots:
            rows = self.spark.read.parquet(f"{self.snapshots}/{SNAPSHOT_COLUMN}={upto}")
            parts.append(rows.withColumn(BATCH_COLUMN, F.lit(upto)))
        if not parts:
            raise ValueError(f"no complete batch under {self.path}")
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def current(self, before: int | None = None) -> DataFrame:
        """The latest row of every key: one aggregation on the key that
        combines map-side, so older versions are dropped before the shuffle."""
        log = self._log(before)
        values = [c for c in log.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row"))
        return latest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self) -> int | None:
        """Snapshot the current rows up to the newest batch; returns its id."""
        batches = self._complete(self.path, BATCH_COLUMN)
        if not batches:
            return None
        upto = batches[-1]
        # Built from older snapshots only, so it can replace one of the same id.
        self.current(before=upto).write.mode("overwrite").parquet(f"{self.snapshots}/{SNAPSHOT_COLUMN}={upto}")
        return upto


def run_update_stream(
    updates: DataFrame,
    table: ChangelogTable,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int | None = COMPACT_EVERY,
) -> StreamingQuery:
    """Run a streaming aggregation in update mode into ``table``, compacting
    it every ``compact_every`` batches.

    With ``available_now`` the query processes everything that has arrived
    and stops; otherwise it keeps running (find it in ``spark.streams``)
    after processing what has arrived so far.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()
    return query
