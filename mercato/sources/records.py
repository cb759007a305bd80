"""Records of large CSV files whose quoted texts may hold line breaks.

Several tasks read one file, split at line ends. Whether a line begins within
a quoted text depends on how many quotes stand before it: each task counts
those of its own split, and a table with one row for each split adds up the
rest. Only lines of records that go over several lines are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.session import delete_at_exit, shared_dir

# A record with all quotes in their places: around a field, or doubled in it.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line's number in its split, whether an odd number of the split's
    quotes stands before and after it, and the line where its record starts:
    ``start_0`` if the split begins outside quotes, ``start_1`` if within (-1:
    in an earlier split)."""
    split, line, odd, starts = None, 0, 0, [-1, -1]
    for batch in batches:
        keys = [batch.column(name) for name in ("file", "block")]
        new = np.zeros(max(batch.num_rows - 1, 0), bool)
        for key in keys:
            new |= pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if begin == end:
                continue
            if (here := tuple(key[begin].as_py() for key in keys)) != split:
                split, line, odd, starts = here, 0, 0, [-1, -1]
            part = batch.slice(begin, end - begin)
            quotes = pc.count_substring(part.column("value"), '"').to_numpy(zero_copy_only=False).astype(np.int64)
            after = odd + np.cumsum(quotes)
            before, lines = after - quotes, np.arange(line, line + len(quotes))
            found = [np.maximum(np.maximum.accumulate(np.where((before + h) % 2 == 0, lines, -1)), starts[h]) for h in (0, 1)]
            line, odd, starts = line + len(quotes), int(after[-1] % 2), [int(f[-1]) for f in found]
            columns = [*part.columns, *(pa.array(c, pa.int64()) for c in (lines, before % 2, after % 2, *found))]
            yield pa.RecordBatch.from_arrays(columns, ["value", "file", "block", "line", "before", "after", "start_0", "start_1"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files under ``path`` as text: ``record``, and
    ``header``, which is true for the first of each file. Quotes out of place
    stop the job."""
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    schema = "value string, file string, block long, line long, before long, after long, start_0 long, start_1 long"
    # Stored once, since another read might split the files elsewhere.
    stage = f"{shared_dir(spark)}/mercato/csv_lines/{uuid.uuid4().hex}"
    lines.mapInArrow(_numbered, schema).write.parquet(stage)
    delete_at_exit(spark, stage)
    lines = spark.read.parquet(stage)

    splits = lines.groupBy("file", "block").agg(
        F.max_by("after", "line").alias("odd"), F.max("start_0").alias("last_0"), F.max("start_1").alias("last_1")
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("within", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
    last = F.when(F.col("within") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    start = F.when(last >= 0, F.struct(F.col("block").alias("block"), last.alias("line")))
    splits = splits.select("file", "block", "within", F.last(start, ignorenulls=True).over(earlier).alias("open"))

    own = F.when(F.col("within") == 0, F.col("start_0")).otherwise(F.col("start_1"))
    begins = F.when(own >= 0, F.struct(F.col("block").alias("block"), own.alias("line"))).otherwise(F.col("open"))
    placed = lines.join(F.broadcast(splits), ["file", "block"]).withColumn("start", begins)
    alone = ((F.col("before") + F.col("within")) % 2 == 0) & ((F.col("after") + F.col("within")) % 2 == 0)
    pieces = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = placed.where(~alone).groupBy("file", "start").agg(F.array_join(pieces.getField("value"), "\n").alias("value"))
    records = placed.where(alone).select("start", "value").unionByName(joined.select("start", "value"))

    text = F.regexp_replace("value", r"\r\z", "")
    records = records.select(text.alias("record"), ((F.col("start.block") == 0) & (F.col("start.line") == 0)).alias("header"))
    misplaced = F.raise_error(F.concat(F.lit("quotes out of place in a CSV record: "), F.substring("record", 1, 200)))
    sound = ~F.contains("record", F.lit('"')) | F.col("record").rlike(_RECORD)
    return records.where(F.col("record") != "").withColumn("record", F.when(sound, F.col("record")).otherwise(misplaced.cast("string")))
