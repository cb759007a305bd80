"""Helpers shared by the operators of this package."""

from __future__ import annotations

import ctypes
import gc
import pickle
import sys
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mercato.session import delete_at_exit, shared_dir

# Rows are worked on in slices of about this many bytes of text, so a task's
# memory follows the slice (or the longest text), not the partition.
SLICE_BYTES = 500_000

# A worker forgets what it knows of single words when it holds this many. Common
# words are soon known again, and memory stays small next to the executor's.
KNOWN_WORDS = 300_000

# Words are runs of ASCII letters and digits and of any non-ASCII character;
# only A-Z is lower-cased.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(_WORD_BYTES).split()


class Ids(dict):
    """Numbers keys in order of first sight; ``new`` lists those seen since
    it was last emptied, so that their values can be computed in one batch."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, key):
        self.new.append(key)
        n = self[key] = len(self)
        return n

    def of(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, keys), np.int64, len(keys))


def take_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes ``starts[i] .. starts[i] + lengths[i] - 1`` of every i, in order."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Successive row ranges of the batch that hold about ``limit`` bytes of ``column``."""
    sizes = np.array([len(v.as_buffer() or b"") if v.is_valid else 0 for v in batch.column(column).cast(pa.large_binary())])
    group = np.cumsum(sizes + 64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def give_back_memory() -> None:
    """Return freed memory to the system at the end of a task; a reused worker
    would keep it through later jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (trim := getattr(ctypes.CDLL(None), "malloc_trim", None)):  # not in every C library
        trim(0)


def map_texts(
    df: DataFrame,
    column: str,
    added: str,
    factory: Callable[[], Callable[[list[bytes]], list[pa.Array]]],
    keep_text: bool = False,
) -> DataFrame:
    """``df`` with columns computed from whole texts.

    ``added`` is the DDL of the new columns. ``factory`` runs once in each
    task and returns the function from a list of texts (UTF-8 bytes, empty
    for null) to the new columns' arrays. The text itself is dropped unless
    ``keep_text``. A column of ``df`` that has the name of a new one is
    replaced by it.
    """
    new = StructType.fromDDL(added).fields
    df = df.drop(*({f.name for f in new} - {column}))
    kept = [f for f in df.schema.fields if keep_text or f.name != column]
    names = [f.name for f in [*kept, *new]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = factory()
        for batch in batches:
            for part in slices(batch, column):
                texts = [t or b"" for t in part.column(column).cast(pa.large_binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *work(texts)], names)
        del work
        give_back_memory()

    return df.mapInArrow(run, StructType([*kept, *new]))


def fit_in_task(sample: DataFrame, fit: Callable[[list[dict]], object]) -> object:
    """What ``fit`` makes of the rows of ``sample``, ordered by doc_id and text.

    One task fits, and only the fitted model comes back, so no text reaches
    Spark's driver. The sample must have a bounded number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        rows.sort(key=lambda r: (r["doc_id"], r["text"] or ""))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(rows))], pa.binary())})

    found = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found["model"]) if found else fit([])


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later jobs then start from the stored rows, also after executors are
    lost. A join of two staged tables shuffles both directly, so adaptive
    execution can split a key that holds a large share of the rows. The
    folder is deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staged/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    _staged.append(path)
    return spark.read.schema(df.schema).parquet(path)


# Folders that ``stage`` made and that still exist.
_staged: list[str] = []


def staged_tables() -> list[str]:
    """The folders of all staged tables that exist now."""
    return list(_staged)


def drop_staged(spark: SparkSession, folders: list[str]) -> None:
    """Delete those of ``folders`` that ``stage`` made, once nothing reads them."""
    for path in [f for f in folders if f in _staged]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _staged.remove(path)
