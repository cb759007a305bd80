"""Headered CSV datasets: the raw delivery format and the clean hand-off.

Writing keeps blanks around text and quotes fields that need it, doubling
embedded quotes. Reading binds columns by header name, not position: every
field is read as text, declared columns are typed by name, and columns the
schema does not name pass through as text. Quoted line breaks need
``multiLine``, which reads each file in one task; files too large for that are
first cut into records by several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.concurrency import in_parallel
from mercato.functions.timefn import parse_timestamp_text, timestamp_text
from mercato.sources.records import csv_records

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# What common CSV tools write for a missing value (pandas' default NA tokens,
# less the empty string, which is handled below). Pass them as
# ``missing_tokens`` for files from such tools; by default text is kept as is.
MISSING_TOKENS: tuple[str, ...] = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Larger files are read by several tasks each.
FILE_BYTES_PER_TASK = 128 << 20

# A quoted empty field is read as this marker and turned back into an empty
# string, so that empty text and a missing value (an empty unquoted field)
# stay apart.
_EMPTY_MARKER = "\u0001"

WRITE_OPTIONS: dict[str, str] = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV dataset, replacing what ``path`` held.

    Timestamps keep fractions of a second where they have any.
    """
    timed = {f.name: timestamp_text(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    df.withColumns(timed).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def write_csv_catalog(catalog: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each table to ``root/<name>``; returns the paths by name."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in catalog}
    in_parallel({name: (lambda d=df, p=paths[name]: write_csv(d, p)) for name, df in catalog.items()})
    return paths


def _largest_file(spark: SparkSession, path: str) -> int:
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def _parsed_records(records: DataFrame, schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    if len(records.where("header").select("record").distinct().take(2)) > 1:
        raise ValueError("CSV files of one dataset differ in their header")
    ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in schema.names)
    return records.where("not header").select(F.from_csv("record", ddl, dict(options)).alias("r")).select("r.*")


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = True, missing_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """A headered CSV dataset with every field as text: empty fields and
    ``missing_tokens`` become nulls, quoted empty fields empty strings. Files
    whose headers differ are refused, since Spark would mix up their columns.
    Files above ``FILE_BYTES_PER_TASK`` are first cut into records, see
    ``csv_records``; with ``multi_line`` turned off, which large files without
    line breaks in their texts allow, this step is not needed."""
    options = {"quote": '"', "escape": '"', "multiLine": str(multi_line).lower(), "emptyValue": _EMPTY_MARKER, "mode": "FAILFAST"}
    raw = spark.read.options(header="true", enforceSchema="false", **options).csv(path)
    if multi_line and _largest_file(spark, path) > FILE_BYTES_PER_TASK:
        raw = _parsed_records(csv_records(spark, path), raw.schema, options)
    tokens = [F.lit(t) for t in missing_tokens]

    def field(c: str):
        text = F.col(f"`{c}`")
        missing = text.isin(*tokens) if tokens else F.lit(False)
        return (
            F.when(text == F.lit(_EMPTY_MARKER), F.lit("")).when(missing, F.lit(None).cast("string")).otherwise(text).alias(c)
        )

    return raw.select(*[field(c) for c in raw.columns])


def _typed(name: str, dtype: T.DataType):
    text = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return text.alias(name)
    if isinstance(dtype, T.TimestampNTZType):
        return parse_timestamp_text(text, name).alias(name)
    return text.cast(dtype).alias(name)


def bind_by_header(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Type the declared columns of an all-text frame by name; undeclared
    columns follow as text. Missing declared columns are an error."""
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV header lacks declared columns: {missing}")
    declared = {f.name for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in text.columns if c not in declared]
    return text.select(*[_typed(f.name, f.dataType) for f in schema.fields], *extra)


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True, missing_tokens: tuple[str, ...] = ()
) -> DataFrame:
    """A headered CSV dataset typed by ``schema``, bound by header name."""
    return bind_by_header(read_csv_text(spark, path, multi_line, missing_tokens), schema)


def read_csv_catalog(
    spark: SparkSession,
    root: str,
    schemas: Mapping[str, T.StructType],
    files: Mapping[str, str] | None = None,
    missing_tokens: tuple[str, ...] = (),
) -> dict[str, DataFrame]:
    """Read every declared table from ``root``: the file or folder that
    ``files`` gives for it, else the one named after it."""
    name_of = lambda table: (files or {}).get(table, table)
    return {t: read_csv_table(spark, f"{root.rstrip('/')}/{name_of(t)}", s, missing_tokens=missing_tokens) for t, s in schemas.items()}
