"""Profiling and data-quality reports over a catalog of tables.

Each report is a DataFrame built from one aggregation per table, stacked
with ``unionByName``; nothing is counted on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.cleaning import TRANSLATE_CATEGORIES_SQL, CLEAN_TABLE_SQL
from mercato.schemas import CLEAN_SCHEMAS, CLEAN_TABLES, RAW_SCHEMAS, RAW_TABLES


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shapes(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count per table."""
    return _stack(
        [
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows", F.lit(len(df.columns)).alias("n_cols")
            )
            for name, df in catalog.items()
        ]
    )


def column_nulls(name: str, df: DataFrame) -> DataFrame:
    """One row per column of one table: table_name, column_name, n_rows,
    n_cols, n_nulls. One pass over the table; NaN counts as missing."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_n_rows"),
        *[F.count_if(_missing(df, c)).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{i}").alias("n_nulls")) for i, c in enumerate(df.columns)]
    )
    return counts.select(F.col("_n_rows").alias("n_rows"), F.explode(cells).alias("_cell")).select(
        F.lit(name).alias("table_name"),
        F.col("_cell.column_name").alias("column_name"),
        "n_rows",
        F.lit(len(df.columns)).alias("n_cols"),
        F.col("_cell.n_nulls").alias("n_nulls"),
    )


def catalog_profile(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Size and null count of every column of every table."""
    return _stack([column_nulls(name, df) for name, df in catalog.items()])


def null_profile(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Null count per column, listing only columns that have nulls."""
    return catalog_profile(catalog).filter(F.col("n_nulls") > 0).select("table_name", "column_name", "n_nulls")


def table_preview(df: DataFrame, key: str | Sequence[str], n: int = 2) -> DataFrame:
    """The first ``n`` rows by ``key`` ascending: a repeatable head."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: n_rows, and n_duplicates, the rows identical to an earlier
    row (nulls equal to nulls).

    Groups on every column with map-side combining, so a row repeated a
    million times is counted without moving the copies."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    return groups.agg(
        F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
    )


def duplicate_row_counts(catalog: Mapping[str, DataFrame]) -> DataFrame:
    """Rows identical to an earlier row, per table; removes nothing."""
    return _stack(
        [duplicate_rows(df).select(F.lit(name).alias("table_name"), "n_duplicates") for name, df in catalog.items()]
    )


def row_counts(catalog: Mapping[str, DataFrame], column: str = "n_rows") -> DataFrame:
    """``table_name`` and its row count under ``column``."""
    return _stack(
        [df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column) for name, df in catalog.items()]
    )


def cleaning_row_audit(raw: Mapping[str, DataFrame], clean: Mapping[str, DataFrame]) -> DataFrame:
    """Rows before and after cleaning, per clean table."""
    before = row_counts({name: raw[name] for name in clean}, "rows_before")
    after = row_counts(clean, "rows_after")
    return before.join(after, "table_name").select("table_name", "rows_before", "rows_after")


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per non-null status, largest first."""
    return (
        orders.filter(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "order_status")
    )


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row, ``equal``: whether ``a`` and ``b`` hold the same multiset of
    rows (columns matched by name, nulls equal). One shuffle of both."""
    cols = [F.col(f"`{c}`") for c in a.columns]
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(b.select(*cols, F.lit(-1).alias("_side")))
    balance = tagged.groupBy(*cols).agg(F.sum("_side").alias("_net"))
    return balance.agg(F.count_if(F.col("_net") != 0).alias("_off")).select((F.col("_off") == 0).alias("equal"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB)


def _sql_missing(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"({name} IS NULL OR isnan({name}))"
    return f"{name} IS NULL"


def _sql_columns(table: str, source: str, schema: T.StructType) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST(COUNT(*) AS BIGINT) AS n_rows, "
        f"CAST({len(schema.fields)} AS INTEGER) AS n_cols, "
        f"CAST(COUNT(*) FILTER (WHERE {_sql_missing(f.name, f.dataType)}) AS BIGINT) AS n_nulls FROM {source}"
        for f in schema.fields
    )


RAW_CATALOG_PROFILE_SQL = "\nUNION ALL\n".join(_sql_columns(t, t, RAW_SCHEMAS[t]) for t in RAW_TABLES)

NULL_PROFILE_SQL = f"""
SELECT table_name, column_name, n_nulls FROM (
{RAW_CATALOG_PROFILE_SQL}
UNION ALL
{_sql_columns('products_clean', f'({TRANSLATE_CATEGORIES_SQL})', CLEAN_SCHEMAS["products"])}
) WHERE n_nulls > 0
"""

TABLE_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows, "
    f"CAST({len(RAW_SCHEMAS[t].fields)} AS INTEGER) AS n_cols FROM {t}"
    for t in RAW_TABLES
)

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)"
    f" AS n_duplicates FROM {t}"
    for t in RAW_TABLES
)

CLEANING_ROW_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM {t}) AS rows_before, "
    f"(SELECT CAST(COUNT(*) AS BIGINT) FROM ({CLEAN_TABLE_SQL[t]})) AS rows_after"
    for t in CLEAN_TABLES
)

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, CAST(COUNT(*) AS BIGINT) AS n FROM shop_orders
WHERE order_status IS NOT NULL GROUP BY order_status ORDER BY n DESC, order_status
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM shop_orders ORDER BY order_id LIMIT 2
"""
