"""Jobs that write: the clean export, the store load, the RFM run, the chart
datasets and the full refresh that chains them.

Every output replaces what an earlier run wrote at the same place, so a job
stopped at any point is rerun from the start without duplicating anything.
Rows written are counted by an ``Observation`` on the write itself; rows
stored are counted by reading the output back.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.concurrency import in_parallel
from mercato.operators import cleaning, quality, reports, rfm
from mercato.operators.facts import delivered_item_facts as _facts
from mercato.schemas import CLEAN_SCHEMAS, CLEAN_TABLES, RAW_SCHEMAS
from mercato.session import job_dir
from mercato.sources.csv import read_csv_catalog, read_csv_table, read_csv_text, write_csv
from mercato.sources.sql import run_sql
from mercato.sources.store import ParquetTableStore
from mercato.sources.tables import read_tables


def observed_write(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` on ``df`` and return how many rows it wrote."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def _counts_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    # A handful of per-table counts, one row per table.
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- clean export


def _write_clean(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def export_clean_catalog(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, fmt: str = "csv") -> DataFrame:
    """Clean the raw tables, write them under ``root/clean`` (headered CSV by
    default, or any Spark file format such as ``parquet``), write the status
    counts and the remaining nulls of clean products under ``root/reports``,
    and return per table: rows_before, rows_after and n_duplicates of the raw
    table."""
    clean = cleaning.clean_catalog(raw)
    rows_after = in_parallel(
        {
            name: (lambda d=df, n=name: observed_write(d, lambda x: _write_clean(x, f"{root}/clean/{n}", fmt)))
            for name, df in clean.items()
        }
    )
    in_parallel(
        {
            "status": lambda: write_csv(quality.order_status_counts(clean["shop_orders"]), f"{root}/reports/order_status_counts"),
            "nulls": lambda: write_csv(
                quality.null_profile({"products_clean": clean["products"]}), f"{root}/reports/product_nulls"
            ),
        }
    )
    before = [
        quality.duplicate_rows(raw[name]).select(
            F.lit(name).alias("table_name"), F.col("n_rows").alias("rows_before"), "n_duplicates"
        )
        for name in CLEAN_TABLES
    ]
    stacked = before[0]
    for frame in before[1:]:
        stacked = stacked.unionByName(frame)
    after = _counts_frame(spark, [(n, rows_after[n]) for n in CLEAN_TABLES], "table_name string, rows_after bigint")
    return stacked.join(after, "table_name").select("table_name", "rows_before", "rows_after", "n_duplicates")


def read_clean_export(spark: SparkSession, root: str, fmt: str = "csv") -> dict[str, DataFrame]:
    """The exported clean tables. CSV is typed by the clean schemas
    (timestamps parsed) and bound by header name; typed formats are read
    with the same schemas."""
    if fmt != "csv":
        return {name: spark.read.schema(CLEAN_SCHEMAS[name]).format(fmt).load(f"{root}/clean/{name}") for name in CLEAN_TABLES}
    return read_csv_catalog(spark, f"{root}/clean", {name: CLEAN_SCHEMAS[name] for name in CLEAN_TABLES})


def clean_catalog_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or job_dir(spark, "clean_catalog_export", folder)
    return export_clean_catalog(spark, read_tables(spark, folder), root)


# ---------------------------------------------------------------- loading


def load_and_verify(spark: SparkSession, store, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Replace each table in ``store`` and compare rows written with rows
    stored: table_name, rows_written, rows_stored, matches."""

    def load(name: str, df: DataFrame) -> tuple:
        written = observed_write(df, lambda d: store.replace(name, d))
        stored = store.read(name).count()
        return (name, written, stored, written == stored)

    rows = list(in_parallel({name: (lambda n=name, d=df: load(n, d)) for name, df in tables.items()}).values())
    return _counts_frame(spark, rows, "table_name string, rows_written bigint, rows_stored bigint, matches boolean")


def clean_tables_load(spark: SparkSession, folder: str, root: str | None = None, store=None) -> DataFrame:
    """Export the clean tables, re-read the CSV files with typed timestamps,
    and load them into ``store`` (by default a Parquet store under ``root``;
    a ``BucketedTableStore`` co-locates the order-keyed tables) by full
    replacement."""
    root = root or job_dir(spark, "clean_tables_load", folder)
    export_clean_catalog(spark, read_tables(spark, folder), root)
    store = store or ParquetTableStore(spark, f"{root}/store")
    return load_and_verify(spark, store, read_clean_export(spark, root))


def load_verification(spark: SparkSession, folder: str, root: str | None = None, store=None) -> DataFrame:
    """Load the clean tables into ``store`` (default: Parquet under ``root``)
    and verify the counts."""
    root = root or job_dir(spark, "load_verification", folder)
    clean = cleaning.clean_catalog(read_tables(spark, folder))
    return load_and_verify(spark, store or ParquetTableStore(spark, f"{root}/store"), clean)


def table_replace_sink(spark: SparkSession, folder: str, root: str | None = None, store=None) -> DataFrame:
    """Store every clean table twice in a row; both loads must leave the same
    number of rows: table_name, n_rows_first, n_rows_second."""
    root = root or job_dir(spark, "table_replace_sink", folder)
    clean = cleaning.clean_catalog(read_tables(spark, folder))
    store = store or ParquetTableStore(spark, f"{root}/store")

    def replace_and_count(name: str, df: DataFrame) -> int:
        store.replace(name, df)
        return store.read(name).count()

    runs = [in_parallel({n: (lambda n=n, d=d: replace_and_count(n, d)) for n, d in clean.items()}) for _ in range(2)]
    rows = [(name, runs[0][name], runs[1][name]) for name in clean]
    return _counts_frame(spark, rows, "table_name string, n_rows_first bigint, n_rows_second bigint")


# ---------------------------------------------------------------- CSV outputs


def write_and_read_back(spark: SparkSession, datasets: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write each dataset as CSV under ``root`` and count it back:
    dataset, rows_written, rows_read_back."""

    def write_back(name: str, df: DataFrame) -> tuple:
        path = f"{root}/{name}"
        written = observed_write(df, lambda d: write_csv(d, path))
        back = read_csv_text(spark, path).count()
        return (name, written, back)

    rows = list(in_parallel({name: (lambda n=name, d=df: write_back(n, d)) for name, df in datasets.items()}).values())
    return _counts_frame(spark, rows, "dataset string, rows_written bigint, rows_read_back bigint")


def csv_sink(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The eight clean tables and the two RFM results as CSV datasets."""
    root = root or job_dir(spark, "csv_sink", folder)
    raw = read_tables(spark, folder)
    datasets = dict(cleaning.clean_catalog(raw))
    segments = rfm.materialize(rfm.customer_segments(raw["shop_orders"], raw["customers"], raw["order_items"]))
    datasets["rfm_summary"] = rfm.rfm_summary(segments)
    datasets["rfm_customers"] = segments
    return write_and_read_back(spark, datasets, f"{root}/csv")


def scan_csv_catalog(spark: SparkSession, source: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Read the raw tables back from the CSV datasets under ``root`` by
    header name and compare each with its source: table_name, n_rows,
    n_cols and round_trip_equal."""
    frames = []
    for name, df in source.items():
        back = read_csv_table(spark, f"{root}/{name}", RAW_SCHEMAS[name])
        equal = quality.same_rows(df, back).select("equal").scalar()
        frames.append(
            back.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(back.columns)).alias("n_cols"),
                equal.alias("round_trip_equal"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- RFM run


def segment_and_store(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Score and segment every person; write ``rfm_customers`` (Parquet),
    ``rfm_summary`` and ``repeat_customer_rate`` (CSV) under ``root``, and
    return the per-person rows as stored."""
    segments = rfm.customer_segments(tables["shop_orders"], tables["customers"], tables["order_items"])
    segments.write.mode("overwrite").parquet(f"{root}/rfm_customers")
    stored = segments.sparkSession.read.parquet(f"{root}/rfm_customers")
    write_csv(rfm.rfm_summary(stored), f"{root}/rfm_summary")
    write_csv(rfm.repeat_customer_rate(stored), f"{root}/repeat_customer_rate")
    return stored


def rfm_segmentation_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Segment the persons of the raw tables; see ``segment_and_store``."""
    root = root or job_dir(spark, "rfm_segmentation_run", folder)
    return segment_and_store(read_tables(spark, folder), root)


# ---------------------------------------------------------------- chart datasets


def chart_datasets(tables: Mapping[str, DataFrame], segments: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five datasets behind the charts, from raw or clean tables and the
    category translation. ``segments`` are per-person RFM rows already
    computed and stored; without them they are computed."""
    orders, items, customers = (tables[t] for t in ("shop_orders", "order_items", "customers"))
    segments = rfm.customer_segments(orders, customers, items) if segments is None else segments
    products = tables["products"].select("product_id", "product_category_name")
    return {
        "monthly_revenue": reports.report_monthly_revenue(orders, items),
        "top_categories": reports.report_top_categories(orders, items, products, tables["category_translation"]),
        "top_states": reports.report_top_states(orders, customers, items),
        "delay_vs_review": reports.report_delay_vs_review(orders, tables["reviews"]),
        "rfm_segments": reports.report_rfm_segments(rfm.rfm_summary(segments)),
    }


def chart_data_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the chart datasets as CSV: dataset, rows_written, rows_read_back."""
    root = root or job_dir(spark, "chart_data_export", folder)
    return write_and_read_back(spark, chart_datasets(read_tables(spark, folder)), f"{root}/charts")


# ---------------------------------------------------------------- full refresh


def full_refresh_run(
    spark: SparkSession, folder: str, root: str | None = None, store=None, raw: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Clean and export, load the store (default: Parquet under ``root``),
    then segment customers and export the chart datasets from the loaded
    tables; one row per output: step, dataset, rows.

    ``raw`` replaces the Parquet tables of ``folder``, for instance by
    ``read_csv_catalog`` over delivered CSV files. Every step replaces its
    outputs, so a run stopped at any point is rerun from the start.
    """
    root = root or job_dir(spark, "full_refresh_run", folder)
    raw = raw or read_tables(spark, folder)
    audit = export_clean_catalog(spark, raw, f"{root}/export")
    store = store or ParquetTableStore(spark, f"{root}/store")
    loaded = load_and_verify(spark, store, read_clean_export(spark, f"{root}/export"))
    tables = {name: store.read(name) for name in CLEAN_TABLES}
    customers = segment_and_store(tables, f"{root}/rfm")
    tables["category_translation"] = raw["category_translation"]
    charts = write_and_read_back(spark, chart_datasets(tables, customers), f"{root}/charts")
    steps = [
        audit.select(F.lit("clean_export").alias("step"), F.col("table_name").alias("dataset"), F.col("rows_after").alias("rows")),
        loaded.select(F.lit("load").alias("step"), F.col("table_name").alias("dataset"), F.col("rows_stored").alias("rows")),
        customers.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("rfm").alias("step"), F.lit("rfm_customers").alias("dataset"), "rows"
        ),
        charts.select(F.lit("charts").alias("step"), "dataset", F.col("rows_written").alias("rows")),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- facts and SQL


def delivered_item_facts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the delivered item facts as Parquet for reuse by reports and
    return the stored table."""
    root = root or job_dir(spark, "delivered_item_facts", folder)
    t = read_tables(
        spark, folder, ("shop_orders", "order_items", "customers", "products", "category_translation", "sellers", "reviews")
    )
    facts = _facts(
        t["shop_orders"], t["order_items"], t["customers"], t["products"], t["category_translation"], t["sellers"], t["reviews"]
    )
    facts.write.mode("overwrite").parquet(f"{root}/delivered_item_facts")
    return spark.read.parquet(f"{root}/delivered_item_facts")


def sql_query_source(spark: SparkSession, folder: str, text: str = rfm.RFM_BASE_SQL) -> DataFrame:
    """The result of SQL ``text`` over the order tables, registered under
    their names; by default the per-person RFM aggregate."""
    tables = read_tables(spark, folder, ("shop_orders", "customers", "order_items"))
    return run_sql(spark, tables, text)
