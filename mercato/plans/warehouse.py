"""Jobs that check deliveries, keep the stored tables current and build the
star schema. Each replaces its own earlier outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.concurrency import in_parallel
from mercato.functions.timefn import month_key
from mercato.operators import cleaning, constraints, handover, rfm, star, winback
from mercato.operators.constraints import RULES
from mercato.plans.runs import chart_datasets, export_clean_catalog, load_and_verify, read_clean_export, segment_and_store
from mercato.schemas import CLEAN_TABLES, RAW_SCHEMAS
from mercato.session import job_dir
from mercato.sources.changes import PARTITION, PartitionedTables
from mercato.sources.csv import read_csv_catalog
from mercato.sources.store import ParquetTableStore
from mercato.sources.tables import read_tables


def check_and_quarantine(spark: SparkSession, catalog: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Check all keys and references of ``catalog``, and store every bad row
    under ``root/quarantine/<table>`` with the rule that it breaks.

    Returns table_name, column_name, rule, n_rows (checked) and n_bad. The
    tables themselves stay as they are.
    """

    def check(table: str) -> list[tuple]:
        path = f"{root}/quarantine/{table}"
        constraints.quarantined_rows(catalog, table).write.mode("overwrite").parquet(path)
        bad = spark.read.parquet(path).groupBy("broken_rule", "broken_columns").count().collect()  # a row for each rule
        n_bad = {(r["broken_rule"], r["broken_columns"]): r["count"] for r in bad}
        checked = constraints.checked_rows(catalog[table], [r for r in RULES if r.table == table])
        return [(table, r.column_name, r.kind, n, n_bad.get((r.kind, r.column_name), 0)) for r, n in checked.items()]

    found = in_parallel({t: (lambda t=t: check(t)) for t in dict.fromkeys(r.table for r in RULES)})
    rows = [row for own in found.values() for row in own]
    return spark.createDataFrame(rows, "table_name string, column_name string, rule string, n_rows bigint, n_bad bigint")


def load_constraint_check(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or job_dir(spark, "load_constraint_check", folder)
    return check_and_quarantine(spark, read_tables(spark, folder), root)


def build_star_schema(tables: Mapping[str, DataFrame], store) -> DataFrame:
    """Store ``fact_items`` and its four dimensions, check that every fact key
    has exactly one dimension row, and return the stored facts."""
    store.replace("fact_items", star.item_facts(tables["shop_orders"], tables["order_items"], tables["reviews"]))
    facts = store.read("fact_items")
    dimensions = star.star_dimensions(tables, facts)
    in_parallel({n: (lambda n=n, d=d: store.replace(n, d)) for n, d in dimensions.items()})
    star.check_star(facts, {n: store.read(n) for n in dimensions})
    return facts


def star_schema_build(spark: SparkSession, folder: str, root: str | None = None, store=None) -> DataFrame:
    """The star schema of the raw tables, by default as Parquet under ``root``."""
    root = root or job_dir(spark, "star_schema_build", folder)
    return build_star_schema(read_tables(spark, folder), store or ParquetTableStore(spark, f"{root}/star"))


# ---------------------------------------------------------------- changed partitions only


def by_purchase_month(clean: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The clean tables with the partition that each row belongs to: the month
    of its order's purchase ('none' if the order is missing) where there is an
    order_id, else 'all'."""
    month = month_key(F.col("order_purchase_timestamp"))
    months = clean["shop_orders"].select("order_id", month.alias(PARTITION))
    out = {}
    for name, df in clean.items():
        if name == "shop_orders":
            out[name] = df.withColumn(PARTITION, F.coalesce(month, F.lit("none")))
        elif "order_id" in df.columns:
            out[name] = df.join(months, "order_id", "left").select(*df.columns, F.coalesce(PARTITION, F.lit("none")).alias(PARTITION))
        else:
            out[name] = df.withColumn(PARTITION, F.lit("all"))
    return out


def load_changes(spark: SparkSession, raw: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Clean a whole delivery and bring the tables under ``root`` up to date,
    writing only the partitions that it changes.

    Returns table_name, partition_name, rows_stored and rewritten, for each
    partition that holds rows afterwards.
    """
    stored = PartitionedTables(spark, root)

    def load(name: str, df: DataFrame) -> list[tuple]:
        written = stored.update(name, df)
        counts = stored.read(name, df.schema).groupBy(PARTITION).count().collect()  # a row for each partition
        return [(name, r[PARTITION], r["count"], r[PARTITION] in written) for r in counts]

    tables = by_purchase_month(cleaning.clean_catalog(raw))
    found = in_parallel({n: (lambda n=n, d=d: load(n, d)) for n, d in tables.items()})
    rows = [row for own in found.values() for row in own]
    return spark.createDataFrame(rows, "table_name string, partition_name string, rows_stored bigint, rewritten boolean")


# ---------------------------------------------------------------- from delivered files


def report_values(reports: Mapping[str, DataFrame]) -> DataFrame:
    """All reports in one table: report, label (a row's first column), measure
    (the name of a number column) and value."""
    frames = []
    for name, df in reports.items():
        label, *measures = df.columns
        numbers = df.select(F.col(label).cast("string").alias("label"), *(F.col(m).cast("double").alias(m) for m in measures))
        frames.append(numbers.unpivot("label", measures, "measure", "value").select(F.lit(name).alias("report"), "label", "measure", "value"))
    out = frames[0]
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def files_to_reports(spark: SparkSession, folder: str, files: Mapping[str, str], root: str) -> DataFrame:
    """From nine delivered CSV files to the five reports.

    ``files`` maps the file names in ``folder`` to tables. The clean tables are
    stored under ``root/store``, and segments and reports are built from these
    alone. Everything replaces what an earlier run left. A missing file,
    table or column stops the job.
    """
    if missing := set(RAW_SCHEMAS) - set(files.values()):
        raise ValueError(f"no file is given for {sorted(missing)}")
    raw = read_csv_catalog(spark, folder, RAW_SCHEMAS, {table: name for name, table in files.items()})
    export_clean_catalog(spark, raw, f"{root}/export", "parquet")
    store = ParquetTableStore(spark, f"{root}/store")
    load_and_verify(spark, store, read_clean_export(spark, f"{root}/export", "parquet"))
    tables = {name: store.read(name) for name in CLEAN_TABLES}
    customers = segment_and_store(tables, f"{root}/rfm")
    # Stored products already carry their English category, so there is nothing left to translate.
    english = F.col("product_category_name_english").alias("product_category_name")
    tables["products"] = tables["products"].select("product_id", english)
    tables["category_translation"] = spark.createDataFrame([], RAW_SCHEMAS["category_translation"])
    reports = ParquetTableStore(spark, f"{root}/reports")
    built = chart_datasets(tables, customers)
    in_parallel({n: (lambda n=n, d=d: reports.replace(n, d)) for n, d in built.items()})
    return report_values({n: reports.read(n) for n in built})


def winback_list(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the list of customers to win back, replacing the earlier one."""
    root = root or job_dir(spark, "winback_list", folder)
    t = read_tables(spark, folder)
    segments = segment_and_store(t, f"{root}/rfm")
    found = winback.winback_list(segments, *(t[n] for n in ("shop_orders", "order_items", "customers", "products", "category_translation", "reviews")))
    return rfm.materialize(found, f"{root}/winback_list")


def late_order_causes(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the cause of every late order, and how many late orders each cause
    has (``late_orders_per_cause``), replacing earlier ones."""
    root = root or job_dir(spark, "late_order_causes", folder)
    t = read_tables(spark, folder, ("shop_orders", "order_items"))
    causes = rfm.materialize(handover.late_order_causes(t["shop_orders"], t["order_items"]), f"{root}/late_order_causes")
    rfm.materialize(handover.late_orders_per_cause(causes), f"{root}/late_orders_per_cause")
    return causes
