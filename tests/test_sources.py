"""CSV, table store and SQL sources: round trips lose nothing, reloads do
not append."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.operators import cleaning, quality, rfm
from mercato.plans import runs
from mercato.schemas import RAW_SCHEMAS
from mercato.sources.csv import read_csv_table, write_csv
from mercato.operators.rfm import RFM_BASE_SQL
from mercato.sources.sql import run_sql
from mercato.sources.store import ParquetTableStore
from mercato.sources.tables import read_tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows
from tests.tables import make, review


def test_csv_keeps_quotes_breaks_blanks_empty_and_zeros(spark, tmp_path):
    # Made-up review text for the test, with quotes, line breaks and emoji.
    texts = ['he said "fine"\r\nthen left', "  padded  ", "", None, "line\nbreak 😀", "a,b"]
    rows = [review(f"r{i}", f"o{i}", 3) | {"review_comment_message": t} for i, t in enumerate(texts)]
    reviews = make(spark, "reviews", rows)
    write_csv(reviews, str(tmp_path / "reviews"))
    back = read_csv_table(spark, str(tmp_path / "reviews"), RAW_SCHEMAS["reviews"])
    assert quality.same_rows(reviews, back).first().equal
    prefixes = spark.createDataFrame([("01037", "x")], "customer_zip_code_prefix string, other string")
    write_csv(prefixes, str(tmp_path / "p"))
    text = spark.read.option("header", "true").csv(str(tmp_path / "p"))
    assert text.first().customer_zip_code_prefix == "01037"


def test_csv_binds_by_header_name_and_keeps_extra_columns(spark, tmp_path):
    df = spark.createDataFrame([("x", "SP", "c1", "u1", "01000", "sp")],
                               "extra string, customer_state string, customer_id string, customer_unique_id string, "
                               "customer_zip_code_prefix string, customer_city string")
    write_csv(df, str(tmp_path / "c"))
    back = read_csv_table(spark, str(tmp_path / "c"), RAW_SCHEMAS["customers"])
    assert back.columns == RAW_SCHEMAS["customers"].fieldNames() + ["extra"]
    assert back.first().customer_state == "SP"


def test_csv_round_trip_of_all_raw_tables(spark, tmp_path):
    raw = read_tables(spark, data_dir("odd"))
    for name in raw:
        write_csv(raw[name], str(tmp_path / name))
    got = runs.scan_csv_catalog(spark, raw, str(tmp_path)).collect()
    assert all(r.round_trip_equal for r in got), got


def test_store_replaces_and_never_appends(spark, tmp_path):
    store = ParquetTableStore(spark, str(tmp_path / "store"))
    clean = cleaning.clean_catalog(read_tables(spark, data_dir("odd")))
    first = runs.load_and_verify(spark, store, clean).collect()
    second = runs.load_and_verify(spark, store, clean).collect()
    assert first == second and all(r.matches for r in second)
    assert quality.same_rows(store.read("reviews"), clean["reviews"]).first().equal
    files = spark.read.parquet(store.path("geolocation")).select(F.input_file_name()).distinct().count()
    assert files == 1  # a small table isn't cut up by row count


def test_sql_source_equals_rfm_base(spark):
    tables = read_tables(spark, data_dir("sf0.01"), ("shop_orders", "customers", "order_items"))
    by_sql = run_sql(spark, tables, RFM_BASE_SQL)
    by_frames = rfm.rfm_base(tables["shop_orders"], tables["customers"], tables["order_items"])
    assert_same_rows(by_sql.collect(), by_frames.collect())


def test_clean_export_reread_restores_types(spark, tmp_path):
    raw = read_tables(spark, data_dir("odd"))
    runs.export_clean_catalog(spark, raw, str(tmp_path))
    back = runs.read_clean_export(spark, str(tmp_path))
    clean = cleaning.clean_catalog(raw)
    for name in ("shop_orders", "reviews", "products"):
        assert [f.dataType for f in back[name].schema] == [f.dataType for f in clean[name].schema]
        assert quality.same_rows(back[name], clean[name]).first().equal, name
    assert isinstance(back["shop_orders"].first().order_purchase_timestamp, dt.datetime)
    assert isinstance(back["order_items"].first().price, Decimal)


def test_clean_export_as_parquet(spark, tmp_path):
    raw = read_tables(spark, data_dir("odd"))
    audit = runs.export_clean_catalog(spark, raw, str(tmp_path), fmt="parquet").collect()
    back = runs.read_clean_export(spark, str(tmp_path), fmt="parquet")
    assert {r.table_name: r.rows_after for r in audit} == {n: df.count() for n, df in back.items()}


def test_bucketed_store_joins_orders_without_shuffle(spark, tmp_path):
    from mercato.sources.store import BucketedTableStore

    store = BucketedTableStore(spark, str(tmp_path / "bucketed"), database="test_store", buckets=4)
    clean = cleaning.clean_catalog(read_tables(spark, data_dir("odd")))
    first = runs.load_and_verify(spark, store, {n: clean[n] for n in ("shop_orders", "order_items", "reviews")}).collect()
    second = runs.load_and_verify(spark, store, {n: clean[n] for n in ("shop_orders", "order_items", "reviews")}).collect()
    assert first == second and all(r.matches for r in second)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.read("shop_orders").join(store.read("order_items"), "order_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert joined.count() == clean["order_items"].join(clean["shop_orders"], "order_id").count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_missing_value_tokens_read_as_null(spark, tmp_path):
    from mercato.sources.csv import MISSING_TOKENS, read_csv_text

    path = tmp_path / "t"
    path.mkdir()
    (path / "part.csv").write_text('k,v\na,NA\nb,NULL\nc,""\nd,\ne,NAB\n')
    got = {r.k: r.v for r in read_csv_text(spark, str(path), missing_tokens=MISSING_TOKENS).collect()}
    assert got == {"a": None, "b": None, "c": "", "d": None, "e": "NAB"}
    kept = {r.k: r.v for r in read_csv_text(spark, str(path), missing_tokens=()).collect()}
    assert kept["a"] == "NA" and kept["b"] == "NULL"
