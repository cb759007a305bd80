"""Constraint checks, star schema, partition-wise loads and reports from
files, on small tables built by hand."""

import pytest
from pyspark.sql import functions as F

from mercato.operators import handover, quality
from mercato.operators.cleaning import clean_catalog
from mercato.plans import analytics, warehouse
from mercato.schemas import RAW_SCHEMAS, RAW_TABLES
from mercato.sources.changes import PARTITION, PartitionedTables
from mercato.sources.csv import read_csv_table, write_csv
from mercato.sources.store import ParquetTableStore
from mercato.sources.tables import read_tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows
from tests.tables import customer, item, make, order, review, ts


@pytest.fixture
def catalog(spark):
    rows = {
        "shop_orders": [order("o1", "c1", delivered="2017-01-22 12:00:00"), order("o2", "c2", purchase="2017-01-13 23:59:59"), order("o3", "lost")],
        "customers": [customer("c1", prefix="01000"), customer("c2", prefix="99999"), customer("c3", prefix="01000")],
        "order_items": [item("o1", 1, "5.00"), item("o1", 1, "5.00"), item("o1", 1, "7.00"), item("o2", 1, "1.00", product="gone"), item("none", 1, "2.00", seller="s9")],
        "payments": [{"order_id": "o1", "payment_sequential": 1}, {"order_id": "o9", "payment_sequential": 1}, {"order_id": None, "payment_sequential": 1}],
        "reviews": [review("r1", "o1", 2), review("r2", "o1", 5, answered="2017-03-01 00:00:00"), review("r3", "none", 4)],
        "products": [{"product_id": "p1", "product_category_name": "livros"}, {"product_id": "p2"}],
        "sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "01000", "seller_state": "SP"}],
        "geolocation": [{"geolocation_zip_code_prefix": "01000", "geolocation_lat": lat, "geolocation_lng": -46.0} for lat in (-23.0, -24.0)],
        "category_translation": [{"product_category_name": "livros", "product_category_name_english": "books"}],
    }
    return {name: make(spark, name, rows[name]) for name in RAW_TABLES}


def test_broken_rules_are_counted_and_set_aside(spark, catalog, tmp_path):
    got = warehouse.check_and_quarantine(spark, catalog, str(tmp_path)).collect()
    assert len(got) == 16
    bad = {(r.table_name, r.column_name, r.rule): (r.n_rows, r.n_bad) for r in got if r.n_bad}
    assert bad == {
        ("order_items", "order_id,order_item_id", "unique"): (5, 3),
        ("shop_orders", "customer_id", "parent"): (3, 1),
        ("order_items", "order_id", "parent"): (5, 1),
        ("order_items", "product_id", "parent"): (5, 1),
        ("order_items", "seller_id", "parent"): (5, 1),
        ("payments", "order_id", "parent"): (2, 1),
        ("reviews", "order_id", "parent"): (3, 1),
        ("customers", "customer_zip_code_prefix", "parent"): (3, 1),
    }
    stored = spark.read.parquet(f"{tmp_path}/quarantine/order_items")
    assert sorted((r.broken_columns, r.price) for r in stored.collect() if r.broken_rule == "unique") == [("order_id,order_item_id", p) for p in (5, 5, 7)]
    assert stored.count() == 6


def test_every_fact_joins_each_dimension_once(spark, catalog, tmp_path):
    store = ParquetTableStore(spark, str(tmp_path))
    facts = warehouse.build_star_schema(catalog, store)
    assert {(r.order_id, r.date_key, r.customer_id, r.delivery_days, r.delay_days, r.review_score) for r in facts.collect()} == {
        ("o1", 20170110, "c1", 12, 2, 5), ("o2", 20170113, "c2", None, None, None), ("none", None, None, None, None, 4),
    }
    products = {r.product_id: r.product_category_name_english for r in store.read("dim_products").collect()}
    assert products == {"p1": "books", "p2": "unknown", "gone": "unknown"}
    sellers = {r.seller_id: (r.seller_state, r.lat) for r in store.read("dim_sellers").collect()}
    assert sellers == {"s1": ("SP", -23.5), "s9": (None, None)}
    assert sorted(r.date_key for r in store.read("dim_dates").collect()) == [20170110, 20170111, 20170112, 20170113]
    joined = facts.where("date_key is not null")
    for name, key in (("dim_customers", "customer_id"), ("dim_products", "product_id"), ("dim_sellers", "seller_id"), ("dim_dates", "date_key")):
        joined = joined.join(store.read(name).select(key), key)
    assert joined.count() == 4
    warehouse.build_star_schema(catalog, store)
    assert store.read("fact_items").count() == 5


def test_only_changed_partitions_are_written(spark, catalog, tmp_path):
    def load(tables):
        return {(r.table_name, r.partition_name): (r.rows_stored, r.rewritten) for r in warehouse.load_changes(spark, tables, str(tmp_path)).collect()}

    first = load(catalog)
    assert all(new for _, new in first.values())
    assert first["order_items", "none"] == (1, True) and first["order_items", "2017-01"] == (4, True)
    assert not any(new for _, new in load(catalog).values())
    # One order moves to another month, and its items with it.
    moved = F.when(F.col("order_id") == "o2", F.lit(ts("2017-02-01 00:00:00"))).otherwise(F.col("order_purchase_timestamp"))
    later = catalog | {"shop_orders": catalog["shop_orders"].withColumn("order_purchase_timestamp", moved), "reviews": catalog["reviews"].where("order_id = 'o1'")}
    second = load(later)
    assert {k for k, (_, new) in second.items() if new} == {(t, m) for t in ("shop_orders", "order_items") for m in ("2017-01", "2017-02")}
    assert ("reviews", "none") not in second
    stored = PartitionedTables(spark, str(tmp_path))
    for name, df in clean_catalog(later).items():
        assert quality.same_rows(stored.read(name, df.schema).drop(PARTITION), df).first().equal, name


def test_a_stopped_load_is_finished_by_the_next(spark, tmp_path):
    make_rows = lambda rows: spark.createDataFrame(rows, f"n int, {PARTITION} string")
    stored = PartitionedTables(spark, str(tmp_path))
    read = lambda: sorted(tuple(r) for r in stored.read("t", make_rows([]).schema).collect())
    stored.update("t", make_rows([(1, "a"), (2, "b")]))
    remember, stored._remember = stored._remember, lambda name, prints: remember(name, prints) if (-1, None, None) in prints.values() else 1 / 0
    with pytest.raises(ZeroDivisionError):
        stored.update("t", make_rows([(1, "a"), (3, "c")]))
    stored._remember = remember
    assert stored.update("t", make_rows([(1, "a"), (2, "b")])) == {"b", "c"}
    assert read() == [(1, "a"), (2, "b")]


def test_files_with_their_own_names_give_the_reports(spark, tmp_path):
    folder, files = data_dir("odd"), {f"file {n}.csv": n for n in RAW_TABLES}
    for file, name in files.items():
        df = read_tables(spark, folder)[name]
        write_csv(df.select(*sorted(df.columns)), f"{tmp_path}/in/{file}")
    run = lambda: warehouse.files_to_reports(spark, f"{tmp_path}/in", files, f"{tmp_path}/out")
    got = run().collect()
    expected = warehouse.report_values(
        {n: getattr(analytics, f"report_{n}")(spark, folder) for n in ("monthly_revenue", "top_categories", "top_states", "delay_vs_review", "rfm_segments")}
    )
    assert_same_rows(got, expected.collect())
    assert_same_rows(run().collect(), got)
    with pytest.raises(ValueError, match="sellers"):
        warehouse.files_to_reports(spark, f"{tmp_path}/in", {f: n for f, n in files.items() if n != "sellers"}, f"{tmp_path}/out")


def test_csv_keeps_fractions_of_seconds(spark, tmp_path):
    orders = make(spark, "shop_orders", [order("a", purchase="2017-01-01 01:01:01.25"), order("b", purchase="2017-01-01 01:01:01.000001"), order("c")])
    write_csv(orders, str(tmp_path / "orders"))
    assert quality.same_rows(read_csv_table(spark, str(tmp_path / "orders"), RAW_SCHEMAS["shop_orders"]), orders).first().equal


def test_late_orders_are_laid_to_seller_or_transport(spark):
    """Each order is 30 hours late; items are to be handed over by 2017-01-11 00:00."""
    carrier = {"o1": "2017-01-11 07:00:00", "o2": "2017-01-11 06:00:00", "o3": "2017-01-10 23:00:00", "o4": None, "o5": "2017-01-12 00:00:00"}
    late = [order(o, delivered="2017-01-21 06:00:00") | {"order_delivered_carrier_date": ts(at) if at else None} for o, at in carrier.items()]
    orders = make(spark, "shop_orders", [*late, order("punctual", delivered="2017-01-20 23:00:00"), order("open", status="shipped", delivered="2017-02-01 00:00:00")])
    items = make(spark, "order_items", [item(o, n, "1.00") for o in ("o1", "o2", "o3", "o4", "punctual", "open") for n in (1, 2)])
    causes = handover.late_order_causes(orders, items)
    assert sorted(tuple(r) for r in causes.collect()) == [
        ("o1", 1, 0, "seller"), ("o2", 1, 0, "transport"), ("o3", 1, -1, "transport"), ("o4", 1, None, None), ("o5", 1, None, None),
    ]
    assert {tuple(r) for r in handover.late_orders_per_cause(causes).collect()} == {("seller", 1), ("transport", 2), (None, 2)}
