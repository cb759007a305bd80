"""Hand-computed cases for the rules where an obvious spelling goes wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.functions.rounding import ratio_half_even, ratio_half_up
from mercato.functions.timefn import floor_days, parse_timestamp_text
from mercato.operators import cleaning, metrics, quality, rfm
from tests.tables import customer, item, make, money, order, review, ts


def test_floor_days_floors_elapsed_time(spark):
    base = dt.datetime(2017, 10, 15)
    hours = [-25, -1, 0, 23, 24, 191, 192]
    df = spark.createDataFrame([(base, base + dt.timedelta(hours=h)) for h in hours], "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(floor_days(F.col("b"), F.col("a")).alias("d")).collect()]
    assert got == [-2, -1, 0, 0, 1, 7, 8]


def test_floor_days_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(ts("2017-10-15 00:00:00"), ts("2017-10-16 00:30:00"))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(floor_days(F.col("b"), F.col("a"))).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_half_up_and_half_even_differ_on_halves(spark):
    df = spark.createDataFrame([(1, 4), (-1, 4), (3, 8), (1, 3), (5, 0)], "n long, d long")
    got = df.select(ratio_half_up(F.col("n"), F.col("d"), 1), ratio_half_even(F.col("n"), F.col("d"), 1)).collect()
    assert [tuple(r) for r in got] == [(0.3, 0.2), (-0.3, -0.2), (0.4, 0.4), (0.3, 0.3), (None, None)]


def test_malformed_timestamp_text_fails(spark):
    df = spark.createDataFrame([("2017-10-02 10:56:33",), (None,), ("",)], "t string")
    parsed = [r[0] for r in df.select(parse_timestamp_text(F.col("t"), "t")).collect()]
    assert parsed == [ts("2017-10-02 10:56:33"), None, None]
    bad = spark.createDataFrame([("2017-13-45 99:00:00",)], "t string")
    with pytest.raises(Exception, match="malformed timestamp"):
        bad.select(parse_timestamp_text(F.col("t"), "t")).collect()


def test_delay_buckets_and_null_delay(spark):
    est = "2017-01-20 00:00:00"
    delays = {"a": "2017-01-20 00:00:00", "b": "2017-01-21 00:00:00", "c": "2017-01-27 00:00:00", "d": "2017-01-28 00:00:00"}
    orders = make(spark, "shop_orders", [order(k, delivered=v, estimated=est) for k, v in delays.items()] + [order("e")])
    reviews = make(spark, "reviews", [review(f"r{k}", k, 4) for k in "abcde"])
    got = metrics.delay_vs_review(orders, reviews).collect()
    assert [(r.delivery_bucket, r.orders) for r in got] == [
        ("1. On time / early", 1),
        ("2. Late 1-7 days", 2),
        ("3. Late 8+ days", 1),
    ]


def test_recency_counts_from_day_after_latest(spark):
    rows = [("a", ts("2018-08-30 12:00:00")), ("b", ts("2018-08-29 13:00:00")), ("c", ts("2018-08-29 12:00:00"))]
    base = spark.createDataFrame(rows, "customer_unique_id string, last_purchase timestamp_ntz").withColumns(
        {"frequency": F.lit(1).cast("bigint"), "monetary": F.lit(1).cast("decimal(28,2)")}
    )
    got = {r.customer_unique_id: r.recency for r in rfm.rfm_recency(base).collect()}
    assert got == {"a": 1, "b": 1, "c": 2}


def _bins(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    cuts = rfm.exact_cut_points(df, "v").scalar()["v"]
    return [r.b for r in df.select("i", rfm.bin_by_cuts(F.col("v"), cuts).alias("b")).orderBy("i").collect()]


def test_quintile_bins_keep_ties_together(spark):
    assert _bins(spark, [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]) == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]


def test_quintile_bins_of_equal_values_and_one_row(spark):
    assert _bins(spark, [7, 7, 7, 7]) == [1, 1, 1, 1]
    assert _bins(spark, [3]) == [1]


def test_segment_rules_in_order(spark):
    cases = [(2, 4, 1), (2, 3, 5), (1, 4, 5), (1, 1, 4), (1, 2, 3), (1, 3, 3)]
    df = spark.createDataFrame(cases, "frequency long, R int, M int")
    got = [r.s for r in df.select(rfm.segment_label(F.col("frequency"), F.col("R"), F.col("M")).alias("s")).collect()]
    assert got == ["Champions", "Loyal", "Recent One-Time", "High-Value At Risk", "Lost", "Need Attention"]


def test_undated_review_is_latest_and_ties_go_to_higher_id(spark):
    reviews = make(
        spark,
        "reviews",
        [
            review("r1", "o1", 5, answered="2017-02-01 00:00:00"),
            review("r2", "o1", 1, answered=None),
            review("r3", "o2", 2, answered="2017-02-01 00:00:00"),
            review("r4", "o2", 3, answered="2017-02-01 00:00:00"),
            review("r4", "o2", 3, answered="2017-02-01 00:00:00"),
        ],
    )
    got = {r.order_id: r.review_id for r in cleaning.latest_review_per_order(reviews).collect()}
    assert got == {"o1": "r2", "o2": "r4"}


def test_overall_kpis_excludes_freight_and_counts_persons(spark):
    orders = make(spark, "shop_orders", [order("o1", "c1"), order("o2", "c2"), order("o3", "c3")])
    items = make(spark, "order_items", [item("o1", 1, "100.00", freight="9.99"), item("o1", 2, "37.04"), item("o3", 1, "10.00")])
    customers = make(spark, "customers", [customer("c1", "person"), customer("c2", "person"), customer("c3", "person")])
    row = metrics.overall_kpis(orders, items, customers).first()
    assert (row.total_orders, row.unique_customers, row.revenue, row.avg_order_value) == (2, 1, Decimal("147.04"), 73.52)


def test_translation_falls_back_to_name_then_unknown(spark):
    products = make(
        spark,
        "products",
        [{"product_id": "a", "product_category_name": "casa"}, {"product_id": "b", "product_category_name": "sem"}, {"product_id": "c"}],
    )
    translation = make(spark, "category_translation", [{"product_category_name": "casa", "product_category_name_english": "home"}])
    got = {r.product_id: r.product_category_name_english for r in cleaning.translate_categories(products, translation).collect()}
    assert got == {"a": "home", "b": "sem", "c": "unknown"}


def test_centroid_counts_copies_and_drops_null_prefix(spark):
    geo = make(
        spark,
        "geolocation",
        [
            {"geolocation_zip_code_prefix": "01000", "geolocation_lat": 0.0, "geolocation_lng": 1.0},
            {"geolocation_zip_code_prefix": "01000", "geolocation_lat": 0.0, "geolocation_lng": 1.0},
            {"geolocation_zip_code_prefix": "01000", "geolocation_lat": 3.0, "geolocation_lng": 1.0},
            {"geolocation_zip_code_prefix": None, "geolocation_lat": 50.0, "geolocation_lng": 50.0},
        ],
    )
    assert [tuple(r) for r in cleaning.geolocation_centroids(geo).collect()] == [("01000", 1.0, 1.0)]


def test_growth_skips_gaps_and_zero_base(spark):
    months = [("o1", "2017-01-05 00:00:00", "100.00"), ("o3", "2017-03-05 00:00:00", "150.00"),
              ("o4", "2017-04-05 00:00:00", "0.00"), ("o5", "2017-05-05 00:00:00", "10.00")]
    orders = make(spark, "shop_orders", [order(o, purchase=p) for o, p, _ in months])
    items = make(spark, "order_items", [item(o, 1, v) for o, _, v in months])
    got = [r.mom_growth_pct for r in metrics.monthly_revenue_growth(orders, items).collect()]
    assert got == [None, 50.0, -100.0, None]


def test_top_ten_ties_break_by_name(spark):
    cats = [f"cat{i:02d}" for i in range(11)]
    orders = make(spark, "shop_orders", [order(f"o{i}") for i in range(11)])
    items = make(spark, "order_items", [item(f"o{i}", 1, "10.00", product=f"p{i}") for i in range(11)])
    products = make(spark, "products", [{"product_id": f"p{i}", "product_category_name": c} for i, c in enumerate(cats)])
    translation = make(spark, "category_translation", [])
    got = metrics.top_categories(orders, items, products, translation).collect()
    assert [r.category for r in got] == cats[:10]
    assert {r.revenue_share_pct for r in got} == {9.1}


def test_payment_types_count_an_order_under_each(spark):
    pays = make(
        spark,
        "payments",
        [
            {"order_id": "o1", "payment_sequential": 1, "payment_type": "voucher", "payment_installments": 1, "payment_value": money("5.00")},
            {"order_id": "o1", "payment_sequential": 2, "payment_type": "credit_card", "payment_installments": 3, "payment_value": money("7.00")},
        ],
    )
    got = {r.payment_type: r.orders for r in metrics.payment_methods(pays).collect()}
    assert got == {"voucher": 1, "credit_card": 1}


def test_seller_review_weighs_item_rows(spark):
    orders = make(spark, "shop_orders", [order("o1"), order("o2"), order("o3")])
    items = make(spark, "order_items", [item("o1", 1, "1.00"), item("o1", 2, "1.00"), item("o2", 1, "1.00"), item("o3", 1, "1.00")])
    sellers = make(spark, "sellers", [{"seller_id": "s1", "seller_state": "SP"}])
    reviews = make(spark, "reviews", [review("r1", "o1", 5), review("r2", "o2", 2)])
    row = metrics.top_sellers(orders, items, sellers, reviews).first()
    assert (row.orders, row.avg_review) == (3, 4.0)


def test_duplicates_compare_nulls_equal(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "k string, v int")
    assert quality.duplicate_rows(df).first().n_duplicates == 2


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), "x"), (None, ""), (1.0, None)], "d double, s string")
    got = {(r.column_name, r.n_nulls) for r in quality.null_profile({"t": df}).collect()}
    assert got == {("d", 2), ("s", 1)}


def test_delay_bounds_are_parameters(spark):
    est = "2017-01-20 00:00:00"
    days = {"a": 0, "b": 2, "c": 3, "d": 10, "e": 11, "f": -4}
    orders = make(
        spark,
        "shop_orders",
        [order(k, delivered=(dt.datetime(2017, 1, 20) + dt.timedelta(days=v)).isoformat(sep=" "), estimated=est) for k, v in days.items()],
    )
    reviews = make(spark, "reviews", [review(f"r{k}", k, 3) for k in days])
    got = {r.delivery_bucket: r.orders for r in metrics.delay_vs_review(orders, reviews, on_time_max=2, short_max=10).collect()}
    assert got == {"1. Up to 2 days late": 3, "2. Late 3-10 days": 2, "3. Late 11+ days": 1}
