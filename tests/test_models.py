"""What is learned from the tables: held-out quality, and scores that depend
only on what is known at the purchase."""

import math

import numpy as np
from pyspark.sql import functions as F

from mercato.operators import clusters, lateness, shipping
from mercato.plans import models
from mercato.sources.tables import read_tables
from tests.conftest import data_dir
from tests.tables import customer, item, make, order


def test_late_orders_outrank_others(spark, tmp_path):
    risks = models.late_delivery_risk(spark, data_dir("sf0.01"), str(tmp_path))
    orders = read_tables(spark, data_dir("sf0.01"))["shop_orders"]
    assert lateness.ranking_quality(risks, orders) >= 0.7
    new = orders.where(F.col("order_purchase_timestamp") >= F.lit(shipping.CUTOFF).cast("timestamp_ntz"))
    assert risks.count() == new.count() == risks.where("late_risk between 0 and 1").select("order_id").distinct().count()


def test_later_columns_change_no_score(spark):
    t = read_tables(spark, data_dir("sf0.01"))
    names = ("order_items", "customers", "products", "sellers", "geolocation")

    def score(orders):
        facts = lateness.purchase_facts(orders, *(t[n] for n in names))
        return {r.order_id: r.late_risk for r in lateness.late_delivery_risk(facts, lateness.past_outcomes(orders)).collect()}

    orders = t["shop_orders"]
    new = F.col("order_purchase_timestamp") >= F.lit(shipping.CUTOFF).cast("timestamp_ntz")
    later = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
    changed = orders.withColumns({c: F.when(~new, F.col(c)) for c in later} | {"order_status": F.when(new, "created").otherwise(F.col("order_status"))})
    one, other = score(orders), score(changed)
    assert one.keys() == other.keys() and all(math.isclose(one[k], other[k], abs_tol=1e-9) for k in one)


def test_without_past_late_orders_the_risk_is_their_share(spark):
    orders = make(spark, "shop_orders", [order("a", delivered="2017-01-12 00:00:00"), order("b", purchase="2018-06-01 00:00:00")])
    names = ("order_items", "customers", "products", "sellers", "geolocation")
    facts = lateness.purchase_facts(orders, *(make(spark, n, []) for n in names))
    assert [tuple(r) for r in lateness.late_delivery_risk(facts, lateness.past_outcomes(orders)).collect()] == [("b", 0.0)]


def test_clusters_are_near_the_best_of_many_runs(spark, tmp_path):
    models.customer_clusters(spark, data_dir("sf0.01"), str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/customer_clusters").toPandas()
    x = np.log(rows[["recency", "frequency", "monetary"]].astype(float) + [0, 0, 1]).to_numpy()
    x = (x - x.mean(0)) / x.std(0)
    error = lambda own: sum(((x[own == k] - x[own == k].mean(0)) ** 2).sum() for k in np.unique(own))
    rng, best = np.random.default_rng(0), math.inf
    for _ in range(20):
        centers = x[rng.choice(len(x), 6, replace=False)]
        for _ in range(100):
            own = ((x[:, None] - centers) ** 2).sum(2).argmin(1)
            centers = np.array([x[own == k].mean(0) if (own == k).any() else centers[k] for k in range(6)])
        best = min(best, error(own))
    assert set(rows["cluster"]) == set(range(1, 7)) and error(rows["cluster"].to_numpy()) <= 1.1 * best
    assert spark.read.option("header", "true").csv(f"{tmp_path}/cluster_profiles").count() == 6


def test_few_distinct_persons_make_fewer_clusters(spark):
    schema = "customer_unique_id string, recency long, frequency long, monetary decimal(28,2)"
    persons = spark.createDataFrame([(f"p{n}", 1 + n % 2, 1, 10) for n in range(9)], "customer_unique_id string, recency int, frequency int, monetary int")
    got = clusters.customer_clusters(persons, runs=2).collect()
    assert {r.cluster for r in got} == {1, 2} and len({(r.recency, r.cluster) for r in got}) == 2
    assert clusters.customer_clusters(spark.createDataFrame([], schema)).collect() == []


def test_distances_and_ranges_by_hand(spark):
    km = spark.range(1).select(shipping.great_circle_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(90.0))).first()[0]
    assert math.isclose(km, 6371 * math.pi / 2)
    days = [3, 3, 4, 5, 30]
    past = [order(f"p{n}", delivered=f"2017-01-{10 + d} 10:00:00" if d < 20 else "2017-02-09 10:00:00") for n, d in enumerate(days)]
    later = [order(f"l{d}", purchase="2018-06-01 00:00:00", delivered=f"2018-06-{1 + d:02} 00:00:00") for d in (2, 3, 5, 6)]
    orders = make(spark, "shop_orders", past + later)
    ids = [o["order_id"] for o in past + later]
    items = make(spark, "order_items", [item(i, n, "1.00") for i in ids for n in (1, 2)])
    people = make(spark, "customers", [customer(f"c{i}", state="RJ") for i in ids])
    sellers = make(spark, "sellers", [{"seller_id": "s1", "seller_state": "SP"}])
    got = shipping.delivery_estimate_ranges(orders, items, people, sellers, share=0.6).collect()
    assert [tuple(r) for r in got] == [("SP", "RJ", 5, 3, 5, 4, 2)]
