"""Invariants across queries, and properties of the physical plans."""

import pytest
from pyspark.sql import functions as F

from mercato.plans import analytics, cleaning
from tests.conftest import data_dir
from tests.helpers import assert_same_rows

FOLDER = data_dir("sf0.01")


def test_headline_totals_agree_with_rfm(spark):
    kpis = analytics.overall_kpis(spark, FOLDER).first()
    base = analytics.rfm_base(spark, FOLDER).agg(F.count(F.lit(1)).alias("n"), F.sum("monetary").alias("m")).first()
    summary = analytics.rfm_summary(spark, FOLDER).agg(F.sum("customers")).first()[0]
    assert kpis.revenue == base.m
    assert kpis.unique_customers == base.n == summary


def test_clean_reviews_are_unique_per_order(spark):
    reviews = cleaning.latest_review_per_order(spark, data_dir("odd"))
    assert reviews.count() == reviews.select("order_id").distinct().count()


@pytest.mark.parametrize("job", [analytics.top_sellers, analytics.rfm_scores, analytics.monthly_category_revenue])
def test_results_do_not_depend_on_partitioning(spark, job):
    before = job(spark, FOLDER).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = job(spark, FOLDER).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(before, after)


def plan_text(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


JOBS = [getattr(analytics, n) for n in dir(analytics) if not n.startswith("_") and callable(getattr(analytics, n))
        and getattr(getattr(analytics, n), "__module__", "") == analytics.__name__]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_in_plans(spark, job):
    plan = plan_text(job(spark, FOLDER))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_status_filter_reaches_the_scan(spark):
    plan = plan_text(analytics.overall_kpis(spark, FOLDER))
    assert "EqualTo(order_status,delivered)" in plan


def test_month_range_reaches_the_scan(spark):
    plan = plan_text(analytics.report_monthly_revenue(spark, FOLDER))
    assert "GreaterThanOrEqual(order_purchase_timestamp" in plan and "LessThan(order_purchase_timestamp" in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(analytics.payment_methods(spark, FOLDER))
    assert "payment_sequential" not in plan


@pytest.mark.parametrize(
    "job",
    [analytics.monthly_revenue_growth, analytics.report_monthly_revenue, analytics.delay_vs_review,
     analytics.rfm_recency, analytics.monthly_late_share, cleaning.delivery_durations],
    ids=lambda j: j.__name__,
)
def test_session_zone_changes_nothing(spark, job):
    folder = data_dir("odd")
    in_utc = job(spark, folder).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        elsewhere = job(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(in_utc, elsewhere)


PLAIN_JOBS = [j for j in JOBS if j.__name__ not in ("rfm_summary", "report_rfm_segments")] + [
    getattr(cleaning, n)
    for n in dir(cleaning)
    if not n.startswith("_") and callable(getattr(cleaning, n))
    and getattr(getattr(cleaning, n), "__module__", "") == cleaning.__name__ and n != "raw_catalog_profile"
]


@pytest.mark.parametrize("job", PLAIN_JOBS, ids=[j.__name__ for j in PLAIN_JOBS])
def test_single_partition_exchanges_only_move_aggregates(spark, job):
    """Rows reach one task only after an aggregation has combined them."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = job(spark, FOLDER)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1], (line, lines[i + 1])


def test_a_seller_with_a_third_of_items_is_split(spark):
    """A join key holding a third of the item rows is spread over several
    tasks by adaptive execution instead of landing in one."""
    from mercato.operators.facts import delivered_item_facts
    from mercato.sources.tables import read_tables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        t = read_tables(spark, FOLDER)
        hot = t["sellers"].orderBy("seller_id").first().seller_id
        third = F.pmod(F.hash("order_id"), F.lit(3)) == 0
        items = t["order_items"].withColumn("seller_id", F.when(third, F.lit(hot)).otherwise(F.col("seller_id")))
        facts = delivered_item_facts(
            t["shop_orders"], items, t["customers"], t["products"], t["category_translation"], t["sellers"], t["reviews"]
        )
        rows = facts.collect()
        plan = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
    assert any("SortMergeJoin(skew=true) [seller_id" in line for line in plan.splitlines())
    assert len(rows) == items.join(t["shop_orders"].filter(F.col("order_status") == "delivered"), "order_id").count()
