"""Recency-frequency-monetary segmentation of customer persons.

Scores come from exact value quintiles. With ``n`` values of which ``r`` lie
strictly below ``v``, the bin of ``v`` is ``max(1, ceil(5r / (n - 1)))``; it
equals one plus the number of cut points below ``v``, where cut ``j`` is the
``(floor(j (n - 1) / 5) + 1)``-th smallest value. The cut points are found
with a distributed rank computation and reach the scoring step as a scalar
subquery: no global sort, no single-task window over customers, nothing
collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.rounding import ratio_half_even
from mercato.functions.sqltext import sql_cents, sql_floor_days, sql_half_even
from mercato.functions.timefn import floor_days
from mercato.operators.facts import DELIVERED, order_revenue
from mercato.schemas import MONEY_SUM
from mercato.session import delete_at_exit, shared_dir

BINS = 5

# Segment names.
CHAMPIONS = "Champions"
LOYAL = "Loyal"
RECENT_ONE_TIME = "Recent One-Time"
HIGH_VALUE_AT_RISK = "High-Value At Risk"
LOST = "Lost"
NEED_ATTENTION = "Need Attention"


@dataclass(frozen=True)
class SegmentRule:
    """A segment and the bounds a person must meet; ``None`` means no bound."""

    segment: str
    min_frequency: int | None = None
    min_r: int | None = None
    min_m: int | None = None
    max_r: int | None = None


# The segment rules in order; the first that matches wins, and persons that
# match none are NEED_ATTENTION.
SEGMENT_RULES: tuple[SegmentRule, ...] = (
    SegmentRule(CHAMPIONS, min_frequency=2, min_r=4),
    SegmentRule(LOYAL, min_frequency=2),
    SegmentRule(RECENT_ONE_TIME, min_r=4),
    SegmentRule(HIGH_VALUE_AT_RISK, min_m=4),
    SegmentRule(LOST, max_r=2),
)


def rfm_base(orders: DataFrame, customers: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per person with a delivered item: latest purchase, delivered orders and
    total spend (freight excluded)."""
    people = customers.select("customer_id", "customer_unique_id")
    base = order_revenue(orders, items, status).join(people, "customer_id")
    return base.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast(MONEY_SUM).alias("monetary"),
    )


def rfm_recency(base: DataFrame) -> DataFrame:
    """Add ``recency``: floored days from the last purchase to the snapshot,
    the latest last purchase plus 24 hours. The snapshot is a scalar subquery."""
    snapshot = base.select(F.max("last_purchase") + F.expr("INTERVAL 24 HOURS")).scalar()
    return base.withColumn("recency", floor_days(snapshot, F.col("last_purchase")))


def exact_cut_points(
    df: DataFrame,
    columns: str | Sequence[str],
    bins: int = BINS,
    widths: Sequence[float] = (0.001, 0.01, 0.1),
    value_type: str | None = None,
) -> DataFrame:
    """One row, one column ``cuts``: a struct with, per input column, the
    array of its ``bins - 1`` exact quantile cut points (see the module
    notes). Nulls are ignored. Several columns are ranked in one pass; give
    them a common ``value_type`` that holds each exactly.

    A first pass counts the values and takes approximate percentiles at
    ``widths`` around each cut; the closest two that surely enclose it bracket
    it, or none do in a small table. A second pass counts exactly:
    value by value inside the brackets, in one sum for each stretch between
    them. So only a small part of the values is ever ranked, and the cuts do
    not depend on how Spark partitions the rows.
    """
    cols = [columns] if isinstance(columns, str) else list(columns)
    values = [F.col(c).cast(value_type) if value_type else F.col(c) for c in cols]
    shares = sorted({min(max(j / bins + side, 0.0), 1.0) for j in range(1, bins) for w in widths for side in (-w, w)})
    found = df.agg(*[x for v in values for x in (F.count(v), F.percentile_approx(v, shares))]).first()
    ranks, placed = [], []
    for i, v in enumerate(values):
        n, near = found[2 * i], list(zip(shares, found[2 * i + 1] or []))
        ranks.append([(n - 1) * j // bins + 1 for j in range(1, bins)])
        kind = df.select(v).schema[0].dataType
        brackets = []
        for rank in ranks[-1] if n else []:
            room = 2 + n / 2000  # ranks; the percentiles are at most n / 10000 off
            low = max((x for p, x in near if p * n <= rank - room), default=None)
            high = min((x for p, x in near if p * n >= rank + room), default=None)
            brackets.append((low, high))
        bounds = sorted({x for pair in brackets for x in pair if x is not None})
        # A value's place: twice the number of bounds below it, plus one if it equals the next.
        place = reduce(lambda a, b: a + b, [(v > F.lit(x).cast(kind)).cast("int") + (v >= F.lit(x).cast(kind)).cast("int") for x in bounds], F.lit(0))
        inside = [(F.lit(True) if low is None else v >= F.lit(low).cast(kind)) & (F.lit(True) if high is None else v <= F.lit(high).cast(kind)) for low, high in brackets]
        single = F.when(reduce(lambda a, b: a | b, inside, F.lit(False)), v)
        placed.append(F.when(v.isNotNull(), F.struct(F.lit(i).alias("_m"), place.alias("_b"), single.alias("_v"))))
    counts = df.select(F.explode(F.array(*placed)).alias("_s")).where("_s IS NOT NULL").groupBy("_s._m", "_s._b", "_s._v").agg(F.count(F.lit(1)).alias("_c"))
    # A few rows for each column: how many values lie before each place.
    before = Window.partitionBy("_m").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy("_m", "_b").agg(F.sum("_c").alias("_t")).select("_m", "_b", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    up_to = Window.partitionBy("_m", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.where("_v IS NOT NULL").join(F.broadcast(offsets), ["_m", "_b"]).withColumn("_upto", F.col("_off") + F.sum("_c").over(up_to))

    def cut(i: int, rank: int) -> Column:
        return F.max(F.when((F.col("_m") == i) & (F.col("_upto") - F.col("_c") < rank) & (F.col("_upto") >= rank), F.col("_v")))

    return ranked.agg(F.struct(*[F.array(*[cut(i, r) for r in own]).alias(c) for i, (c, own) in enumerate(zip(cols, ranks))]).alias("cuts"))


def bin_by_cuts(value: Column, cuts: Column, bins: int = BINS) -> Column:
    """1 plus the number of cut points strictly below ``value``; null for null.
    A value without cut points to compare it with is an error."""
    missing = F.raise_error(F.lit("a quantile cut point is missing")).cast("int")
    above = [F.coalesce((value > cuts[j]).cast("int"), missing) for j in range(bins - 1)]
    return F.when(value.isNotNull(), (F.lit(1) + reduce(lambda a, b: a + b, above)).cast("int"))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the stored table, cutting its
    lineage: later reads scan the saved rows instead of recomputing joins,
    and survive lost executors. Without ``path`` the table goes to a fresh
    folder under the shared checkpoint folder, which is deleted when the
    application ends."""
    if path is None:
        path = f"{shared_dir(df.sparkSession)}/mercato/materialized/{uuid.uuid4().hex}"
        delete_at_exit(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def rfm_scores(recency: DataFrame, bins: int = BINS) -> DataFrame:
    """Add ``R`` (recent buyers score high) and ``M`` (big spenders score high).

    The cut points of both measures come from one ranking pass, delivered to
    the scoring step as one scalar subquery. The input is read twice, so it
    should be cheap to read: see ``materialize``.
    """
    cuts = exact_cut_points(recency, ["recency", "monetary"], bins, value_type="decimal(38,2)").scalar()
    return recency.withColumns(
        {
            "R": (F.lit(bins + 1) - bin_by_cuts(F.col("recency"), cuts["recency"], bins)).cast("int"),
            "M": bin_by_cuts(F.col("monetary"), cuts["monetary"], bins),
        }
    )


def segment_label(
    frequency: Column,
    r: Column,
    m: Column,
    rules: tuple[SegmentRule, ...] = SEGMENT_RULES,
    otherwise: str = NEED_ATTENTION,
) -> Column:
    """The segment of the first matching rule, else ``otherwise``."""

    def matches(rule: SegmentRule) -> Column:
        tests = [F.lit(True)]
        if rule.min_frequency is not None:
            tests.append(frequency >= rule.min_frequency)
        if rule.min_r is not None:
            tests.append(r >= rule.min_r)
        if rule.min_m is not None:
            tests.append(m >= rule.min_m)
        if rule.max_r is not None:
            tests.append(r <= rule.max_r)
        return reduce(lambda a, b: a & b, tests)

    label = F.lit(otherwise)
    for rule in reversed(rules):
        label = F.when(matches(rule), F.lit(rule.segment)).otherwise(label)
    return label


def rfm_segments(scores: DataFrame, rules: tuple[SegmentRule, ...] = SEGMENT_RULES) -> DataFrame:
    """Add the ``segment`` label by the first matching rule."""
    return scores.withColumn("segment", segment_label(F.col("frequency"), F.col("R"), F.col("M"), rules))


def customer_segments(orders: DataFrame, customers: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Per person: last purchase, frequency, monetary, recency, R, M, segment.

    The per-person aggregate is materialized once; the snapshot, the cut
    points and the scores all read it."""
    base = materialize(rfm_base(orders, customers, items, status))
    return rfm_segments(rfm_scores(rfm_recency(base)))


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Per segment: size, mean recency, orders and spend, revenue and shares,
    each rounded to one place with halves to even. Sorted by unrounded
    revenue. The share windows run over at most six rows."""
    per = segments.groupBy("segment").agg(
        F.count("customer_unique_id").alias("customers"),
        F.sum("recency").alias("_recency"),
        F.count("recency").alias("_recency_n"),
        F.sum("frequency").alias("_orders"),
        F.count("frequency").alias("_orders_n"),
        F.sum("monetary").alias("_spend"),
        F.count("monetary").alias("_spend_n"),
    )
    everyone = Window.partitionBy()
    cents = (F.col("_spend") * 100).cast("decimal(38,0)")
    total_cents = F.sum(cents).over(everyone)
    return per.select(
        "segment",
        "customers",
        ratio_half_even(F.col("_recency"), F.col("_recency_n"), 1).alias("avg_recency_days"),
        ratio_half_even(F.col("_orders"), F.col("_orders_n"), 1).alias("avg_orders"),
        ratio_half_even(cents, F.col("_spend_n") * 100, 1).alias("avg_spend"),
        ratio_half_even(cents, F.lit(100), 1).alias("total_revenue"),
        ratio_half_even(F.col("customers") * 100, F.sum("customers").over(everyone), 1).alias("customers_pct"),
        ratio_half_even(cents * 100, total_cents, 1).alias("revenue_pct"),
        F.col("_spend").alias("_unrounded"),
    ).orderBy(F.col("_unrounded").desc_nulls_last(), "segment").drop("_unrounded")


def repeat_customer_rate(base: DataFrame) -> DataFrame:
    """Percent of persons with two or more delivered orders, one place, halves to even."""
    totals = base.agg(F.count_if(F.col("frequency") >= 2).alias("_repeat"), F.count(F.lit(1)).alias("_all"))
    return totals.select(ratio_half_even(F.col("_repeat") * 100, F.col("_all"), 1).alias("repeat_pct"))


def rfm_score_grid(scores: DataFrame) -> DataFrame:
    """Persons, repeat buyers and spend per (R, M) cell."""
    return (
        scores.groupBy("R", "M")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_if(F.col("frequency") >= 2).alias("repeat_customers"),
            F.sum("monetary").cast(MONEY_SUM).alias("monetary"),
        )
        .orderBy("R", "M")
    )


def approx_rfm_score_cuts(recency: DataFrame, bins: int = BINS, accuracy: int = 100000) -> DataFrame:
    """Approximate cut points of recency and spend from one sketch aggregate
    (relative rank error ``1 / accuracy``): rows (measure, cut, value)."""
    probs = [j / bins for j in range(1, bins)]
    sketch = recency.agg(
        F.percentile_approx(F.col("recency").cast("double"), probs, accuracy).alias("recency"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, accuracy).alias("monetary"),
    )
    rows = sketch.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.lit(j + 1).alias("cut"), F.col(m)[j].alias("value"))
                    for m in ("recency", "monetary")
                    for j in range(bins - 1)
                ]
            )
        ).alias("row")
    )
    return rows.select("row.measure", "row.cut", "row.value")


# ---------------------------------------------------------------- the same results as SQL (DuckDB)
# Direct statements of the RFM results over the raw tables, using a global
# rank for the quintile bins; the tests compare the operators above with them.

RFM_BASE_SQL = """
WITH baskets AS (
  SELECT order_id, SUM(price) AS spent FROM order_items GROUP BY order_id
),
purchases AS (
  SELECT customer_id, order_purchase_timestamp AS bought_at, spent
  FROM shop_orders JOIN baskets USING (order_id)
  WHERE order_status = 'delivered'
)
SELECT customer_unique_id, MAX(bought_at) AS last_purchase, COUNT(*) AS frequency,
       CAST(SUM(spent) AS DECIMAL(28,2)) AS monetary
FROM customers JOIN purchases USING (customer_id)
GROUP BY customer_unique_id
"""

_SNAPSHOT = "((SELECT MAX(last_purchase) FROM base) + INTERVAL 24 HOUR)"

RFM_RECENCY_SQL = f"""
WITH base AS ({RFM_BASE_SQL})
SELECT *, {sql_floor_days(_SNAPSHOT, 'last_purchase')} AS recency FROM base
"""


def _sql_bin(below: str) -> str:
    return f"(CASE WHEN n = 1 THEN 1 ELSE greatest(1, (5 * {below} + n - 2) // (n - 1)) END)"


RFM_SCORES_SQL = f"""
WITH rec AS ({RFM_RECENCY_SQL}),
ranked AS (
  SELECT *, rank() OVER (ORDER BY recency) - 1 AS r_below,
            rank() OVER (ORDER BY monetary) - 1 AS m_below, COUNT(*) OVER () AS n
  FROM rec)
SELECT customer_unique_id, last_purchase, frequency, monetary, recency,
       CAST(6 - {_sql_bin('r_below')} AS INTEGER) AS "R", CAST({_sql_bin('m_below')} AS INTEGER) AS "M"
FROM ranked
"""

RFM_SEGMENTS_SQL = f"""
WITH scores AS ({RFM_SCORES_SQL})
SELECT *, CASE WHEN frequency >= 2 AND "R" >= 4 THEN 'Champions'
               WHEN frequency >= 2 THEN 'Loyal'
               WHEN "R" >= 4 THEN 'Recent One-Time'
               WHEN "M" >= 4 THEN 'High-Value At Risk'
               WHEN "R" <= 2 THEN 'Lost'
               ELSE 'Need Attention' END AS segment
FROM scores
"""

RFM_SUMMARY_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT segment, CAST(COUNT(*) AS BIGINT) AS customers,
       {sql_half_even('SUM(recency)', 'COUNT(recency)', 1)} AS avg_recency_days,
       {sql_half_even('SUM(frequency)', 'COUNT(frequency)', 1)} AS avg_orders,
       {sql_half_even(sql_cents('SUM(monetary)'), 'COUNT(monetary) * 100', 1)} AS avg_spend,
       {sql_half_even(sql_cents('SUM(monetary)'), '100', 1)} AS total_revenue,
       {sql_half_even('COUNT(*) * 100', 'SUM(COUNT(*)) OVER ()', 1)} AS customers_pct,
       {sql_half_even(sql_cents('SUM(monetary) * 100'), sql_cents('SUM(SUM(monetary)) OVER ()'), 1)} AS revenue_pct
FROM seg GROUP BY segment ORDER BY SUM(monetary) DESC, segment
"""

REPORT_RFM_SEGMENTS_SQL = f"""
WITH summary AS ({RFM_SUMMARY_SQL})
SELECT segment, customers, total_revenue FROM summary
"""

REPEAT_CUSTOMER_RATE_SQL = f"""
WITH base AS ({RFM_BASE_SQL})
SELECT {sql_half_even('COUNT(*) FILTER (WHERE frequency >= 2) * 100', 'COUNT(*)', 1)} AS repeat_pct FROM base
"""

RFM_SCORE_GRID_SQL = f"""
WITH scores AS ({RFM_SCORES_SQL})
SELECT "R", "M", CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(COUNT(*) FILTER (WHERE frequency >= 2) AS BIGINT) AS repeat_customers,
       CAST(SUM(monetary) AS DECIMAL(28,2)) AS monetary
FROM scores GROUP BY 1, 2 ORDER BY 1, 2
"""
