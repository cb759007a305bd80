"""The risk that a new order arrives late, from what is known at its purchase.

A logistic regression learns from orders that had arrived before a cutoff. Its
strongest sign is how much longer the promised time is than the route usually
takes. Status, approval, carrier and delivery dates of an order that is scored are
never read.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.timefn import floor_days, timestamp_literal
from mercato.operators.shipping import CUTOFF, prefix_distances

# What a score depends on. Unknown values take the mean of the orders learned from.
FEATURES = ("promised_days", "log_promised", "slack_days", "km", "n_items", "freight", "price", "weight_g", "volume_cm3", "same_state")

# Past orders that a route's mean time is worth before its own count for more.
PRIOR_ORDERS = 20


def purchase_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One row per order with what is known when it is placed.

    An order with several sellers has the state and zip prefix of the one
    whose id comes first. Orders without items have nulls there.
    """
    sized = products.select("product_id", "product_weight_g", (F.col("product_length_cm").cast("double") * F.col("product_height_cm") * F.col("product_width_cm")).alias("_volume"))
    seller = F.min(F.struct("seller_id", "seller_state", "seller_zip_code_prefix")).alias("_seller")
    total = lambda c, name: F.sum(c).cast("double").alias(name)
    baskets = (
        items.select("order_id", "product_id", "seller_id", "price", "freight_value")
        .join(sized, "product_id", "left")
        .join(sellers.select("seller_id", "seller_state", "seller_zip_code_prefix"), "seller_id", "left")
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).cast("double").alias("n_items"), total("freight_value", "freight"), total("price", "price"), total("product_weight_g", "weight_g"), total("_volume", "volume_cm3"), seller)
        .select("order_id", "n_items", "freight", "price", "weight_g", "volume_cm3", "_seller.seller_state", "_seller.seller_zip_code_prefix")
    )
    promised = floor_days(F.col("order_estimated_delivery_date"), F.col("order_purchase_timestamp")).cast("double")
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp", promised.alias("promised_days"))
    people = customers.select("customer_id", "customer_state", "customer_zip_code_prefix")
    joined = placed.join(people, "customer_id", "left").join(baskets, "order_id", "left")
    return prefix_distances(joined, geolocation).withColumns(
        {
            "log_promised": F.log1p(F.greatest("promised_days", F.lit(0.0))),
            "same_state": (F.col("seller_state") == F.col("customer_state")).cast("double"),
        }
    )


def with_slack(facts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``facts`` with ``slack_days``: the promised days less those that past
    orders of the route took. ``outcomes`` has order_id and delivery_days."""
    past = facts.join(outcomes, "order_id")
    route = ["seller_state", "customer_state"]
    usual = past.groupBy(*route).agg(F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_n"))
    overall = past.select(F.avg("delivery_days")).scalar()
    expected = (F.coalesce("_days", F.lit(0)) + PRIOR_ORDERS * overall) / (F.coalesce("_n", F.lit(0)) + PRIOR_ORDERS)
    return facts.join(usual, route, "left").withColumn("slack_days", F.col("promised_days") - expected).drop("_days", "_n")


def past_outcomes(orders: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Orders that had arrived before ``cutoff``: delivery_days and late (0 or 1)."""
    arrived = F.col("order_delivered_customer_date")
    past = orders.where((arrived < timestamp_literal(cutoff)) & (F.col("order_purchase_timestamp") < timestamp_literal(cutoff)))
    late = (floor_days(arrived, F.col("order_estimated_delivery_date")) >= 1).cast("double")
    return past.select("order_id", floor_days(arrived, F.col("order_purchase_timestamp")).alias("delivery_days"), late.alias("late")).where("late is not null")


def late_delivery_risk(facts: DataFrame, outcomes: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """order_id and ``late_risk`` (0 to 1) of every order placed from ``cutoff`` on.

    ``facts`` come from ``purchase_facts`` and are read several times, so they
    should be stored. Without past orders of both kinds the risk is the share of
    late ones, or 0 if there are none.
    """
    ready = with_slack(facts, outcomes.select("order_id", "delivery_days"))
    new = F.col("order_purchase_timestamp") >= timestamp_literal(cutoff)
    learned = ready.join(outcomes.select("order_id", "late"), "order_id")
    known = learned.agg(F.avg("late").alias("late"), *(F.avg(c).alias(c) for c in FEATURES)).first()
    if not 0 < (known["late"] or 0) < 1:
        return ready.where(new).select("order_id", F.lit(float(known["late"] or 0)).alias("late_risk"))
    fill = {c: F.coalesce(c, F.lit(float(known[c] or 0))) for c in FEATURES}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assembler.transform(learned.withColumns(fill)).select("features", "late").persist()
    try:
        model = LogisticRegression(labelCol="late", regParam=1e-3, maxIter=50).fit(train)
    finally:
        train.unpersist()
    # The model as one expression, which also runs in sessions that observe their writes.
    score = sum((fill[c] * float(w) for c, w in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))
    return ready.where(new).select("order_id", (1 / (1 + F.exp(-score))).alias("late_risk"))


def ranking_quality(risks: DataFrame, orders: DataFrame) -> float:
    """The share of pairs of a late and a punctual delivered order in which the
    late one has the higher risk; ties count half."""
    late = (floor_days(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")) >= 1).cast("double")
    known = orders.where("order_status = 'delivered'").select("order_id", late.alias("late")).where("late is not null")
    judged = risks.join(known, "order_id")
    if judged.select("late").distinct().count() < 2:
        return float("nan")
    return BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="late", numBins=0).evaluate(judged)
