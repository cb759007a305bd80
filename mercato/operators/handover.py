"""Whether a late order was handed over late by its seller or lost time in transport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.sqltext import DELAY, sql_floor_days
from mercato.functions.timefn import floor_days
from mercato.operators.facts import delivered_orders

SELLER = "seller"
TRANSPORT = "transport"


def late_order_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per delivered order that arrived a day or more late.

    An order is to be handed over by the earliest shipping limit of its items;
    ``handover_days`` says how late it was, negative if early. The cause is the
    seller if the order would have been punctual without the time lost
    there, else transport. Both are null without a carrier date or items.
    """
    arrived, promised, handed_over = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"), F.col("order_delivered_carrier_date")
    late = delivered_orders(orders).withColumn("delay_days", floor_days(arrived, promised)).where("delay_days >= 1")
    limits = items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("limit"))
    lost = handed_over - F.col("limit")
    by_seller = (handed_over > F.col("limit")) & (floor_days(arrived - lost, promised) <= 0)
    return late.join(limits, "order_id", "left").select(
        "order_id",
        "delay_days",
        floor_days(handed_over, F.col("limit")).alias("handover_days"),
        F.when(lost.isNotNull(), F.when(by_seller, SELLER).otherwise(TRANSPORT)).alias("cause"),
    )


def late_orders_per_cause(causes: DataFrame) -> DataFrame:
    """The number of late orders of each cause, unknown causes included."""
    return causes.groupBy("cause").agg(F.count(F.lit(1)).alias("late_orders"))


# ---------------------------------------------------------------- the same results as SQL (DuckDB)

LATE_ORDER_CAUSES_SQL = f"""
WITH limits AS (SELECT order_id, MIN(shipping_limit_date) AS handover_limit FROM order_items GROUP BY order_id)
SELECT o.order_id, {DELAY} AS delay_days, {sql_floor_days("order_delivered_carrier_date", "handover_limit")} AS handover_days,
  CASE WHEN order_delivered_carrier_date IS NULL OR handover_limit IS NULL THEN NULL
       WHEN order_delivered_carrier_date > handover_limit
        AND order_delivered_customer_date - (order_delivered_carrier_date - handover_limit) < order_estimated_delivery_date + INTERVAL 24 HOURS
       THEN 'seller' ELSE 'transport' END AS cause
FROM shop_orders o LEFT JOIN limits l ON l.order_id = o.order_id
WHERE o.order_status = 'delivered' AND {DELAY} >= 1
"""
