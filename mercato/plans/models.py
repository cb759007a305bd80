"""Jobs that learn from the tables: late delivery risk, customer clusters and
delivery ranges. Each writes a report of its own quality or content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import clusters, lateness, rfm, shipping
from mercato.session import job_dir
from mercato.sources.csv import write_csv
from mercato.sources.tables import read_tables


def late_delivery_risk(spark: SparkSession, folder: str, root: str | None = None, cutoff: str = shipping.CUTOFF) -> DataFrame:
    """Score all orders placed from ``cutoff`` on; ``root/late_risk_quality``
    says how well the scores rank those delivered since."""
    root = root or job_dir(spark, "late_delivery_risk", folder)
    t = read_tables(spark, folder)
    facts = lateness.purchase_facts(*(t[n] for n in ("shop_orders", "order_items", "customers", "products", "sellers", "geolocation")))
    stored = rfm.materialize(facts, f"{root}/purchase_facts")
    risks = rfm.materialize(lateness.late_delivery_risk(stored, lateness.past_outcomes(t["shop_orders"], cutoff), cutoff), f"{root}/late_risk")
    share = lateness.ranking_quality(risks, t["shop_orders"])
    write_csv(spark.createDataFrame([(share,)], "pairs_ranked_right double"), f"{root}/late_risk_quality")
    return risks


def customer_clusters(spark: SparkSession, folder: str, root: str | None = None, k: int = clusters.CLUSTERS) -> DataFrame:
    """Cluster all persons; ``root/cluster_profiles`` describes each cluster."""
    root = root or job_dir(spark, "customer_clusters", folder)
    t = read_tables(spark, folder, ("shop_orders", "customers", "order_items"))
    base = rfm.materialize(rfm.rfm_base(t["shop_orders"], t["customers"], t["order_items"]), f"{root}/rfm_base")
    found = rfm.materialize(clusters.customer_clusters(rfm.rfm_recency(base), k), f"{root}/customer_clusters")
    write_csv(clusters.cluster_profiles(found), f"{root}/cluster_profiles")
    return found.select("customer_unique_id", "cluster")


def delivery_estimate_ranges(spark: SparkSession, folder: str, root: str | None = None, cutoff: str = shipping.CUTOFF, share: float = 0.9) -> DataFrame:
    """Learn the range of days of every route; ``root/share_within`` says how
    many later orders arrived within it."""
    root = root or job_dir(spark, "delivery_estimate_ranges", folder)
    t = read_tables(spark, folder, ("shop_orders", "order_items", "customers", "sellers"))
    ranges = rfm.materialize(shipping.delivery_estimate_ranges(*t.values(), cutoff, share), f"{root}/ranges")
    write_csv(shipping.share_within(ranges), f"{root}/share_within")
    return ranges
