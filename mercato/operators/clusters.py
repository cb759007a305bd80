"""Customer groups found in the data, to compare with the hand-made segments.

K-means over recency, frequency and spend, each on a logarithmic scale and
standardised. Several runs with well spread starting points are fitted side by
side on one cached table, and the one with the least error is kept.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.concurrency import in_parallel

CLUSTERS = 6

# Runs to choose from, and steps of each at most.
RUNS, STEPS = 8, 60

FEATURES = ("recency", "frequency", "monetary")


def standardised_features(persons: DataFrame) -> DataFrame:
    """``persons`` with ``features``: the logarithms of recency, frequency and
    1 + monetary, each with mean 0 and deviation 1, or 0 where all are equal."""
    logs = {f"_{c}": F.log(F.col(c).cast("double") + (1.0 if c == "monetary" else 0.0)) for c in FEATURES}
    logged = persons.withColumns(logs)
    facts = logged.agg(*(f(c) for c in logs for f in (F.avg, F.stddev_pop))).first()
    scaled = {c: (F.col(c) - facts[2 * k]) / facts[2 * k + 1] if (facts[2 * k + 1] or 0) > 1e-12 else F.lit(0.0) for k, c in enumerate(logs)}
    return VectorAssembler(inputCols=list(logs), outputCol="features").transform(logged.withColumns(scaled)).drop(*logs)


def best_model(points: DataFrame, k: int, runs: int) -> KMeansModel:
    """The k-means model with the least error of ``runs`` runs."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, maxIter=STEPS, tol=1e-5, initSteps=4).fit(points)

    models = in_parallel({str(seed): (lambda s=seed: fit(s)) for seed in range(1, runs + 1)})
    return min(models.values(), key=lambda m: m.summary.trainingCost)


def customer_clusters(persons: DataFrame, k: int = CLUSTERS, runs: int = RUNS) -> DataFrame:
    """``persons`` (customer_unique_id, recency, frequency, monetary) with
    ``cluster`` from 1 to ``k``, by falling mean spend.

    Persons with equal values share a cluster; with fewer distinct ones than
    ``k`` there are fewer clusters. ``persons`` is read many times and should be
    stored.
    """
    kept = ["customer_unique_id", *FEATURES]
    if persons.isEmpty():
        return persons.select(*kept, F.lit(1).alias("cluster"))
    points = standardised_features(persons.select(*kept)).persist()
    try:
        model = best_model(points, k, runs)
    finally:
        points.unpersist()
    found = model.transform(points).drop("features")
    spend = found.groupBy("prediction").agg(F.avg("monetary").alias("spend")).collect()  # one row for each cluster
    order = [r["prediction"] for r in sorted(spend, key=lambda r: (-r["spend"], r["prediction"]))]
    number = F.array_position(F.array(*map(F.lit, order)), F.col("prediction")).cast("int")
    return found.select(*kept, number.alias("cluster"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and spend of each cluster."""
    means = [F.avg(c).cast("double").alias(f"avg_{c}") for c in FEATURES]
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *means).orderBy("cluster")
