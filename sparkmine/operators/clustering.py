"""Clustering operators: one-feature k-means tiers, nearest-of-given-centres assignment, silhouette and
per-cluster profiles.

Only per-cluster figures ever reach the driver (k centres, k moment rows); every per-point computation is
a projection over the distributed points. The silhouette never forms point pairs: the summed squared
distance from a point ``x`` to all points of a cluster is ``n*x^2 - 2*x*S1 + S2`` from the cluster's
count and first two moments, which are exact decimals when the feature is an integer count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 0)


def feature_vector(df: DataFrame, col: str, out: str = "features") -> DataFrame:
    """Add ``out``: a one-element array holding ``col`` as a double, unscaled."""
    return df.withColumn(out, F.array(F.col(col).cast("double")))


def evenly_spread_centres(lo: float, hi: float, k: int = 5) -> list[float]:
    """``k`` centres at the middles of ``k`` equal slices of ``[lo, hi]``: ``lo + (hi-lo)*(2j+1)/(2k)``."""
    return [lo + (hi - lo) * (2 * j + 1) / (2 * k) for j in range(k)]


def nearest_centre(value: Column, centres: Sequence[float]) -> Column:
    """Index of the centre nearest to ``value``; on a tie the smaller index wins."""
    candidates = [F.struct(F.abs(value - F.lit(float(c))).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]
    return F.least(*candidates)["j"] if len(candidates) > 1 else F.lit(0)


def assign_to_centres(points: DataFrame, col: str, centres: Sequence[float], out: str = "cluster") -> DataFrame:
    """Label each point with the index of its nearest given centre."""
    return points.withColumn(out, nearest_centre(F.col(col).cast("double"), centres).cast("int"))


def range_of(points: DataFrame, col: str) -> tuple[float, float]:
    """Smallest and largest value of ``col`` (two scalars from one aggregate)."""
    row = points.agg(F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")).first()
    return row["lo"], row["hi"]


def fit_tiers(points: DataFrame, col: str, k: int = 5, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
              partitions: int = 8) -> tuple[DataFrame, list[tuple[int, float]]]:
    """K-means on one feature; clusters renumbered 0..m-1 by ascending centre, empty clusters dropped.

    Points are range-partitioned and sorted by the feature before fitting, so the seeded initialisation
    sees the same partitions whatever the upstream layout, and the fit is reproducible. Returns the
    points with ``tier`` and the ``(tier, centre)`` list.
    """
    laid_out = (
        points.withColumn("_features", array_to_vector(F.array(F.col(col).cast("double"))))
        .repartitionByRange(partitions, col)
        .sortWithinPartitions(col)
    )
    kmeans = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features", predictionCol="_cluster")
    model = kmeans.fit(laid_out)
    assigned = model.transform(laid_out)
    used = sorted(r["_cluster"] for r in assigned.select("_cluster").distinct().collect())
    centres = model.clusterCenters()
    ranked = sorted(used, key=lambda c: float(centres[c][0]))
    tier_of = {cluster: tier for tier, cluster in enumerate(ranked)}
    mapping = F.create_map(*[x for c, t in tier_of.items() for x in (F.lit(c), F.lit(t))])
    tiers = assigned.withColumn("tier", mapping[F.col("_cluster")].cast("int")).drop("_features", "_cluster")
    return tiers, [(tier_of[c], float(centres[c][0])) for c in ranked]


def cluster_moments(assigned: DataFrame, col: str, label: str) -> list[tuple[int, int, object, object]]:
    """``(cluster, n, sum, sum of squares)`` per cluster; exact decimals for integer features."""
    exact = isinstance(assigned.schema[col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    value = F.col(col).cast(EXACT) if exact else F.col(col).cast("double")
    rows = assigned.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("s1"), F.sum(value * value).alias("s2")
    ).collect()
    return [(r[label], r["n"], r["s1"], r["s2"]) for r in rows]


def silhouette_scores(assigned: DataFrame, col: str, label: str, out: str = "score") -> DataFrame:
    """Per-point silhouette with squared Euclidean distance on the one feature ``col``.

    ``a`` is the mean distance to the other points of the point's cluster, ``b`` the smallest mean
    distance to another cluster; the score is ``(b - a) / max(a, b)``, 0 when both are 0 or when the
    point is alone in its cluster. Raises if every point is in one cluster.
    """
    moments = cluster_moments(assigned, col, label)
    if len(moments) < 2:
        raise ValueError("silhouette needs at least two clusters; every point is in one")
    exact = isinstance(assigned.schema[col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    x = F.col(col).cast(EXACT) if exact else F.col(col).cast("double")

    def summed(n: int, s1, s2) -> Column:
        lit = (lambda v: F.lit(v).cast(EXACT)) if exact else (lambda v: F.lit(float(v)))
        return (lit(n) * x * x - lit(2) * x * lit(s1) + lit(s2)).cast("double")

    own_size = F.lit(None).cast("long")
    a = F.lit(None).cast("double")
    for cluster, n, s1, s2 in moments:
        is_own = F.col(label) == F.lit(cluster)
        own_size = F.when(is_own, F.lit(n)).otherwise(own_size)
        a = F.when(is_own, summed(n, s1, s2) / F.lit(max(n - 1, 1))).otherwise(a)
    others = [
        F.when(F.col(label) != F.lit(cluster), summed(n, s1, s2) / F.lit(n)) for cluster, n, s1, s2 in moments
    ]
    b = F.least(*others)
    score = (
        F.when(own_size == 1, F.lit(0.0))
        .when((F.col("_a") == 0) & (F.col("_b") == 0), F.lit(0.0))
        .otherwise((F.col("_b") - F.col("_a")) / F.greatest(F.col("_a"), F.col("_b")))
    )
    return (
        assigned.withColumn("_a", a)
        .withColumn("_b", b)
        .withColumn(out, score)
        .drop("_a", "_b")
    )


def silhouette(assigned: DataFrame, col: str, label: str) -> DataFrame:
    """One row: the mean per-point silhouette (squared Euclidean)."""
    return silhouette_scores(assigned, col, label).agg(F.avg("score").alias("silhouette"))


def cluster_profile(assigned: DataFrame, col: str, label: str) -> DataFrame:
    """Per non-empty cluster: member count and the smallest, mean and largest ``col``."""
    return assigned.groupBy(F.col(label).alias("cluster")).agg(
        F.count(F.lit(1)).alias("types"),
        F.min(col).alias("min_total"),
        F.avg(F.col(col).cast("double")).alias("mean_total"),
        F.max(col).alias("max_total"),
    )
