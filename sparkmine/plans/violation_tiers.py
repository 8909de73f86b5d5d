"""Clustering jobs: group violation types into tiers by how often they occur.

The points are the rows of the violation-type frequency table (the NULL type, with total 0, included);
the one feature is the count. The table has one row per type, so it is checkpointed once (cutting the
lineage back to the full export scan) and every later pass of k-means or scoring reads that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators import clustering as C
from sparkmine.plans.violations import violation_description_counts
from sparkmine.session import work_dir

K = 5
SEED = 1
MAX_ITER = 20
TOL = 1e-4


def type_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per violation type with its total, checkpointed to the shared checkpoint folder."""
    return violation_description_counts(spark, root).checkpoint(eager=True)


def violation_count_features(spark: SparkSession, root: str) -> DataFrame:
    """Each type's count as a one-element numeric feature array, unscaled."""
    return C.feature_vector(violation_description_counts(spark, root), "total")


def given_centre_clusters(spark: SparkSession, root: str) -> DataFrame:
    counts = type_counts(spark, root)
    lo, hi = (value or 0.0 for value in C.range_of(counts, "total"))  # no counts, no range
    return C.assign_to_centres(counts, "total", C.evenly_spread_centres(lo, hi, K))


def violation_tiers_given_centres(spark: SparkSession, root: str) -> DataFrame:
    """Each type assigned to the nearest of five centres spread evenly over the range of counts."""
    return given_centre_clusters(spark, root).select("violation", "total", "cluster")


def violation_cluster_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette (squared Euclidean) of the given-centre clustering."""
    return C.silhouette(given_centre_clusters(spark, root), "total", "cluster")


def violation_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster of the given-centre clustering: how many types, and min, mean and max count."""
    return C.cluster_profile(given_centre_clusters(spark, root), "total", "cluster")


def learn_tiers(spark: SparkSession, root: str) -> tuple[DataFrame, list[tuple[int, float]]]:
    """Five-tier k-means on the counts (seed 1, at most 20 iterations, tolerance 1e-4)."""
    tiers, centres = C.fit_tiers(type_counts(spark, root), "total", K, SEED, MAX_ITER, TOL)
    return tiers.select("violation", "total", "tier").checkpoint(eager=True), centres


def violation_frequency_tiers(spark: SparkSession, root: str, report: str | None = None) -> DataFrame:
    """Whole clustering job: tiers by k-means, with the tiering's silhouette written as a report."""
    tiers, _ = learn_tiers(spark, root)
    path = report or f"{work_dir(spark, 'violation_tiers')}/silhouette"
    if tiers.select("tier").distinct().count() < 2:
        return tiers  # a silhouette compares tiers; a single one has none
    C.silhouette(tiers, "total", "tier").write.mode("errorifexists").parquet(path)
    return tiers


def violation_tier_centres(spark: SparkSession, root: str) -> DataFrame:
    """The learned centres, one per non-empty tier, in ascending order."""
    _, centres = learn_tiers(spark, root)
    return spark.createDataFrame(centres, "tier int, centre double")


def violation_tier_silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette of the learned tiers, as the clustering job reports it."""
    tiers, _ = learn_tiers(spark, root)
    return C.silhouette(tiers, "total", "tier")

