"""Consistency checks across the dashboard's three tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.operators.profiles import profile_aggregates
from aftermath.schemas import LOSS, PROFILE_ID, USERS

_MEAN_TOLERANCE = 0.01


def reconcile_profile_summary(profiles: DataFrame, clustered: DataFrame) -> DataFrame:
    """Compare each stored profile's metrics with those recomputed from its clustered incidents."""

    def prefix_metrics(metrics: DataFrame, prefix: str) -> DataFrame:
        return metrics.select(
            PROFILE_ID,
            F.lit(True).alias(prefix),
            F.col("incident_count").alias(f"{prefix}_count"),
            F.col("avg_financial_loss_million").alias(f"{prefix}_avg_loss"),
            F.col("avg_affected_users").alias(f"{prefix}_avg_users"),
        )

    def means_match(metric: str) -> Column:
        stored = F.col(f"stored_{metric}")
        actual = F.col(f"actual_{metric}")
        return (stored.isNull() & actual.isNull()) | (
            F.abs(stored - actual) <= _MEAN_TOLERANCE
        )

    recomputed = (
        clustered.dropna(subset=[PROFILE_ID])
        .groupBy(PROFILE_ID)
        .agg(*profile_aggregates())
    )
    counts_match = F.col("stored_count") == F.col("actual_count")
    status = (
        F.when(F.isnull("stored"), "not_stored")
        .when(F.isnull("actual"), "no_incidents")
        .when(
            counts_match & means_match("avg_loss") & means_match("avg_users"), "current"
        )
        .otherwise("stale")
    )
    comparison_cols = [
        f"{prefix}_{metric}"
        for metric in ("count", "avg_loss", "avg_users")
        for prefix in ("stored", "actual")
    ]
    return (
        prefix_metrics(profiles, "stored")
        .join(prefix_metrics(recomputed, "actual"), PROFILE_ID, "full")
        .select(PROFILE_ID, status.alias("status"), *comparison_cols)
    )


def reconcile_clustered_incidents(
    incidents: DataFrame, clustered: DataFrame
) -> DataFrame:
    """Flag incidents whose profile assignment is orphaned, missing, conflicting or stale.

    Clustered rows are aggregated to one row per incident first, so the join cannot fan out.
    """

    def column_stats(name: str) -> Column:
        return F.struct(
            F.min(name).alias("lowest"),
            F.max(name).alias("highest"),
            F.count(name).alias("known"),
        ).alias(f"clustered_{name}")

    def all_match(name: str) -> Column:
        value = F.col(name)
        stats = F.col(f"clustered_{name}")
        all_non_null = stats["known"] == F.col("clustered_rows")
        all_equal = (
            all_non_null & (stats["lowest"] == value) & (stats["highest"] == value)
        )
        return F.when(value.isNull(), stats["known"] == 0).otherwise(all_equal)

    clustered_stats = clustered.groupBy("incident_id").agg(
        F.count("*").alias("clustered_rows"),
        F.count_distinct(PROFILE_ID).alias("profile_count"),
        column_stats(LOSS),
        column_stats(USERS),
    )
    status = (
        F.when(F.isnull("is_stored"), "orphan")
        .when(F.col("profile_count") == 0, "unassigned")
        .when(F.col("profile_count") > 1, "conflict")
        .when(all_match(LOSS) & all_match(USERS), "current")
        .otherwise("stale")
    )
    return (
        incidents.select("incident_id", LOSS, USERS, F.lit(True).alias("is_stored"))
        .join(clustered_stats, "incident_id", "full")
        .fillna(0, ["clustered_rows", "profile_count"])
        .select(
            "incident_id", status.alias("status"), "clustered_rows", "profile_count"
        )
    )
