"""Naming, summary statistics and composition of the risk profiles of clustered incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aftermath.functions.aggregates import mean
from aftermath.functions.numbers import is_valid_amount
from aftermath.operators.dashboard import unpivot_dimensions, incident_count
from aftermath.plans.joins import lookup_join
from aftermath.plans.ranking import with_position
from aftermath.plans.staging import materialize_with_size
from aftermath.schemas import CLUSTER_PROFILES, LOSS, PROFILE_ID, PROFILE_NAME, USERS

# Relative tolerance for comparing means, since floating-point sums depend on summation order.
_SUMMATION_TOLERANCE = 1e-12


def has_impact() -> Column:
    """Check that an incident has the valid loss and user count needed to assign it a profile."""
    return is_valid_amount(LOSS) & (F.col(USERS) >= 0)


def profile_aggregates() -> list[Column]:
    """Return aggregates for a profile's incident count, mean loss and mean affected users."""
    return [
        incident_count(),
        mean(LOSS).alias("avg_financial_loss_million"),
        F.avg(USERS).alias("avg_affected_users"),
    ]


def name_profiles(clustered: DataFrame) -> DataFrame:
    """Name each row's profile by comparing its mean loss and user count with the overall means."""
    profile_totals = materialize_with_size(
        _filter_assigned(clustered)
        .filter(has_impact())
        .groupBy(PROFILE_ID)
        .agg(
            incident_count(),
            F.sum(LOSS).alias("loss"),
            F.sum(F.col(USERS).cast("double")).alias("users"),
        )
    )

    def is_high(metric: str) -> Column:
        overall_mean = profile_totals.rows.agg(
            F.sum(metric) / F.sum("incident_count")
        ).scalar()
        return F.col(metric) / F.col("incident_count") >= overall_mean * (
            1 - _SUMMATION_TOLERANCE
        )

    names = profile_totals.part(
        PROFILE_ID, _profile_name(is_high("loss"), is_high("users"))
    )
    unnamed = clustered.drop(PROFILE_NAME)
    return lookup_join(unnamed, names, [PROFILE_ID]).select(
        *unnamed.columns, PROFILE_NAME
    )


def describe_fitted_profiles(
    assigned: DataFrame, clusters: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    """Return the `name_profiles` and `summarize_profiles` results for newly fitted profiles.

    Reuses the counts and means from the fit's last iteration, so only attack types are aggregated.
    """
    total_count = sum(cluster.incident_count for cluster in clusters)

    def get_profile_metric(metric: str, data_type: str = "double") -> Column:
        values = F.lit([cluster[metric] for cluster in clusters]).cast(
            f"array<{data_type}>"
        )
        return F.get(values, F.col(PROFILE_ID).cast("int"))

    def is_high(metric: str) -> Column:
        overall_mean = sum(
            cluster[metric] * (cluster.incident_count / total_count)
            for cluster in clusters
        )
        return get_profile_metric(metric) >= overall_mean * (1 - _SUMMATION_TOLERANCE)

    profile_name = _profile_name(is_high("mean_loss"), is_high("mean_users"))
    summary = _compute_label_modes(assigned, ["attack_type"]).select(
        PROFILE_ID,
        profile_name,
        get_profile_metric("incident_count", "long"),
        get_profile_metric("mean_loss"),
        get_profile_metric("mean_users"),
        "attack_type",
    )
    return assigned.select("*", profile_name), summary.toDF(*CLUSTER_PROFILES.names)


def summarize_profiles(clustered: DataFrame) -> DataFrame:
    """Return each profile's size, mean loss and user count, and most common name and attack type."""
    assigned = _filter_assigned(clustered).withColumnRenamed(
        "attack_type", "common_attack_type"
    )
    modes = _compute_label_modes(assigned, [PROFILE_NAME, "common_attack_type"])
    metrics = assigned.groupBy(PROFILE_ID).agg(*profile_aggregates())
    return metrics.join(modes, PROFILE_ID).select(*CLUSTER_PROFILES.names)


def compute_profile_composition(clustered: DataFrame) -> DataFrame:
    """Compute each dimension value's share of a profile and its lift over its overall share."""
    counts = materialize_with_size(
        unpivot_dimensions(_filter_assigned(clustered), PROFILE_ID)
        .groupBy(PROFILE_ID, "dimension", "value")
        .agg(incident_count())
    )
    ranked = with_position(
        counts.rows,
        [F.desc("incident_count"), "value"],
        within=[PROFILE_ID, "dimension"],
    )
    subtotal_keys = {
        "in_profile": [PROFILE_ID, "dimension"],
        "with_value": ["dimension", "value"],
        "in_dimension": ["dimension"],
    }
    for name, keys in subtotal_keys.items():
        ranked = lookup_join(ranked, counts.summed(keys, "incident_count", name), keys)
    share = F.col("incident_count") / F.col("in_profile")
    return ranked.select(
        *counts.rows.columns,
        share.alias("share"),
        (share / (F.col("with_value") / F.col("in_dimension"))).alias("lift"),
        "position",
    )


def _profile_name(has_high_loss: Column, has_high_reach: Column) -> Column:
    return F.concat(
        F.when(has_high_loss, "High loss").otherwise("Low loss"),
        F.when(has_high_reach, ", high reach").otherwise(", low reach"),
    ).alias(PROFILE_NAME)


def _compute_label_modes(assigned: DataFrame, label_cols: list[str]) -> DataFrame:
    """Compute the non-null mode of each label column per profile. Ties go to the lowest value.

    Spark's `mode` keeps every distinct value of a group in one aggregation buffer. Counting the
    values first and then taking the highest count avoids that buffer.
    """

    def label_mode(label: str) -> Column:
        is_candidate = (F.col("label") == label) & F.isnotnull("value")
        return F.min(F.when(is_candidate, F.struct(-F.col("count"), "value")))[
            "value"
        ].alias(label)

    return (
        assigned.unpivot(PROFILE_ID, label_cols, "label", "value")
        .groupBy(PROFILE_ID, "label", "value")
        .count()
        .groupBy(PROFILE_ID)
        .agg(*map(label_mode, label_cols))
    )


def _filter_assigned(clustered: DataFrame) -> DataFrame:
    return clustered.filter(F.isnotnull(PROFILE_ID))
