"""Apply, refine and evaluate stored risk profiles."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aftermath.functions.aggregates import stable_mean, stable_variance
from aftermath.functions.numbers import is_valid_amount
from aftermath.model.impact_space import (
    ImpactSpace,
    build_impact_points,
    squared_distance,
)
from aftermath.operators.dashboard import incident_count
from aftermath.operators.profiles import profile_aggregates
from aftermath.plans.joins import lookup_join, with_min_cost_option
from aftermath.plans.staging import cached, materialize, materialize_with_size
from aftermath.schemas import LOSS, PROFILE_ID, PROFILE_NAME, USERS

_MISASSIGNMENT_THRESHOLD = -1e-6


def assign_to_stored_profiles(incidents: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the nearest stored profile and its distance for each incident with a known impact."""
    points, space = build_impact_points(incidents.select("incident_id", LOSS, USERS))
    centres = materialize_with_size(_get_profile_centres(profiles, space))
    nearest = _with_nearest_centre(points, centres.rows)
    return lookup_join(
        nearest, centres.part(PROFILE_ID, PROFILE_NAME), [PROFILE_ID]
    ).select(
        "incident_id",
        PROFILE_ID,
        PROFILE_NAME,
        F.sqrt("cheapest_cost").alias("distance"),
    )


def refine_stored_profiles(
    incidents: DataFrame, profiles: DataFrame, passes: int = 10
) -> DataFrame:
    """Run k-means initialised from the stored profiles' centres, preserving the profile ids."""
    points, space = build_impact_points(incidents.select(LOSS, USERS))
    centres = _get_profile_centres(profiles, space).drop(PROFILE_NAME)
    with cached(points):
        for _ in range(passes - 1):
            centres = materialize(
                _update_centres(centres, _with_nearest_centre(points, centres))
            )
    # Filtering on the profile id directly would make Spark compute the nearest centre twice.
    has_centre = (F.count("cheapest_cost") > 0).alias("has_centre")
    return (
        _with_nearest_centre(points, centres)
        .groupBy(PROFILE_ID)
        .agg(
            *profile_aggregates(),
            space.loss.to_log_scale(F.avg("x")).alias("centre_loss"),
            space.users.to_log_scale(F.avg("y")).alias("centre_users"),
            (F.count("*") * _cluster_variance()).alias("squared_distance"),
            has_centre,
        )
        .filter("has_centre")
        .drop("has_centre")
    )


def profile_silhouette(clustered: DataFrame) -> DataFrame:
    """Return each profile's mean silhouette score (squared distance) and misassigned row count.

    A point's mean squared distance to a cluster equals its squared distance to the cluster mean
    plus the cluster variance, so the result is exact without any pairwise comparisons.
    """
    assigned = clustered.filter(F.isnotnull(PROFILE_ID)).select(PROFILE_ID, LOSS, USERS)
    points, _ = build_impact_points(assigned)
    clusters = materialize_with_size(
        points.groupBy(PROFILE_ID).agg(
            F.count("*").alias("members"),
            stable_mean("x").alias("mean_x"),
            stable_mean("y").alias("mean_y"),
            _cluster_variance().alias("spread"),
        )
    )

    def inter_cluster_distance(cluster: Row | Column) -> Column:
        distance = (
            squared_distance(cluster["mean_x"], cluster["mean_y"]) + cluster["spread"]
        )
        return F.when(F.col(PROFILE_ID) != cluster[PROFILE_ID], distance)

    size = F.col("members")
    intra_with_self = squared_distance(F.col("mean_x"), F.col("mean_y")) + F.col(
        "spread"
    )
    intra = F.try_divide(intra_with_self * size, size - 1)
    inter = F.col("cheapest_cost")
    with_nearest = with_min_cost_option(
        points,
        clusters.rows,
        PROFILE_ID,
        inter_cluster_distance,
        depends_on=[PROFILE_ID, "x", "y"],
    )
    return (
        lookup_join(with_nearest, clusters, [PROFILE_ID])
        .withColumn(
            "silhouette",
            F.zeroifnull(F.try_divide(inter - intra, F.greatest(intra, inter))),
        )
        .groupBy(PROFILE_ID)
        .agg(
            incident_count(),
            F.avg("silhouette").alias("mean_silhouette"),
            F.count_if(F.col("silhouette") < _MISASSIGNMENT_THRESHOLD).alias(
                "misplaced_count"
            ),
        )
    )


def _get_profile_centres(profiles: DataFrame, space: ImpactSpace) -> DataFrame:
    loss = "avg_financial_loss_million"
    users = "avg_affected_users"
    centres = space.locate(
        profiles.filter(is_valid_amount(loss) & is_valid_amount(users)), loss, users
    )
    return centres.select(PROFILE_ID, PROFILE_NAME, "x", "y")


def _with_nearest_centre(points: DataFrame, centres: DataFrame) -> DataFrame:
    def distance(centre: Row | Column) -> Column:
        return squared_distance(centre["x"], centre["y"])

    with_nearest = with_min_cost_option(
        points, centres, PROFILE_ID, distance, depends_on=["x", "y"]
    )
    return with_nearest.withColumnRenamed("cheapest_key", PROFILE_ID)


def _update_centres(centres: DataFrame, assigned: DataFrame) -> DataFrame:
    """Move each centre to the mean of its points. Centres of empty clusters are unchanged."""
    previous = centres.withColumnsRenamed({"x": "x_before", "y": "y_before"})
    return (
        assigned.select(PROFILE_ID, "x", "y")
        .unionByName(previous, allowMissingColumns=True)
        .groupBy(PROFILE_ID)
        .agg(
            *[
                F.coalesce(stable_mean(axis), F.max(f"{axis}_before")).alias(axis)
                for axis in "xy"
            ],
            F.count("x_before").alias("is_centre"),
        )
        .filter("is_centre > 0")
        .drop("is_centre")
    )


def _cluster_variance() -> Column:
    """Return the mean squared distance from a cluster's points to their mean."""
    return stable_variance("x") + stable_variance("y")
