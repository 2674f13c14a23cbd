"""Exact breakdowns of the dashboard metrics."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.functions.numbers import is_valid_amount, nan_to_null
from aftermath.operators.dashboard import (
    average_resolution_time,
    unpivot_dimensions,
    incident_count,
    total_financial_loss,
)
from aftermath.plans.joins import lookup_join
from aftermath.plans.ranking import with_running_total
from aftermath.plans.staging import materialize, materialize_with_size
from aftermath.schemas import HOURS, LOSS, USERS, YEAR

CUBE_FILTERS = (YEAR, "country", "attack_type", "target_industry")
PERCENTILES = (50, 90, 99)


def dimension_breakdown(incidents: DataFrame) -> DataFrame:
    """Compute the KPIs and share of all incidents for each value of each dimension."""
    metrics = (
        unpivot_dimensions(incidents, LOSS, HOURS, USERS)
        .groupBy("dimension", "value")
        .agg(
            incident_count(),
            total_financial_loss(),
            average_resolution_time(),
            F.avg(USERS).alias("avg_affected_users"),
        )
    )
    share = F.col("incident_count") / incidents.agg(F.count("*")).scalar()
    return metrics.select(
        "dimension",
        "value",
        "incident_count",
        share.alias("share"),
        "total_financial_loss",
        "average_resolution_time",
        "avg_affected_users",
    )


def dashboard_cube(incidents: DataFrame) -> DataFrame:
    """Compute the KPIs for every combination of filters, where null means 'all'.

    Incidents are pre-aggregated at the finest grain before expanding into the 16 grouping sets.
    An incident with a null filter column is excluded from subtotals grouped by that column.
    """
    base_aggregates = incidents.groupBy(*CUBE_FILTERS).agg(
        F.count("*").alias("incidents"),
        F.sum(nan_to_null(LOSS)).alias("loss"),
        F.sum(nan_to_null(HOURS)).alias("hours"),
        F.count(nan_to_null(HOURS)).alias("resolved"),
    )
    # A zero-count row keeps the grand total in the result when the input is empty.
    placeholder_row = incidents.sparkSession.sql("SELECT 0L AS incidents")
    non_null_checks = [
        (F.grouping(name) == 1) | F.isnotnull(name) for name in CUBE_FILTERS
    ]
    return (
        base_aggregates.unionByName(placeholder_row, allowMissingColumns=True)
        .cube(*CUBE_FILTERS)
        .agg(
            F.sum("incidents").alias("incident_count"),
            F.zeroifnull(F.sum("loss")).alias("total_financial_loss"),
            F.try_divide(F.sum("hours"), F.sum("resolved")).alias(
                "average_resolution_time"
            ),
            reduce(and_, non_null_checks).alias("is_known"),
        )
        .filter("is_known")
        .drop("is_known")
    )


def attack_trends(incidents: DataFrame) -> DataFrame:
    """Compute each attack type's yearly count, share, loss and year-over-year growth."""
    attack_totals = materialize(
        incidents.dropna(subset=[YEAR, "attack_type"])
        .groupBy(YEAR, "attack_type")
        .agg(incident_count(), total_financial_loss())
    )
    yearly_counts = materialize_with_size(
        attack_totals.groupBy(YEAR).agg(F.sum("incident_count").alias("year_count"))
    )
    previous_year_window = (
        Window.partitionBy("attack_type")
        .orderBy(F.col(YEAR).cast("long"))
        .rangeBetween(-1, -1)
    )
    current_count = F.col("incident_count")
    previous_count = F.col("previous_count")
    return (
        lookup_join(attack_totals, yearly_counts, [YEAR])
        .withColumn(
            "previous_count",
            F.zeroifnull(F.sum(current_count).over(previous_year_window)),
        )
        .select(
            YEAR,
            "attack_type",
            current_count,
            (current_count / F.col("year_count")).alias("year_share"),
            "total_financial_loss",
            previous_count,
            F.try_divide(current_count - previous_count, previous_count).alias(
                "growth"
            ),
        )
    )


def costliest_incidents(incidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top incidents by loss per country and year, with their share of the group's loss.

    Spark applies the `row_number` limit in each task before the shuffle, so even a skewed group
    shuffles at most `top_n` rows per task.
    """
    group_keys = ["country", YEAR]
    incidents_with_loss = incidents.dropna(subset=group_keys).filter(
        is_valid_amount(LOSS) & (F.col(LOSS) > 0)
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc(LOSS), "incident_id")
    return (
        incidents_with_loss.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .join(
            incidents_with_loss.groupBy(*group_keys).agg(
                F.sum(LOSS).alias("group_loss")
            ),
            group_keys,
        )
        .select(
            "incident_id",
            *group_keys,
            "position",
            "attack_type",
            LOSS,
            (F.col(LOSS) / F.col("group_loss")).alias("loss_share"),
        )
    )


def resolution_percentiles(incidents: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of resolution hours per country.

    Spark's exact `percentile` buffers a group's values in one task. Using cumulative counts over
    a histogram of distinct values keeps the work distributed even within a country.
    """
    histogram = (
        incidents.filter(F.isnotnull("country") & is_valid_amount(HOURS))
        .groupBy("country", HOURS)
        .agg(F.count("*").alias("copies"))
    )
    ranked = with_running_total(
        histogram, "rank", F.col("copies"), [HOURS], within=["country"]
    )
    country_stats = ranked.groupBy("country").agg(
        F.sum("copies").alias("incident_count"),
        (F.sum(F.col(HOURS) * F.col("copies")) / F.sum("copies")).alias("mean_hours"),
    )

    def compute_percentile(p: int) -> Column:
        reaches_target_rank = F.col("rank") * 100 >= F.col("incident_count") * p
        return F.min(F.when(reaches_target_rank, F.col(HOURS))).alias(f"p{p}_hours")

    return (
        lookup_join(ranked, materialize_with_size(country_stats), ["country"])
        .groupBy("country", "incident_count", "mean_hours")
        .agg(*map(compute_percentile, PERCENTILES))
    )
