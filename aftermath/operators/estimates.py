"""Approximate aggregations with documented error, computed in one pass with bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.numbers import is_valid_amount
from aftermath.functions.text import strip
from aftermath.operators.dashboard import incident_count
from aftermath.operators.drilldowns import PERCENTILES
from aftermath.plans.ranking import with_running_total
from aftermath.plans.staging import materialize
from aftermath.schemas import DIMENSIONS, HOURS, LOSS, USERS, YEAR

PATTERN_COLUMNS = tuple(name for name in DIMENSIONS if name != "country")

# The rank error of an approximate quantile is at most n / 5000.
_QUANTILE_ACCURACY = 5000

# 2^14 registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def estimate_impact_quantiles(incidents: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of loss, users and hours per attack type."""

    def summarize_measure(measure: str) -> Column:
        valid_value = F.when(is_valid_amount(measure), F.col(measure).cast("double"))
        probabilities = [p / 100 for p in PERCENTILES]
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(valid_value).alias("value_count"),
            F.percentile_approx(valid_value, probabilities, _QUANTILE_ACCURACY).alias(
                "estimate"
            ),
        )

    return (
        incidents.filter("attack_type IS NOT NULL")
        .groupBy("attack_type")
        .agg(F.array(*map(summarize_measure, (LOSS, USERS, HOURS))).alias("measures"))
        .select(
            "attack_type",
            F.inline("measures"),
            F.lit(list(PERCENTILES)).alias("percentile"),
        )
        .filter("value_count > 0")
        .select(
            "attack_type",
            "measure",
            "value_count",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("attack_type", "measure", "percentile", "value_count", "estimate")
    )


def estimate_scenario_counts(incidents: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative counts of distinct combinations of the six dimensions.

    Builds one HyperLogLog sketch per year and merges the sketches for the cumulative count.
    """
    scenario_hash = F.xxhash64(*map(strip, DIMENSIONS))
    yearly_sketches = (
        incidents.dropna(subset=[YEAR, *DIMENSIONS])
        .select(YEAR, scenario_hash.alias("scenario"))
        .groupBy(YEAR)
        .agg(
            incident_count(), F.hll_sketch_agg("scenario", _SKETCH_BITS).alias("sketch")
        )
    )
    cumulative_sketches = with_running_total(
        yearly_sketches,
        "so_far",
        F.col("sketch"),
        [YEAR],
        aggregate=F.hll_union_agg,
        combine=F.hll_union,
    )
    return cumulative_sketches.select(
        YEAR,
        "incident_count",
        F.hll_sketch_estimate("sketch").alias("scenario_count"),
        F.hll_sketch_estimate("so_far").alias("cumulative_scenario_count"),
    )


def find_frequent_patterns(
    incidents: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Find `PATTERN_COLUMNS` combinations with support of at least 1 / `support_denominator`.

    Counts are exact: patterns repeat so often that partial aggregation before the shuffle
    costs no more than a sketch would.
    """
    pattern_counts = materialize(
        incidents.dropna(subset=list(PATTERN_COLUMNS))
        .groupBy(*[strip(name).alias(name) for name in PATTERN_COLUMNS])
        .agg(F.count("*").alias("estimated_count"))
    )
    total_count = pattern_counts.agg(F.sum("estimated_count")).scalar()
    return pattern_counts.withColumn("total_count", total_count).filter(
        F.col("estimated_count") * support_denominator >= F.col("total_count")
    )
