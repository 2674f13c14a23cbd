"""Feature selection: rank one-hot encoded features by their correlation with resolution hours."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.aggregates import stable_mean, stable_variance
from aftermath.operators.dashboard import unpivot_dimensions
from aftermath.plans.ranking import with_position
from aftermath.schemas import HOURS, NUMERIC_FEATURES


@dataclass(frozen=True)
class HoursSummary:
    """Resolution-hour statistics for usable incidents, and each numeric feature's score.

    Hours are divided by `unit` before they are summed or squared, to avoid overflow.
    """

    rows: int
    lowest: float
    highest: float
    unit: float
    mean_in_units: float
    variance_in_units: float
    numeric_scores: dict[str, float]

    @property
    def mean(self) -> float:
        return self.mean_in_units * self.unit

    def excess(self) -> Column:
        """Return each row's deviation from the mean hours, in multiples of `unit`."""
        return F.col(HOURS) / self.unit - F.lit(self.mean_in_units)


def summarize_hours(incidents: DataFrame) -> HoursSummary:
    """Summarise hours and score numeric features in two passes.

    The first pass finds each column's scale factor, a power of two near its maximum.
    """
    names = (HOURS, *NUMERIC_FEATURES)
    rows, minimum, *maxima = incidents.agg(
        F.count("*"), F.min(HOURS), *map(F.max, names)
    ).first()
    scales = [math.ldexp(0.5, math.frexp(value or 1.0)[1]) for value in maxima]
    hours, *features = (F.col(name) / scale for name, scale in zip(names, scales))

    def score(feature: Column) -> Column:
        std_product = F.sqrt(stable_variance(feature)) * F.sqrt(stable_variance(hours))
        return F.zeroifnull(
            F.pow(F.try_divide(F.covar_pop(feature, hours), std_product), 2)
        )

    moments = incidents.agg(
        stable_mean(hours), stable_variance(hours), *map(score, features)
    )
    mean, variance, *scores = moments.first()
    scores_by_feature = dict(zip(NUMERIC_FEATURES, scores))
    return HoursSummary(
        rows, minimum, maxima[0], scales[0], mean, variance, scores_by_feature
    )


def aggregate_dimension_values(
    incidents: DataFrame, summary: HoursSummary, *group_cols: str
) -> DataFrame:
    """Count `rows` and sum `excess`, grouped by `dimension`, `value` and `group_cols`."""
    return (
        unpivot_dimensions(
            incidents.withColumn("excess", summary.excess()), "excess", *group_cols
        )
        .groupBy("dimension", "value", *group_cols)
        .agg(F.count("*").alias("rows"), F.sum("excess").alias("excess"))
    )


def rank_features(
    incidents: DataFrame, summary: HoursSummary, value_stats: DataFrame | None = None
) -> DataFrame:
    """Rank the encoded features by squared correlation with hours, highest first.

    An indicator's correlation is derived from its row count and summed hours, so the one-hot
    matrix is never built. `source` is the feature name before encoding; indicators have a `value`.
    Pass precomputed `value_stats` from `aggregate_dimension_values` to avoid an extra scan.
    """
    rows, excess = F.col("rows"), F.col("excess")
    denominator = (
        rows * (summary.rows - rows).cast("double") * F.lit(summary.variance_in_units)
    )
    indicators = (
        (value_stats or aggregate_dimension_values(incidents, summary))
        .groupBy(F.col("dimension").alias("source"), "value")
        .agg(F.sum(rows).alias("rows"), F.sum(excess).alias("excess"))
        .withColumn("feature", F.concat_ws("=", "source", "value"))
        .withColumn("score", F.zeroifnull(F.try_divide(excess * excess, denominator)))
        .drop("rows", "excess")
    )
    scores = F.map_from_arrays(
        F.lit(list(summary.numeric_scores)),
        F.lit(list(summary.numeric_scores.values())),
    )
    numeric = (
        incidents.sparkSession.tvf.explode(scores)
        .filter(F.lit(summary.rows > 0))
        .selectExpr("key AS feature", "key AS source", "value AS score")
    )
    return with_position(
        indicators.unionByName(numeric, allowMissingColumns=True),
        [F.round("score", 12).desc(), "feature"],
    )


def select_top_features(ranked: DataFrame, percentile: int) -> DataFrame:
    """Add `selected`, which is true for the top `percentile` percent of the ranked features."""
    feature_count = ranked.agg(F.count("*")).scalar()
    is_selected = F.col("position").cast("long") * 100 <= feature_count * percentile
    return ranked.withColumn("selected", is_selected)
