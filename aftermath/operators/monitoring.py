"""Monitor scoring requests. All functions expect requests that already have a `status`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.times import utc_day
from aftermath.operators.dashboard import unpivot_dimensions
from aftermath.operators.features import (
    STATUS_FAILED,
    STATUS_REJECTED,
    STATUS_SCORED,
    is_scorable,
    get_known_dimension_values,
)
from aftermath.plans.staging import measure
from aftermath.schemas import DIMENSIONS, FEATURES

# Additive smoothing for bin counts, which keeps drift finite when a bin is empty in one dataset.
_SMOOTHING = 0.5


def count_outcomes_by_caller(requests: DataFrame) -> DataFrame:
    """Count requests per caller and day, broken down by outcome."""
    outcome = F.when(F.col("is_object"), F.col("status")).otherwise("malformed")
    outcome_prefixes = {
        "malformed": "malformed",
        STATUS_REJECTED: "invalid",
        STATUS_FAILED: "failed",
        STATUS_SCORED: "scorable",
    }
    deduplicated_requests = requests.groupBy(
        "request_id",
        "caller_id",
        utc_day("sent_at").alias("request_day"),
        outcome.alias("outcome"),
    ).agg((F.count("*") - 1).alias("redeliveries"))
    return deduplicated_requests.groupBy("caller_id", "request_day").agg(
        F.count("*").alias("request_count"),
        F.sum("redeliveries").alias("redelivery_count"),
        *[
            F.count_if(F.col("outcome") == value).alias(f"{prefix}_count")
            for value, prefix in outcome_prefixes.items()
        ],
    )


def unseen_categories(requests: DataFrame, usable_incidents: DataFrame) -> DataFrame:
    """Count valid requests and callers per dimension value not seen in `usable_incidents`.

    Common known values are filtered out before any shuffle, leaving few rows to aggregate and join.
    """
    join_keys = ["dimension", "value"]
    known_values = get_known_dimension_values(usable_incidents)
    common_values = measure(known_values.filter("is_common"))
    valid_requests = requests.filter(F.col("status") != STATUS_REJECTED)
    request_values = unpivot_dimensions(
        valid_requests, "request_id", "caller_id", "sent_at"
    )
    if common_values.fits_broadcast:
        request_values = request_values.join(
            common_values.for_join(), join_keys, "left_anti"
        )
    return (
        request_values.distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("request_count"),
            F.count_distinct("caller_id").alias("caller_count"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .join(known_values, join_keys, "left_anti")
    )


def feature_drift(requests: DataFrame, usable_incidents: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between usable incidents and requests.

    With smoothed counts a (expected) and b (actual), whose totals are A and B, the PSI
    sum((b/B - a/A) * ln((b/B) / (a/A))) equals sum(b * ln(b/a)) / B - sum(a * ln(b/a)) / A.
    The second form needs one aggregation and no join with the totals.
    """
    binned_requests = (
        _bin_features(requests.filter(is_scorable()), "request_id")
        .distinct()
        .drop("request_id")
    )
    combined = binned_requests.withColumn("is_request", F.lit(True)).unionByName(
        _bin_features(usable_incidents).withColumn("is_request", F.lit(False))
    )
    bin_counts = (
        combined.unpivot("is_request", list(FEATURES), "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            (F.count_if(~F.col("is_request")) + _SMOOTHING).alias("a"),
            (F.count_if("is_request") + _SMOOTHING).alias("b"),
        )
    )
    all_features = usable_incidents.sparkSession.tvf.explode(
        F.lit(list(FEATURES))
    ).toDF("feature")
    expected, actual = F.col("a"), F.col("b")
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return (
        bin_counts.unionByName(all_features, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("bin").alias("bin_count"),
            F.greatest(psi, F.lit(0.0)).alias("drift"),
        )
    )


def _bin_features(features: DataFrame, *passthrough_columns: str) -> DataFrame:
    numeric_bins: dict[str, Column] = {
        "years_since_2015": F.col("years_since_2015"),
        "log_financial_loss": F.floor("log_financial_loss"),
        "log_affected_users": F.floor("log_affected_users"),
        "loss_per_user_usd": F.floor(F.log1p("loss_per_user_usd")),
    }
    bin_columns = [
        column.cast("string").alias(name) for name, column in numeric_bins.items()
    ]
    return features.select(*passthrough_columns, *DIMENSIONS, *bin_columns)
