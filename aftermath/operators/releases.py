"""Start-up checks for model releases and evaluation of their logged predictions."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from aftermath.functions import json_text
from aftermath.functions.aggregates import mae, r2, rmse, stable_variance
from aftermath.functions.numbers import is_valid_amount, is_finite, parse_number
from aftermath.functions.text import strip
from aftermath.functions.times import utc_day
from aftermath.operators.dashboard import unpivot_dimensions
from aftermath.operators.predictions import SCORE_ORDER
from aftermath.plans.joins import lookup_join, prefilter_by_keys, salt_by
from aftermath.plans.ranking import get_latest_per_key
from aftermath.plans.staging import Sized, measure
from aftermath.schemas import DIMENSIONS, HOURS, MODEL_METADATA

BIN_WIDTH_HOURS = 12
LAST_BIN_START = 168
RELEASE_DAY_KEYS = ("release_id", "score_day")


def check_releases(releases: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each release's start-up status and the metadata record it would report.

    The metadata file takes precedence. The artifact's metrics are a fallback only for a missing or
    empty file, never for a corrupt one, and the two sources are never merged.
    """
    manifest = F.col("manifest")
    file_value = F.col("file_value")
    model, metrics = (
        json_text.get_nested_field(manifest, key) for key in ("model", "metrics")
    )
    status = (
        F.when(F.isnull("artifact_text"), "not_found")
        .when(manifest.isNull() | ~json_text.is_object(manifest), "invalid_format")
        .when(model.isNull() | (json_text.bare_token(model) == "null"), "no_model")
        .otherwise("ready")
    )
    has_metrics = json_text.is_object(metrics) & ~json_text.is_empty(metrics)
    source = (
        F.when(F.isnotnull("metadata_text") & file_value.isNull(), "error")
        .when(~json_text.is_empty(file_value), "file")
        .when((F.col("status") == "ready") & has_metrics, "artifact")
        .otherwise("none")
    )
    source_col = F.col("metadata_source")
    record = F.when(source_col == "file", file_value).when(
        source_col == "artifact", metrics
    )
    return (
        releases.withColumn(
            "manifest", json_text.parse_tagged_value(F.col("artifact_text"))
        )
        .withColumn("file_value", json_text.parse_tagged_value(F.col("metadata_text")))
        .withColumn("status", status)
        .withColumn("metadata_source", source)
        .withColumn("record", record)
        .withColumns(
            {
                key: json_text.get_nested_field(F.col("record"), key)
                for key in MODEL_METADATA.names
            }
        )
        .select(
            "release_id",
            "status",
            "metadata_source",
            *map(_metadata_value, MODEL_METADATA),
            F.when(source_col == "error", _fault(F.col("metadata_text"))).alias(
                "metadata_error"
            ),
            *passthrough_cols,
        )
    )


def join_latest_scores(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Join resolved incidents to their latest score per release, adding `predicted` and `error`.

    A non-finite latest score is dropped, with no fallback to an earlier one. Deduplicating before
    the join leaves one row per incident and release, however often the incident was rescored.
    """
    with_id = scores.filter("incident_id IS NOT NULL")
    latest = get_latest_per_key(with_id, ["incident_id", "release_id"], SCORE_ORDER)
    resolved = incidents.filter(is_valid_amount(HOURS))
    return _with_error(
        latest.filter(is_finite("raw_hours")).join(resolved, "incident_id")
    )


def evaluate_releases(pairs: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and R-squared per release, plus the RMSE of a predict-the-mean baseline."""
    error = F.col("error")
    return pairs.groupBy("release_id").agg(
        _pair_count(),
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2(error, HOURS).alias("r2"),
        F.sqrt(stable_variance(HOURS)).alias("baseline_rmse"),
    )


def error_by_segment(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per release, dimension and whitespace-stripped dimension value."""
    error = F.col("error")
    stripped = pairs.withColumns({name: strip(name) for name in DIMENSIONS})
    return (
        unpivot_dimensions(stripped, "release_id", "predicted", HOURS, "error")
        .groupBy("release_id", "dimension", "value")
        .agg(
            _pair_count(),
            *_mean_hours(),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )
    )


def compute_calibration(pairs: DataFrame) -> DataFrame:
    """Compare predicted and actual hours per release and 12-hour prediction bin."""
    whole_hours = F.floor(F.least("predicted", F.lit(LAST_BIN_START))).cast("int")
    bin_start = whole_hours - whole_hours % BIN_WIDTH_HOURS
    return pairs.groupBy("release_id", bin_start.alias("band_start_hours")).agg(
        _pair_count(),
        *_mean_hours(),
        F.count_if(F.col(HOURS) > F.col("predicted")).alias("overrun_count"),
    )


def compare_releases(pairs: DataFrame) -> DataFrame:
    """Compare the absolute errors of each pair of releases on the incidents both have scored.

    Each incident has at most one error per release, which bounds the size of its collected array.
    Release pairs are generated and partially aggregated in one task, so only aggregates shuffle.
    """
    release_error = F.struct("release_id", F.abs("error").alias("miss"))
    errors = pairs.groupBy("incident_id").agg(
        F.sort_array(F.collect_list(release_error)).alias("misses")
    )
    release_pairs = errors.select(
        "misses", F.posexplode("misses").alias("place", "a")
    ).select(
        "a",
        F.explode(F.slice("misses", F.col("place") + 2, F.size("misses"))).alias("b"),
    )
    error_a = F.col("a.miss")
    error_b = F.col("b.miss")
    return release_pairs.groupBy(
        F.col("a.release_id").alias("release_a"),
        F.col("b.release_id").alias("release_b"),
    ).agg(
        F.count("*").alias("shared_count"),
        F.avg(error_a).alias("mae_a"),
        F.avg(error_b).alias("mae_b"),
        F.count_if(error_a < error_b).alias("a_wins"),
        F.count_if(error_b < error_a).alias("b_wins"),
    )


def actual_hours(incidents: DataFrame) -> DataFrame:
    """Select the id and hours of resolved incidents, the ground truth for evaluating scores."""
    return incidents.filter(is_valid_amount(HOURS)).select("incident_id", HOURS)


def compute_daily_error_sums(scores: DataFrame, actuals: Sized) -> DataFrame:
    """Aggregate distinct scores per release and day into sums that are additive across batches.

    If the `actual_hours` table is too large to broadcast, it is first filtered to the scored
    incidents to avoid shuffling the whole table in each batch.
    """
    if not actuals.fits_broadcast:
        in_range = F.col("incident_id").between(
            *scores.agg(F.min("incident_id"), F.max("incident_id")).first()
        )
        scored_ids = measure(scores.select("incident_id").distinct())
        actuals = replace(
            actuals, rows=prefilter_by_keys(actuals.rows.filter(in_range), scored_ids)
        )
    error = F.when(is_finite("raw_hours"), F.col("error"))
    return (
        _with_error(
            lookup_join(scores, actuals, ["incident_id"], salt_by(scores, "score_id"))
        )
        .groupBy("release_id", utc_day("scored_at").alias("score_day"))
        .agg(
            F.count("*").alias("score_count"),
            F.count(error).alias("matched_count"),
            F.sum(error * error).alias("squared_error"),
            F.sum(F.abs(error)).alias("absolute_error"),
        )
    )


def daily_errors(partial_sums: DataFrame) -> DataFrame:
    """Merge partial sums from `compute_daily_error_sums` and derive daily RMSE and MAE."""
    sum_cols = ("score_count", "matched_count", "squared_error", "absolute_error")
    totals = partial_sums.groupBy(*RELEASE_DAY_KEYS).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    return totals.withColumns(
        {
            "rmse": F.sqrt(F.try_divide("squared_error", "matched_count")),
            "mae": F.try_divide("absolute_error", "matched_count"),
        }
    )


def _fault(text: Column) -> Column:
    """Return an error message explaining why the metadata text is not valid JSON."""
    return (
        F.when(~text.rlike(r"\S"), "The metadata file is empty.")
        .when(
            json_text.is_truncated(text),
            "The metadata file ends in the middle of a value.",
        )
        .otherwise(
            "The metadata file does not hold exactly one well-formed JSON value."
        )
    )


def _metadata_value(field: StructField) -> Column:
    tagged = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        return parse_number(json_text.bare_token(tagged), field.dataType).alias(
            field.name
        )
    return json_text.string_value(tagged).alias(field.name)


def _with_error(scored: DataFrame) -> DataFrame:
    predicted = F.greatest("raw_hours", F.lit(0.0))
    return scored.withColumns(
        {"predicted": predicted, "error": predicted - F.col(HOURS)}
    )


def _pair_count() -> Column:
    return F.count("*").alias("pair_count")


def _mean_hours() -> list[Column]:
    return [
        F.avg("predicted").alias("mean_predicted_hours"),
        F.avg(HOURS).alias("mean_actual_hours"),
    ]
