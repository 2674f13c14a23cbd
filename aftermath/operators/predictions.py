"""Score features with a model and post-process its raw output into predictions."""

import math

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.functions.labels import format_duration
from aftermath.functions.numbers import round_hundredths, nan_to_null
from aftermath.functions.text import strip
from aftermath.model.forest import ResolutionModel
from aftermath.operators.features import (
    STATUS_FAILED,
    STATUS_SCORED,
    build_scorable_features,
)
from aftermath.operators.validation import error_list
from aftermath.plans.joins import cross_join_options, salt_by
from aftermath.plans.ranking import get_latest_per_key
from aftermath.plans.staging import get_partition_count
from aftermath.schemas import HOURS

PREDICTED_HOURS = "predicted_resolution_hours"
PREDICTED_DAYS = "predicted_resolution_days"
PREDICTION_COLUMNS = (PREDICTED_HOURS, PREDICTED_DAYS, "model", "unit")
LABEL_COLUMNS = ("hours_label", "days_label")

# Constant fields included in every prediction.
MODEL_NAME = "Random Forest"
UNIT = "hours"

SCORE_ORDER = ("scored_at", "score_id")


def clamp_hours(raw_hours: Column) -> Column:
    """Clamp negative or NaN predictions to 0. Return null for null or positive infinity."""
    return F.when(F.isnan(raw_hours) | (raw_hours <= 0), 0.0).when(
        raw_hours < math.inf, raw_hours
    )


def with_prediction(df: DataFrame, raw_hours_column: str = "prediction") -> DataFrame:
    """Add `PREDICTION_COLUMNS`. Days are derived from hours before rounding to two decimals."""
    hours = F.col(PREDICTED_HOURS)
    return (
        df.withColumn(PREDICTED_HOURS, clamp_hours(F.col(raw_hours_column)))
        .withColumn(PREDICTED_DAYS, hours / 24)
        .withColumns(
            {
                PREDICTED_HOURS: round_hundredths(hours),
                PREDICTED_DAYS: round_hundredths(F.col(PREDICTED_DAYS)),
                "model": F.lit(MODEL_NAME),
                "unit": F.lit(UNIT),
            }
        )
    )


def with_labels(predictions: DataFrame) -> DataFrame:
    """Add `LABEL_COLUMNS`, with display values such as '36.50 Hours' and '1.52 Days'."""
    return predictions.withColumns(
        {
            "hours_label": format_duration(F.col(PREDICTED_HOURS), "Hours"),
            "days_label": format_duration(F.col(PREDICTED_DAYS), "Days"),
        }
    )


def predict(model: Transformer, features: DataFrame) -> DataFrame:
    """Score rows of finite features with any transformer that adds a `prediction` column."""
    return with_prediction(model.transform(features))


def predict_with_status(model: Transformer, features: DataFrame) -> DataFrame:
    """Apply `predict` and add `status` and `errors`, failing rows without a valid prediction."""
    has_failed = F.isnull(PREDICTED_HOURS)
    error_type = F.when(F.isnull("prediction"), "no_prediction").when(
        has_failed, "infinite_prediction"
    )
    status = F.when(has_failed, STATUS_FAILED).otherwise(STATUS_SCORED)
    status_columns = {
        "status": status,
        "errors": error_list({"prediction": error_type}),
    }
    return predict(model, features).withColumns(status_columns)


def predict_open_incidents(model: Transformer, incidents: DataFrame) -> DataFrame:
    """Predict the resolution time of unresolved incidents."""
    open_incidents = incidents.filter(F.isnull(nan_to_null(HOURS)))
    predictions = predict(model, build_scorable_features(open_incidents, "incident_id"))
    return predictions.select("incident_id", *PREDICTION_COLUMNS)


def score_defense_scenarios(
    model: Transformer, entries: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Score each entry with every defense in `incidents`, ranked by ascending predicted hours.

    Entries and defenses are encoded before the cross join. Entries are repartitioned before the
    fan-out so that scoring uses all cores. Only the output columns are shuffled for ranking.
    """
    defense_column = "defense_mechanism"
    defenses = (
        incidents.select(strip(defense_column).alias(defense_column))
        .filter(F.col(defense_column) != "")
        .distinct()
    )
    entry_features = build_scorable_features(entries, "entry_id").withColumnRenamed(
        defense_column, "current_defense"
    )
    if isinstance(model, ResolutionModel):
        entry_features, defenses = map(
            model.encoding.with_effects, (entry_features, defenses)
        )
    entry_features = entry_features.repartition(
        get_partition_count(entries.sparkSession), "entry_id"
    )
    rank_window = Window.partitionBy("entry_id").orderBy(
        PREDICTED_HOURS, defense_column
    )
    scenarios = cross_join_options(
        entry_features, defenses, defense_column, salt_by(entry_features, "entry_id")
    )
    is_current = (F.col(defense_column) == F.col("current_defense")).alias("is_current")
    predictions = predict(model, scenarios).select(
        "entry_id", defense_column, is_current, PREDICTED_HOURS
    )
    return predictions.withColumn("position", F.row_number().over(rank_window))


def latest_predictions(scores: DataFrame) -> DataFrame:
    """Return the latest valid logged prediction for each incident, in hours and days."""
    is_valid_score = F.isnotnull("incident_id") & F.isnotnull(
        clamp_hours(F.col("raw_hours"))
    )
    latest_scores = get_latest_per_key(
        scores.filter(is_valid_score), ["incident_id"], SCORE_ORDER
    )
    return with_prediction(latest_scores, "raw_hours").select(
        "incident_id",
        "score_id",
        "release_id",
        "scored_at",
        PREDICTED_HOURS,
        PREDICTED_DAYS,
    )
