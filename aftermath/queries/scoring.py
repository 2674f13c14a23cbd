"""Queries that predict resolution times and persist the predictions."""

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.jobs import scoring
from aftermath.model.artifact import load_model
from aftermath.operators import predictions
from aftermath.operators.features import STATUS_REJECTED, STATUS_SCORED
from aftermath.operators.predictions import (
    PREDICTION_COLUMNS,
    LABEL_COLUMNS,
    PREDICTED_DAYS,
    PREDICTED_HOURS,
)
from aftermath.plans.staging import get_scratch_dir
from aftermath.queries.folder import DataFolder
from aftermath.streaming.requests import stream_scores
from aftermath.streaming.scores import stream_latest_predictions

# A heuristic estimate in hours, used to show that scoring is model-agnostic.
RULE_OF_THUMB = """
    20 - 2.5D * years_since_2015 + 6 * log_financial_loss + log_affected_users
    + loss_per_user_usd / 1000000 + IF(attack_type = 'Ransomware', 12, 0)
"""

# The same heuristic with simulated failures: four attack sources yield null, NaN or +/-Infinity.
UNRELIABLE_RULE = f"""
    CASE attack_source
        WHEN 'Contractor' THEN NULL
        WHEN 'Lone Actor' THEN double('Infinity')
        WHEN 'Activist' THEN double('NaN')
        WHEN 'Employee' THEN double('-Infinity')
        ELSE {RULE_OF_THUMB}
    END
"""


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct JSON request's status and, if scored, its random forest prediction."""
    folder = DataFolder(spark, data_dir)
    output = scoring.score_requests(
        spark,
        model=folder.model_path(),
        requests=folder.path("request_bodies"),
        output=get_scratch_dir(spark),
    )
    outcomes_df = _union_outcomes(
        output.read("predictions"), output.read("unscored_requests")
    )
    return outcomes_df.select("request_id", "status", *PREDICTION_COLUMNS)


def score_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests as in `score_requests`, using a heuristic instead of the random forest."""
    output = scoring.score_requests(
        spark,
        model=SQLTransformer(
            statement=f"SELECT *, {RULE_OF_THUMB} AS prediction FROM __THIS__"
        ),
        requests=DataFolder(spark, data_dir).path("request_bodies"),
        output=get_scratch_dir(spark),
    )
    outcomes_df = _union_outcomes(
        output.read("predictions"), output.read("unscored_requests")
    )
    return outcomes_df.select("request_id", "status", PREDICTED_HOURS, PREDICTED_DAYS)


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a model with simulated failures and return each unscored request with the reason."""
    output = scoring.score_requests(
        spark,
        model=SQLTransformer(
            statement=f"SELECT *, {UNRELIABLE_RULE} AS prediction FROM __THIS__"
        ),
        requests=DataFolder(spark, data_dir).path("request_bodies"),
        output=get_scratch_dir(spark),
    )
    return output.read("unscored_requests").drop("errors")


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the requests as a stream and return the outcome of each."""
    folder = DataFolder(spark, data_dir)
    output = stream_scores(
        spark,
        folder.feed("request_bodies"),
        model=folder.model_path(),
        output=get_scratch_dir(spark),
    )
    error_count = F.when(
        F.col("status") == STATUS_REJECTED, F.size("errors")
    ).otherwise(0)
    return _union_outcomes(
        output.read("predictions"), output.read("unscored_requests")
    ).select(
        "request_id",
        "sent_at",
        "status",
        error_count.alias("error_count"),
        *PREDICTION_COLUMNS,
    )


def score_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in defaults and return each form entry's status, prediction and display labels."""
    folder = DataFolder(spark, data_dir)
    output = scoring.score_form_entries(
        spark,
        model=folder.model_path(),
        entries=folder.path("form_entries"),
        incidents=folder.path("incidents"),
        output=get_scratch_dir(spark),
    )
    outcomes_df = _union_outcomes(
        output.read("answers"), output.read("unscored_entries")
    )
    return outcomes_df.select(
        "entry_id", "status", PREDICTED_HOURS, PREDICTED_DAYS, *LABEL_COLUMNS
    )


def predict_open_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time of every stored incident that does not have one yet."""
    folder = DataFolder(spark, data_dir)
    return scoring.predict_open_incidents(
        spark,
        model=folder.model_path(),
        incidents=folder.path("incidents"),
        output=get_scratch_dir(spark),
    ).read("estimates")


def defense_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each form entry under every known defense mechanism."""
    folder = DataFolder(spark, data_dir)
    model = load_model(spark, folder.model_path())
    return predictions.score_defense_scenarios(
        model, folder.read("form_entries"), folder.read("incidents")
    )


def format_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the logged raw model outputs as prediction records with display labels."""
    scores_path = DataFolder(spark, data_dir).path("raw_scores")
    output = scoring.format_scores(
        spark, scores=scores_path, output=get_scratch_dir(spark)
    )
    return output.read("predictions")


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed scores into the serving table and return each incident's latest prediction."""
    source = DataFolder(spark, data_dir).feed("raw_scores")
    output = stream_latest_predictions(spark, source, output=get_scratch_dir(spark))
    return output.read("latest_predictions")


def _union_outcomes(predictions_df: DataFrame, unscored_df: DataFrame) -> DataFrame:
    scored_df = predictions_df.withColumn("status", F.lit(STATUS_SCORED))
    return scored_df.unionByName(unscored_df, allowMissingColumns=True)
