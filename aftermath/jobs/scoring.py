"""Batch scoring jobs. `model` is an artifact path or any fitted transformer."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath import schemas
from aftermath.errors import JobError
from aftermath.model.artifact import load_model
from aftermath.operators import predictions
from aftermath.operators.features import (
    STATUS_FAILED,
    is_scorable,
    with_features_and_status,
)
from aftermath.operators.predictions import (
    PREDICTION_COLUMNS,
    LABEL_COLUMNS,
    predict_with_status,
    with_prediction,
    with_labels,
)
from aftermath.operators.requests import decode_requests, fill_defaults
from aftermath.operators.validation import with_errors
from aftermath.plans.staging import cached, materialize
from aftermath.schemas import FEATURES, REQUEST_FIELDS
from aftermath.sources.export_folder import ExportFolder
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table

ENVELOPE_COLUMNS = ("request_id", "caller_id", "sent_at")


def score_requests(
    spark: SparkSession, *, model: str | Transformer, requests: str, output: str
) -> OutputFolder:
    """Score JSON requests, writing `predictions` (JSON) and `unscored_requests` with reasons."""
    requests_df = read_table(spark, requests, schemas.REQUEST_BODIES, spread=True)
    out = ExportFolder(spark, output)
    write_scores(out, resolve_model(spark, model), requests_df)
    return out.publish()


def score_form_entries(
    spark: SparkSession,
    *,
    model: str | Transformer,
    entries: str,
    incidents: str,
    output: str,
) -> OutputFolder:
    """Fill defaults and score form entries into labelled `answers` (JSON) or `unscored_entries`."""
    transformer = resolve_model(spark, model)
    filled_df = fill_defaults(
        read_table(spark, entries, schemas.FORM_ENTRIES, spread=True),
        read_table(spark, incidents, schemas.INCIDENT_RECORDS),
    )
    validated_df = with_features_and_status(
        with_errors(filled_df.withColumn("request", F.struct(*REQUEST_FIELDS)))
    )
    out = OutputFolder(spark, output)
    entry_cols = ("entry_id", "request")
    with cached(
        validated_df.select(*entry_cols, "status", "errors", *FEATURES)
    ) as features_df:
        scored_df = _try_score(transformer, features_df, *entry_cols)
        predictions_df = with_labels(scored_df.filter(is_scorable()))
        out.write(
            "answers",
            predictions_df.select(
                "entry_id", *PREDICTION_COLUMNS, *LABEL_COLUMNS, "request"
            ),
            "json",
        )
        out.write(
            "unscored_entries",
            get_unscored_rows(features_df, *entry_cols).union(
                get_unscored_rows(scored_df, *entry_cols)
            ),
        )
    return out.publish()


def predict_open_incidents(
    spark: SparkSession, *, model: str | Transformer, incidents: str, output: str
) -> OutputFolder:
    """Write predicted hours for unresolved incidents to `estimates`, separate from the actuals."""
    transformer = resolve_model(spark, model)
    incidents_df = read_table(spark, incidents, schemas.INCIDENT_RECORDS)
    out = OutputFolder(spark, output)
    out.write(
        "estimates", predictions.predict_open_incidents(transformer, incidents_df)
    )
    return out.publish()


def format_scores(
    spark: SparkSession, *, scores: str, output: str, file_format: str = "json"
) -> OutputFolder:
    """Convert logged raw model outputs to labelled `predictions`, as JSON or Parquet."""
    if file_format not in ("json", "parquet"):
        raise JobError(f"The format must be json or parquet, not {file_format}.")
    raw_df = (
        read_table(spark, scores, schemas.RAW_SCORES)
        .select("score_id", "raw_hours")
        .distinct()
    )
    predictions_df = with_labels(with_prediction(raw_df, "raw_hours")).select(
        "score_id", *PREDICTION_COLUMNS, *LABEL_COLUMNS
    )
    out = OutputFolder(spark, output)
    out.write("predictions", predictions_df, file_format)
    return out.publish()


def resolve_model(spark: SparkSession, model: str | Transformer) -> Transformer:
    return load_model(spark, model) if isinstance(model, str) else model


def get_unscored_rows(triaged: DataFrame, *keep_cols: str) -> DataFrame:
    """Return rows that could not be scored, with `keep_cols`, `status`, `reason` and `errors`."""
    rule = F.get("errors", 0)["rule"]
    reason = (
        F.when(rule == "not_finite", "non_finite_feature")
        .when((rule == "malformed") | (F.col("status") == STATUS_FAILED), rule)
        .otherwise("invalid")
    )
    return triaged.filter(~is_scorable()).select(
        *keep_cols, "status", reason.alias("reason"), "errors"
    )


@contextmanager
def scored_requests(
    model: Transformer, triaged: DataFrame, bodies: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the predictions, and the unscored requests with their body and reason.

    Request bodies are not passed to the model. If scoring fails for some requests, their bodies are
    joined back from `bodies`.
    """
    with cached(triaged):
        scored_df = _try_score(model, triaged, *ENVELOPE_COLUMNS)
        quarantine_df, failed_df = get_unscored_rows(
            triaged, *ENVELOPE_COLUMNS, "body"
        ), get_unscored_rows(scored_df, *ENVELOPE_COLUMNS)
        if failed_df.count():
            body_lookup_df = bodies.select("request_id", "body")
            quarantine_df = quarantine_df.unionByName(
                body_lookup_df.join(failed_df.distinct(), "request_id")
            )
        yield scored_df.filter(is_scorable()).select(
            *ENVELOPE_COLUMNS, *PREDICTION_COLUMNS
        ), quarantine_df


def write_scores(out: OutputFolder, model: Transformer, bodies: DataFrame) -> None:
    """Score requests and write `predictions` and `unscored_requests`.

    Redeliveries are deduplicated last, so that predictions are shuffled rather than bodies.
    """
    unscorable_body = F.when(~is_scorable(), F.col("body"))
    validated_df = validate_request_bodies(bodies).withColumn("body", unscorable_body)
    with scored_requests(model, validated_df, bodies) as (
        predictions_df,
        quarantine_df,
    ):
        out.write("predictions", predictions_df.distinct(), "json")
        out.write("unscored_requests", quarantine_df.distinct())


def validate_request_bodies(bodies: DataFrame) -> DataFrame:
    """Parse and validate each request, adding its status, errors and features."""
    return with_features_and_status(decode_requests(bodies)).select(
        *ENVELOPE_COLUMNS, "body", "status", "errors", *FEATURES
    )


def _try_score(model: Transformer, triaged: DataFrame, *keep_cols: str) -> DataFrame:
    """Score once and materialize the result, so each row is consistently scored or failed."""
    scorable_df = triaged.filter(is_scorable()).select(*keep_cols, *FEATURES)
    return materialize(
        predict_with_status(model, scorable_df).select(
            *keep_cols, "status", "errors", *PREDICTION_COLUMNS
        )
    )
