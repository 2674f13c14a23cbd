"""Streaming jobs for prediction requests.

Redelivered requests are deduplicated no matter how late they arrive, so the state store retains
every id indefinitely, but no payloads.
"""

from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath import schemas
from aftermath.functions.times import utc_hour
from aftermath.jobs.scoring import (
    ENVELOPE_COLUMNS,
    resolve_model,
    scored_requests,
    validate_request_bodies,
    get_unscored_rows,
)
from aftermath.operators.features import is_scorable
from aftermath.operators.requests import decode_requests
from aftermath.operators.validation import has_errors
from aftermath.plans.staging import cached
from aftermath.sources.outputs import OutputFolder
from aftermath.streaming.feed import FileStreamSource


def stream_scores(
    spark: SparkSession,
    feed: FileStreamSource,
    *,
    model: str | Transformer,
    output: str
) -> OutputFolder:
    """Score incoming requests, appending to `predictions` and `unscored_requests`."""
    transformer = resolve_model(spark, model)
    out = OutputFolder(spark, output)

    def write_batch(batch_df: DataFrame) -> None:
        with scored_requests(transformer, batch_df, bodies=batch_df) as (
            scored_df,
            unscored_df,
        ):
            out.append("predictions", scored_df)
            out.append("unscored_requests", unscored_df)

    return feed.run(_read_deduplicated_requests(spark, feed), out, write_batch)


def stream_features(
    spark: SparkSession, feed: FileStreamSource, *, output: str
) -> OutputFolder:
    """Append scorable requests to `features` and the rest to `quarantined_requests`."""
    out = OutputFolder(spark, output)

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            scorable_df = batch_df.filter(is_scorable())
            out.append(
                "features",
                scorable_df.select("request_id", "sent_at", *schemas.FEATURES),
            )
            out.append(
                "quarantined_requests",
                get_unscored_rows(batch_df, *ENVELOPE_COLUMNS, "body"),
            )

    return feed.run(_read_deduplicated_requests(spark, feed), out, write_batch)


def stream_volume(
    spark: SparkSession, feed: FileStreamSource, *, output: str
) -> OutputFolder:
    """Upsert request, rejection and distinct caller counts per UTC hour into `hourly_volume`.

    Structured Streaming does not support distinct aggregations. Instead, each request emits a
    request event and a caller event, which are deduplicated within the hour and then counted.
    """
    events_df = (
        decode_requests(feed.read(spark, schemas.REQUEST_BODIES))
        .withColumns({"window_start": utc_hour("sent_at"), "is_rejected": has_errors()})
        .selectExpr(
            "window_start",
            "is_rejected",
            "stack(2, true, request_id, false, caller_id) AS (is_request, id)",
        )
        .filter("id IS NOT NULL")
    )
    is_request = F.col("is_request")
    hourly_df = (
        events_df.dropDuplicates(["window_start", "is_request", "id"])
        .groupBy("window_start")
        .agg(
            F.count_if(is_request).alias("request_count"),
            F.count_if(is_request & F.col("is_rejected")).alias("rejected_count"),
            F.count_if(~is_request).alias("caller_count"),
        )
    )
    out = OutputFolder(spark, output)
    return feed.run(
        hourly_df,
        out,
        partial(out.upsert, "hourly_volume", key="window_start"),
        "update",
    )


def _read_deduplicated_requests(
    spark: SparkSession, feed: FileStreamSource
) -> DataFrame:
    return validate_request_bodies(
        feed.read(spark, schemas.REQUEST_BODIES).dropDuplicates(["request_id"])
    )
