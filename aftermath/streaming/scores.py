"""Streaming jobs for logged model scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath import schemas
from aftermath.operators.predictions import SCORE_ORDER, latest_predictions
from aftermath.operators.releases import (
    RELEASE_DAY_KEYS,
    actual_hours,
    compute_daily_error_sums,
    daily_errors,
)
from aftermath.plans.joins import get_newer_rows
from aftermath.plans.staging import cached, measure, materialize_with_size
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table
from aftermath.streaming.feed import FileStreamSource


def stream_latest_predictions(
    spark: SparkSession, feed: FileStreamSource, *, output: str
) -> OutputFolder:
    """Upsert each incident's latest prediction into the `latest_predictions` serving table."""
    table = "latest_predictions"
    out = OutputFolder(spark, output)

    def write_batch(batch_df: DataFrame) -> None:
        latest_df = latest_predictions(batch_df)
        if table in out:
            incoming = materialize_with_size(latest_df)
            existing_df = out.read(table, for_keys=incoming.ids("incident_id"))
            latest_df = get_newer_rows(
                incoming.rows, existing_df, "incident_id", F.struct(*SCORE_ORDER)
            )
        out.upsert(table, latest_df, "incident_id")

    return feed.run(feed.read(spark, schemas.RAW_SCORES), out, write_batch)


def stream_release_errors(
    spark: SparkSession, feed: FileStreamSource, *, incidents: str, output: str
) -> OutputFolder:
    """Incrementally update each release's `daily_errors` against a static incidents table.

    The first run writes the incidents' hours to `actual_hours`, sorted by id, so each micro-batch
    reads only the id range it needs. A micro-batch rewrites only the affected days.
    """
    incidents_df = read_table(spark, incidents, schemas.INCIDENT_RECORDS)
    new_scores_df = feed.read(spark, schemas.RAW_SCORES).dropDuplicates(["score_id"])
    out = OutputFolder(spark, output)
    if "actual_hours" not in out:
        out.write("actual_hours", actual_hours(incidents_df).orderBy("incident_id"))
        out.publish()
    actuals = measure(out.read("actual_hours"))

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df), cached(
            compute_daily_error_sums(batch_df, actuals)
        ) as batch_sums_df:
            sums_df, join_keys = batch_sums_df, list(RELEASE_DAY_KEYS)
            if "daily_errors" in out:
                existing_df = out.read("daily_errors").join(
                    batch_sums_df, join_keys, "left_semi"
                )
                sums_df = batch_sums_df.unionByName(
                    existing_df.select(*batch_sums_df.columns)
                )
            out.upsert("daily_errors", daily_errors(sums_df), join_keys)

    return feed.run(new_scores_df, out, write_batch)
