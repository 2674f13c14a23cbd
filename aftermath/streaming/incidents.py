"""Streaming jobs for incidents and incident reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aftermath import schemas
from aftermath.jobs.intake import read_stored_incidents
from aftermath.operators.cleaning import (
    validate_reports,
    cleaned_incidents,
    unacceptable_reports,
)
from aftermath.operators.dashboard import compute_panel_totals
from aftermath.operators.merging import get_changed_incidents
from aftermath.plans.staging import cached, materialize_with_size
from aftermath.sources.outputs import OutputFolder
from aftermath.streaming.feed import FileStreamSource


def stream_reports(
    spark: SparkSession, feed: FileStreamSource, *, incidents: str, output: str
) -> OutputFolder:
    """Upsert incoming reports into `incidents`, which is initialized from the stored table.

    The stream is stateless: a report is only applied if it is newer than the existing row, so
    late, duplicate and replayed reports have no effect.
    """
    reports_df = feed.read(spark, schemas.INCIDENT_REPORTS)
    out = OutputFolder(spark, output)
    if "incidents" not in out:
        out.write("incidents", read_stored_incidents(spark, incidents))
        out.publish()

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as validated_df:
            cleaned = materialize_with_size(cleaned_incidents(validated_df))
            existing_df = out.read("incidents", for_keys=cleaned.ids("incident_id"))
            out.upsert(
                "incidents",
                get_changed_incidents(existing_df, cleaned.rows),
                "incident_id",
            )
            out.upsert(
                "quarantined_reports", unacceptable_reports(validated_df), "report_id"
            )

    return feed.run(validate_reports(reports_df), out, write_batch)


def stream_totals(
    spark: SparkSession, feed: FileStreamSource, *, output: str
) -> OutputFolder:
    """Update the dashboard's `totals` as incidents arrive, upserting only the changed rows."""
    totals_df = compute_panel_totals(feed.read(spark, schemas.INCIDENT_RECORDS))
    out = OutputFolder(spark, output)
    return feed.run(
        totals_df, out, partial(out.upsert, "totals", key=["panel", "label"]), "update"
    )
