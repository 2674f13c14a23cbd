"""Ingestion jobs that clean and merge incident reports and incrementally update the totals."""

from pyspark.sql import DataFrame, SparkSession

from aftermath import schemas
from aftermath.operators import merging
from aftermath.operators.cleaning import (
    validate_reports,
    cleaned_incidents,
    unacceptable_reports,
)
from aftermath.plans.staging import cached, materialize_with_size
from aftermath.sources.export_folder import ExportFolder
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table


def clean_reports(spark: SparkSession, *, reports: str, output: str) -> OutputFolder:
    """Split raw reports into `cleaned_incidents` (CSV) and `quarantined_reports`."""
    out = ExportFolder(spark, output)
    with cached(validate_reports(read_reports(spark, reports))) as validated_df:
        out.write("cleaned_incidents", cleaned_incidents(validated_df), "csv")
        out.write("quarantined_reports", unacceptable_reports(validated_df))
    return out.publish()


def merge_reports(
    spark: SparkSession, *, incidents: str, reports: str, output: str
) -> OutputFolder:
    """Upsert new and corrected incidents into a copy of the stored `incidents` table."""
    out = OutputFolder(spark, output)
    write_merged(
        out, read_stored_incidents(spark, incidents), read_reports(spark, reports)
    )
    return out.publish()


def refresh_totals(
    spark: SparkSession, *, incidents: str, reports: str, output: str
) -> OutputFolder:
    """Incrementally update `totals` by year and attack type from a batch of reports.

    The first run initializes the totals from the stored incidents. The `ledger` state table tracks
    which version of each incident is counted, so reapplying reports is idempotent.
    """
    stored_df = read_stored_incidents(spark, incidents)
    reports_df = read_reports(spark, reports)
    out = OutputFolder(spark, output)
    if "totals" not in out:
        out.write("ledger", merging.build_initial_merge_state(stored_df))
        out.write("totals", merging.compute_initial_totals(out.read("ledger")))
        out.publish()

    cleaned = materialize_with_size(cleaned_incidents(validate_reports(reports_df)))
    state_df = out.read("ledger", for_keys=cleaned.ids("incident_id"))
    changes = materialize_with_size(
        merging.get_changed_incidents(state_df, cleaned.rows).select(
            *merging.MERGE_STATE_COLUMNS
        )
    )
    out.write(
        "totals",
        merging.refreshed_totals(out.read("totals"), out.read("ledger"), changes),
    )
    out.upsert("ledger", changes.rows, "incident_id")
    return out.publish()


def write_merged(out: OutputFolder, stored_df: DataFrame, reports: DataFrame) -> None:
    with cached(validate_reports(reports)) as validated_df:
        out.write(
            "incidents",
            merging.merge_incidents(stored_df, cleaned_incidents(validated_df)),
        )
        out.write("quarantined_reports", unacceptable_reports(validated_df))


def read_stored_incidents(spark: SparkSession, location: str) -> DataFrame:
    """Read the merge target: the original incidents table or the output of an earlier merge."""
    df = read_table(
        spark, location, schemas.MERGED_INCIDENTS, optional=["report_id", "action"]
    )
    return df.fillna({"action": merging.ACTION_KEPT})


def read_reports(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, schemas.INCIDENT_REPORTS, spread=True)
