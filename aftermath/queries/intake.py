"""Incident ingestion and export queries: CSV files, the report feed and the full refresh."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.jobs import exports, intake, refresh
from aftermath.operators.cleaning import validate_reports, audit_data_quality
from aftermath.plans.staging import get_scratch_dir
from aftermath.queries.folder import DataFolder
from aftermath.schemas import INCIDENT_RECORDS
from aftermath.sources.csv_exports import audit_files
from aftermath.streaming.incidents import stream_reports


def read_incident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incident CSV exports into typed records, regardless of column layout."""
    lines_path = DataFolder(spark, data_dir).path("incident_csv_lines")
    output = exports.import_incidents(
        spark, export=lines_path, output=get_scratch_dir(spark)
    )
    return output.read("records")


def read_clustered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV exports of incidents and their risk profiles into typed records."""
    lines_path = DataFolder(spark, data_dir).path("clustered_csv_lines")
    output = exports.import_clustered(
        spark, export=lines_path, output=get_scratch_dir(spark)
    )
    return output.read("records")


def read_profile_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the profile summary CSV into typed records, preserving columns not in the schema."""
    lines_path = DataFolder(spark, data_dir).path("profile_csv_lines")
    output = exports.import_profiles(
        spark, export=lines_path, output=get_scratch_dir(spark)
    )
    return output.read("records")


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each incident CSV file for malformed lines and missing or unknown header columns."""
    lines_df = DataFolder(spark, data_dir).read("incident_csv_lines")
    return audit_files(lines_df, INCIDENT_RECORDS)


def export_incidents_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all incidents to CSV and return the export's control totals per year."""
    incidents_path = DataFolder(spark, data_dir).path("incidents")
    output = exports.export_incidents(
        spark, incidents=incidents_path, output=get_scratch_dir(spark)
    )
    return output.read("control_totals")


def clean_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid report for each incident, with fields trimmed and cast."""
    reports_path = DataFolder(spark, data_dir).path("incident_reports")
    output = intake.clean_reports(
        spark, reports=reports_path, output=get_scratch_dir(spark)
    )
    return output.read("cleaned_incidents")


def rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected report's validation errors by field and rule, for the sender to fix."""
    reports_df = DataFolder(spark, data_dir).read("incident_reports", spread=True)
    return (
        validate_reports(reports_df).select("report_id", F.inline("errors")).distinct()
    )


def report_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the reports per day and field."""
    return audit_data_quality(
        DataFolder(spark, data_dir).read("incident_reports", spread=True)
    )


def upsert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected incidents and return the merged table."""
    folder = DataFolder(spark, data_dir)
    return intake.merge_reports(
        spark,
        incidents=folder.path("incidents"),
        reports=folder.path("incident_reports"),
        output=get_scratch_dir(spark),
    ).read("incidents")


def refresh_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected totals per year and attack type, with added and removed row counts."""
    folder = DataFolder(spark, data_dir)
    output = intake.refresh_totals(
        spark,
        incidents=folder.path("incidents"),
        reports=folder.path("incident_reports"),
        output=get_scratch_dir(spark),
    )
    return output.read("totals").filter("incident_count > 0")


def stream_incident_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the reports as a stream and return the inserted or updated incidents."""
    folder = DataFolder(spark, data_dir)
    output = stream_reports(
        spark,
        folder.feed("incident_reports"),
        incidents=folder.path("incidents"),
        output=get_scratch_dir(spark),
    )
    return output.read("incidents").filter("report_id IS NOT NULL").drop("action")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return the row count of each published dataset."""
    folder = DataFolder(spark, data_dir)
    output = refresh.full_refresh(
        spark,
        incidents=folder.path("incidents"),
        reports=folder.path("incident_reports"),
        requests=folder.path("request_bodies"),
        output=get_scratch_dir(spark),
    )
    count_dfs = [
        output.read(name).agg(
            F.lit(name).alias("dataset"), F.count("*").alias("row_count")
        )
        for name in refresh.DATASETS
    ]
    return reduce(DataFrame.union, count_dfs)
