"""CSV import and export jobs for incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftermath import schemas
from aftermath.functions.aggregates import total
from aftermath.functions.numbers import is_finite
from aftermath.schemas import DIMENSIONS, LOSS, YEAR
from aftermath.sources.csv_exports import OTHER_COLUMNS, open_export
from aftermath.sources.export_folder import ExportFolder
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table


def import_incidents(
    spark: SparkSession, *, export: str, output: str, multiline: bool = False
) -> OutputFolder:
    """Load incident CSV exports into typed `records`, and quarantine `broken_lines`."""
    return _import_export(spark, export, schemas.INCIDENT_RECORDS, output, multiline)


def import_clustered(
    spark: SparkSession, *, export: str, output: str, multiline: bool = False
) -> OutputFolder:
    """Load CSV exports of clustered incidents into `records`, and quarantine `broken_lines`."""
    return _import_export(spark, export, schemas.CLUSTERED_INCIDENTS, output, multiline)


def import_profiles(
    spark: SparkSession, *, export: str, output: str, multiline: bool = False
) -> OutputFolder:
    """Load a profile summary CSV into `records`, including columns that are not in the schema."""
    return _import_export(
        spark, export, schemas.CLUSTER_PROFILES, output, multiline, *OTHER_COLUMNS
    )


def export_incidents(
    spark: SparkSession, *, incidents: str, output: str
) -> OutputFolder:
    """Write `incidents` as lossless CSV partitioned by year, and compute `control_totals` from it.

    Each task writes directly to the year partitions, so a skewed year is not shuffled to one task.
    """
    incidents_df = read_table(spark, incidents, schemas.INCIDENT_RECORDS)
    year_label = F.coalesce(F.col(YEAR).cast("string"), F.lit("unknown"))
    out = ExportFolder(spark, output)
    out.write(
        "incidents",
        incidents_df.withColumn("year_label", year_label),
        "csv",
        ["year_label"],
    )
    out.write("control_totals", _control_totals(out.read("incidents")))
    return out.publish()


def _import_export(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output: str,
    multiline: bool,
    *extra_cols: str
) -> OutputFolder:
    with open_export(
        spark, path, schema, [*schema.names, *extra_cols], multiline
    ) as export:
        out = OutputFolder(spark, output)
        out.write("records", export.records)
        out.write("broken_lines", export.broken_lines)
    return out.publish()


def _control_totals(exported_df: DataFrame) -> DataFrame:
    """Compute per-year reconciliation totals to detect lost rows, nulls, characters or numbers."""
    null_count = sum(F.isnull(name).cast("long") for name in DIMENSIONS)
    text_length = sum(F.zeroifnull(F.length(name)).cast("long") for name in DIMENSIONS)
    return exported_df.groupBy("year_label").agg(
        F.count("*").alias("row_count"),
        F.sum(null_count).alias("null_dimensions"),
        F.sum(text_length).alias("text_length"),
        total(F.when(is_finite(LOSS), F.col(LOSS))).alias("total_financial_loss"),
    )
