"""Jobs that produce the dashboard's two risk tables."""

from pyspark.sql import DataFrame, SparkSession

from aftermath import schemas
from aftermath.model.kmeans import PROFILE_COUNT, fit_profiles
from aftermath.operators import profiles
from aftermath.sources.export_folder import ExportFolder
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table


def build_profiles(
    spark: SparkSession,
    *,
    incidents: str,
    output: str,
    profile_count: int = PROFILE_COUNT
) -> OutputFolder:
    """Cluster incidents into named profiles: `clustered_incidents` and `cluster_profiles` (CSV)."""
    out = ExportFolder(spark, output)
    incidents_df = read_table(spark, incidents, schemas.INCIDENT_RECORDS)
    write_profiles(out, incidents_df, profile_count)
    return out.publish()


def summarize_profiles(
    spark: SparkSession, *, clustered: str, output: str
) -> OutputFolder:
    """Rebuild the `cluster_profiles` table from already clustered incidents."""
    clustered_df = read_table(spark, clustered, schemas.CLUSTERED_INCIDENTS)
    out = OutputFolder(spark, output)
    out.write("cluster_profiles", profiles.summarize_profiles(clustered_df))
    return out.publish()


def write_profiles(
    out: OutputFolder, incidents: DataFrame, profile_count: int = PROFILE_COUNT
) -> None:
    """Fit the centroids once and write both tables from the same cluster assignments."""
    clustered_df, summary_df = profiles.describe_fitted_profiles(
        *fit_profiles(incidents, profile_count)
    )
    out.write("clustered_incidents", clustered_df, "csv")
    out.write("cluster_profiles", summary_df, "csv")
