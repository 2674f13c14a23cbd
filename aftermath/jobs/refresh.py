"""Full refresh job that rebuilds all datasets and publishes them atomically."""

from pyspark.sql import DataFrame, SparkSession

from aftermath import schemas
from aftermath.jobs.intake import read_reports, read_stored_incidents, write_merged
from aftermath.jobs.profiles import write_profiles
from aftermath.jobs.scoring import write_scores
from aftermath.jobs.training import write_model
from aftermath.model.artifact import load_model
from aftermath.operators import dashboard
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import fingerprint, read_table

DATASETS = (
    "incidents",
    "quarantined_reports",
    "clustered_incidents",
    "cluster_profiles",
    "model_metadata",
    "yearly_loss",
    "attack_distribution",
    "predictions",
    "unscored_requests",
)


def full_refresh(
    spark: SparkSession, *, incidents: str, reports: str, requests: str, output: str
) -> OutputFolder:
    """Merge the reports, rebuild profiles, model and charts, and score the requests.

    Completed stages are checkpointed in a log keyed by the input fingerprint. A restart on the same
    inputs skips them, and changed inputs start a new log. Staging logs are not visible to readers,
    who see the previous refresh until the last stage completes.
    """
    stored_df = read_stored_incidents(spark, incidents)
    reports_df = read_reports(spark, reports)
    requests_df = read_table(spark, requests, schemas.REQUEST_BODIES, spread=True)
    input_fingerprint = fingerprint(spark, [incidents, reports, requests])
    staging = OutputFolder(spark, output, log=f"_stages/{input_fingerprint}")

    def read_merged() -> DataFrame:
        return staging.read("incidents").select(*schemas.INCIDENT_RECORDS.names)

    def write_charts() -> None:
        staging.write("yearly_loss", dashboard.yearly_loss(read_merged()))
        staging.write(
            "attack_distribution", dashboard.distribution(read_merged(), "attack_type")
        )

    stages = (
        lambda: write_merged(staging, stored_df, reports_df),
        lambda: write_profiles(staging, read_merged()),
        lambda: write_model(
            staging, read_merged(), source_data=f"{incidents} merged with {reports}"
        ),
        write_charts,
        lambda: write_scores(
            staging, load_model(spark, staging.paths("model")[0]), requests_df
        ),
    )
    for run_stage in stages[staging.version :]:
        run_stage()
        staging.publish()

    out = OutputFolder(spark, output)
    out.adopt(staging)
    return out.publish()
