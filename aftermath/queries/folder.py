"""Access to the standard tables in a data folder and the model trained on them."""

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aftermath import schemas
from aftermath.jobs.training import train_model
from aftermath.plans.staging import get_scratch_dir
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import fingerprint, read_table
from aftermath.streaming.feed import FileStreamSource, create_replay_source

TABLES = {
    "incidents": schemas.INCIDENT_RECORDS,
    "clustered_incidents": schemas.CLUSTERED_INCIDENTS,
    "cluster_profiles": schemas.CLUSTER_PROFILES,
    "incident_csv_lines": schemas.CSV_LINES,
    "clustered_csv_lines": schemas.CSV_LINES,
    "profile_csv_lines": schemas.CSV_LINES,
    "incident_reports": schemas.INCIDENT_REPORTS,
    "request_bodies": schemas.REQUEST_BODIES,
    "form_entries": schemas.FORM_ENTRIES,
    "raw_scores": schemas.RAW_SCORES,
    "model_releases": schemas.MODEL_RELEASES,
}

_TRAINING_LOCK = threading.Lock()


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    location: str

    def path(self, table_name: str) -> str:
        return f"{self.location}/{table_name}.parquet"

    def read(self, table_name: str, spread: bool = False) -> DataFrame:
        return read_table(
            self.spark, self.path(table_name), TABLES[table_name], spread=spread
        )

    def feed(self, table_name: str) -> FileStreamSource:
        return create_replay_source(
            self.spark, self.path(table_name), TABLES[table_name]
        )

    def training_output(self, retrain: bool = False) -> OutputFolder:
        """Return the training job's output for the current incident files.

        As in production, all scoring queries share one saved model. It is trained on first use
        in the application, and retrained if the incident files change or `retrain` is set.
        """
        incidents_path = self.path("incidents")
        output_dir = get_scratch_dir(
            self.spark, f"training-{fingerprint(self.spark, [incidents_path])}"
        )
        with _TRAINING_LOCK:
            cached_output = OutputFolder(self.spark, output_dir)
            if retrain or "model" not in cached_output:
                return train_model(
                    self.spark, incidents=incidents_path, output=output_dir
                )
            return cached_output

    def model_path(self) -> str:
        return self.training_output().paths("model")[0]
