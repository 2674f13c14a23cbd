"""Load saved models and resolve their metadata, as a scoring service does at startup."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.errors import EmptyArtifactError, MalformedModelError, ModelNotFoundError
from aftermath.model.artifact import (
    MANIFEST,
    METADATA,
    resolve_artifact_folder,
    load_model,
)
from aftermath.model.forest import ResolutionModel
from aftermath.operators.releases import check_releases
from aftermath.schemas import MODEL_METADATA
from aftermath.sources import files

_INSPECTION_COLUMNS = (
    "location",
    "artifact_text",
    "metadata_text",
    "model_error",
    "read_error",
)


@dataclass(frozen=True)
class Release:
    """The result of loading a release. `model` is set if and only if `status` is 'ready'."""

    status: str
    model: ResolutionModel | None
    model_error: str | None
    metadata_source: str
    metadata: dict[str, object]
    metadata_error: str | None


def load_release(spark: SparkSession, location: str) -> Release:
    """Load the trained model saved at `location`, along with its metadata.

    Precedence follows `check_releases`. Missing or corrupt files are reported without raising.
    """
    model, inspection = _inspect_release(spark, location)
    row = _build_release_report(spark, [inspection]).first()
    metadata = {
        name: row[name] for name in MODEL_METADATA.names if row[name] is not None
    }
    return Release(
        row.status,
        model,
        row.model_error,
        row.metadata_source,
        metadata,
        row.metadata_error,
    )


def load_releases(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return one row per location, with the status and metadata that `load_release` reports.

    `release_id` is the location's folder name, or null if the name is not numeric.
    """
    return _build_release_report(
        spark, [_inspect_release(spark, location)[1] for location in locations]
    )


def _inspect_release(
    spark: SparkSession, location: str
) -> tuple[ResolutionModel | None, dict[str, str]]:
    """Try to load the model and read its manifest and metadata text, recording any errors.

    A model that fails to load is treated as having no valid manifest.
    """
    model = None
    folder = location
    inspection = {"location": location}
    try:
        folder = resolve_artifact_folder(spark, location)
        model = load_model(spark, folder)
        inspection["artifact_text"] = files.read_text(spark, f"{folder}/{MANIFEST}")
    except ModelNotFoundError as error:
        inspection["model_error"] = str(error)
    except EmptyArtifactError as error:
        inspection |= {"model_error": str(error), "artifact_text": "{}"}
    except (MalformedModelError, ValueError, Py4JJavaError) as error:
        inspection |= {"model_error": str(error), "artifact_text": ""}
    try:
        if files.exists(spark, f"{folder}/{METADATA}"):
            inspection["metadata_text"] = files.read_text(spark, f"{folder}/{METADATA}")
    except (UnicodeDecodeError, Py4JJavaError):
        inspection |= {
            "read_error": "The metadata file is no readable UTF-8.",
            "metadata_text": "",
        }
    return model, inspection


def _build_release_report(
    spark: SparkSession, inspections: list[dict[str, str]]
) -> DataFrame:
    table = pa.Table.from_pylist(
        inspections, pa.schema(dict.fromkeys(_INSPECTION_COLUMNS, pa.string()))
    )
    release_id = F.regexp_extract("location", "([^/]*)/*$", 1).try_cast("long")
    releases = spark.createDataFrame(table).withColumn("release_id", release_id)
    return (
        check_releases(releases, "location", "model_error", "read_error")
        .withColumn("metadata_error", F.coalesce("read_error", "metadata_error"))
        .drop("read_error")
    )
