"""Save and load trained model artifacts.

manifest.json    model configuration and metrics
metadata.json    metadata reported for the release
effects/         target encoding of the selected dimension values, as Parquet
forest/          the random forest, in MLlib's format
"""

import json
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from aftermath.errors import EmptyArtifactError, MalformedModelError, ModelNotFoundError
from aftermath.model.forest import Encoding, ResolutionModel
from aftermath.plans.staging import measure
from aftermath.schemas import DOUBLE, FEATURES, TEXT, build_schema
from aftermath.sources import files
from aftermath.sources.formats import read_files, write_files
from aftermath.sources.outputs import find_published

MANIFEST = "manifest.json"
METADATA = "metadata.json"
_EFFECTS_SCHEMA = build_schema(dimension=TEXT, value=TEXT, effect=DOUBLE)


def save_model(
    model: ResolutionModel, metadata: Mapping[str, object], folder: str
) -> None:
    """Write the artifact and its metadata file to a new folder."""
    spark = model.encoding.effects.rows.sparkSession
    files.write_text(spark, f"{folder}/{METADATA}", json.dumps(metadata, indent=2))
    save_artifact(model, metadata, folder)


def save_artifact(
    model: ResolutionModel, metrics: Mapping[str, object], folder: str
) -> None:
    """Write only the artifact. The manifest is written last and acts as the commit marker."""
    effects_df = model.encoding.effects.rows.select(*_EFFECTS_SCHEMA.names)
    write_files(effects_df, f"{folder}/effects", "parquet")
    model.forest.save(f"{folder}/forest")
    model_config = {
        "features": model.encoding.features,
        "hours_range": model.hours_range,
    }
    manifest = json.dumps({"model": model_config, "metrics": metrics}, indent=2)
    files.write_text(effects_df.sparkSession, f"{folder}/{MANIFEST}", manifest)


def load_model(spark: SparkSession, location: str) -> ResolutionModel:
    """Load a model from an artifact folder or a training job's published output."""
    folder = resolve_artifact_folder(spark, location)
    model_config = _read_manifest(spark, folder).get("model")
    if model_config is None:
        raise EmptyArtifactError(f"The artifact {location} holds no model.")
    try:
        effects = measure(
            read_files(spark, [f"{folder}/effects"], "parquet", _EFFECTS_SCHEMA)
        )
        forest = RandomForestRegressionModel.load(f"{folder}/forest")
        min_hours, max_hours = model_config["hours_range"]
        if len(set(model_config["features"]) & set(FEATURES)) != forest.numFeatures:
            raise ValueError("The manifest's features are not those of the forest.")
        encoding = Encoding(model_config["features"], effects)
        return ResolutionModel(
            encoding, forest, (min_hours, max_hours), f"{folder}/forest"
        )
    except (KeyError, TypeError, ValueError, PySparkException, Py4JJavaError) as error:
        raise MalformedModelError(
            f"The model in {location} is incomplete or damaged."
        ) from error


def resolve_artifact_folder(spark: SparkSession, location: str) -> str:
    """Resolve the artifact folder from a training output, its `model` dataset or a direct path."""
    for dataset in (f"{location.rstrip('/')}/model", location):
        if published := find_published(spark, dataset):
            return published[0].paths(published[1])[0]
    return location


def _read_manifest(spark: SparkSession, folder: str) -> dict:
    path = f"{folder}/{MANIFEST}"
    if not files.exists(spark, path):
        raise ModelNotFoundError(f"There is no model artifact at {folder}.")
    try:
        manifest = json.loads(files.read_text(spark, path))
    except (ValueError, Py4JJavaError) as error:
        raise MalformedModelError(f"{path} is not valid JSON.") from error
    if not isinstance(manifest, dict):
        raise MalformedModelError(f"{path} is not a JSON object.")
    return manifest
