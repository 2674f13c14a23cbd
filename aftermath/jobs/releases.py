"""Jobs that validate model releases and promote models to serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath import schemas
from aftermath.errors import InputError
from aftermath.jobs.intake import read_reports, read_stored_incidents, write_merged
from aftermath.jobs.training import written_model
from aftermath.model.artifact import load_model, save_model
from aftermath.model.evaluation import errors_on_test_rows
from aftermath.model.forest import ForestSettings
from aftermath.model.startup import load_releases
from aftermath.plans.staging import materialize
from aftermath.sources import files
from aftermath.sources.outputs import OutputFolder, find_published
from aftermath.sources.tables import require_input


def check_release_folders(
    spark: SparkSession, *, releases: str, output: str
) -> OutputFolder:
    """Load the model in each `<releases>/<id>/` folder and write its status and metadata.

    A folder may contain a training job's output or a standalone artifact. Each produces one row.
    """
    require_input(spark, releases)
    folders = [
        f"{releases.rstrip('/')}/{name}"
        for name in files.list_subfolders(spark, releases)
    ]
    if not folders:
        raise InputError(f"{releases} holds no release folders.")
    out = OutputFolder(spark, output)
    out.write("releases", load_releases(spark, folders))
    return out.publish()


def promote_model(spark: SparkSession, *, training: str, output: str) -> OutputFolder:
    """Promote a training job's model and metadata to the serving location `output`."""
    return _publish_release(
        _resolve_training_output(spark, training), OutputFolder(spark, output)
    )


def retrain_and_promote(
    spark: SparkSession, *, incidents: str, reports: str, serving: str, output: str
) -> OutputFolder:
    """Train a candidate on the incidents merged with the reports, and promote it if it is better.

    `serving` is an output of `train-model` or `promote-model`, whose hyperparameters are reused.
    Both models are evaluated on the merged table's test split, which neither was trained on. The
    candidate and the `comparison` are published to `output` first. The candidate then atomically
    replaces the serving model and its metadata, but only if its RMSE is strictly lower.
    """
    serving_out = _resolve_training_output(spark, serving)
    current_eval = serving_out.read("evaluation").first()
    settings = ForestSettings(
        current_eval.n_estimators,
        current_eval.max_depth,
        current_eval.feature_selection_percentile,
    )
    out = OutputFolder(spark, output)
    write_merged(
        out, read_stored_incidents(spark, incidents), read_reports(spark, reports)
    )
    merged_df = out.read("incidents").select(*schemas.INCIDENT_RECORDS.names)
    with written_model(
        out, merged_df, f"{incidents} merged with {reports}", settings
    ) as test_df:
        folders = {"current": serving_out, "candidate": out}
        models = {
            role: load_model(spark, folder.paths("model")[0])
            for role, folder in folders.items()
        }
        metrics_df = materialize(errors_on_test_rows(models, test_df))

    candidate_eval = out.read("evaluation").first()
    is_current = F.col("role") == "current"
    count_cols = [
        F.when(is_current, current_eval[name])
        .otherwise(candidate_eval[name])
        .cast("long")
        .alias(name)
        for name in ("usable_rows", "training_rows")
    ]
    comparison_df = metrics_df.select(
        "role", *count_cols, *metrics_df.drop("role").columns
    )
    rmse = dict(comparison_df.select("role", "rmse").collect())
    should_promote = (
        rmse["candidate"] is not None and rmse["candidate"] < rmse["current"]
    )
    is_serving = F.col("role") == ("candidate" if should_promote else "current")
    out.write("comparison", comparison_df.withColumn("is_serving", is_serving))
    out.publish()
    if should_promote:
        _publish_release(out, serving_out)
    return out


def _resolve_training_output(spark: SparkSession, location: str) -> OutputFolder:
    """Resolve an output folder from its own path or the path of its `model` dataset."""
    published = find_published(spark, location)
    return published[0] if published else OutputFolder(spark, location)


def _publish_release(
    training_out: OutputFolder, serving_out: OutputFolder
) -> OutputFolder:
    metadata_df = training_out.read("model_metadata")
    model = load_model(training_out.spark, training_out.paths("model")[0])
    save_model(model, metadata_df.first().asDict(), serving_out.reserve("model"))
    serving_out.write("model_metadata", metadata_df, "json")
    serving_out.write("evaluation", training_out.read("evaluation"))
    return serving_out.publish()
