"""Jobs that train on incidents and save the resulting artifacts for scoring."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath import schemas
from aftermath.errors import MalformedModelError
from aftermath.model.artifact import load_model, save_model
from aftermath.model.evaluation import holdout_metrics
from aftermath.model.forest import STANDARD_SETTINGS, ForestSettings, Trainer
from aftermath.model.splits import TEST, TRAIN, filter_by_split
from aftermath.model.vocabulary import learn_vocabulary
from aftermath.operators.features import select_usable_incidents
from aftermath.plans.staging import cached
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table

SERVING_MODEL = "Spark MLlib RandomForestRegressor"


def train_model(
    spark: SparkSession,
    *,
    incidents: str,
    output: str,
    trees: int = STANDARD_SETTINGS.n_estimators,
    depth: int = STANDARD_SETTINGS.max_depth,
    feature_percentile: int = STANDARD_SETTINGS.feature_selection_percentile,
) -> OutputFolder:
    """Train the random forest and publish `model`, `evaluation` and `model_metadata`."""
    incidents_df = read_table(spark, incidents, schemas.INCIDENT_RECORDS, spread=True)
    out = OutputFolder(spark, output)
    write_model(
        out, incidents_df, incidents, ForestSettings(trees, depth, feature_percentile)
    )
    return out.publish()


def build_vocabulary(
    spark: SparkSession, *, incidents: str, output: str
) -> OutputFolder:
    """Save the one-hot `vocabulary` of the usable incidents, for encoding requests later."""
    usable_df = select_usable_incidents(
        read_table(spark, incidents, schemas.INCIDENT_RECORDS)
    )
    out = OutputFolder(spark, output)
    out.write("vocabulary", learn_vocabulary(usable_df))
    return out.publish()


def write_model(
    out: OutputFolder,
    incidents: DataFrame,
    source_data: str,
    settings: ForestSettings = STANDARD_SETTINGS,
) -> None:
    with written_model(out, incidents, source_data, settings):
        pass


@contextmanager
def written_model(
    out: OutputFolder, incidents: DataFrame, source_data: str, settings: ForestSettings
) -> Iterator[DataFrame]:
    """Train, evaluate and save a model, then yield its usable test rows, cached until exit."""
    model_info = {
        "serving_model": SERVING_MODEL,
        "source_data": source_data,
        **asdict(settings),
    }
    usable_df = select_usable_incidents(incidents)
    # Cache each split separately so that repeated training passes never scan test rows.
    with cached(filter_by_split(usable_df, TRAIN)) as train_df:
        model = Trainer(train_df).fit(settings)
        with cached(
            model.transform(filter_by_split(usable_df, TEST))
        ) as predictions_df:
            evaluation_df = (
                holdout_metrics(model, usable_df, predictions_df)
                .withColumns({name: F.lit(value) for name, value in model_info.items()})
                .withColumn(
                    "usable_rows", F.col("training_rows") + F.col("testing_rows")
                )
                .select("usable_rows", "baseline_rmse", *schemas.MODEL_METADATA.names)
            )
            out.write("evaluation", evaluation_df)
            metadata_df = out.read("evaluation").select(*schemas.MODEL_METADATA.names)
            out.write("model_metadata", metadata_df, "json")

            model_path = out.reserve("model")
            save_model(model, metadata_df.first().asDict(), model_path)
            _require_same_predictions(predictions_df, load_model(out.spark, model_path))
            yield predictions_df.drop("prediction")


def _require_same_predictions(
    predicted: DataFrame, reloaded_model: Transformer
) -> None:
    comparison_df = reloaded_model.transform(
        predicted.withColumnRenamed("prediction", "expected")
    )
    if comparison_df.agg(F.count_if(~F.equal_null("prediction", "expected"))).first()[
        0
    ]:
        raise MalformedModelError(
            "The saved model does not predict as the trained one does."
        )
