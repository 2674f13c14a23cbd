"""Feature engineering, training and evaluation queries for the resolution-time model."""

from pyspark.sql import DataFrame, SparkSession

from aftermath.jobs.training import build_vocabulary
from aftermath.model import evaluation, selection, vocabulary
from aftermath.model.artifact import load_model
from aftermath.model.forest import STANDARD_SETTINGS
from aftermath.model.splits import TEST, filter_by_split, with_split
from aftermath.operators import features
from aftermath.plans.staging import measure, get_scratch_dir
from aftermath.queries.folder import DataFolder


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ten model features for every incident that passes request validation."""
    return features.build_features(
        DataFolder(spark, data_dir).read("incidents"), "incident_id"
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usable incidents to a deterministic 80/20 train/test split."""
    return with_split(_read_usable_incidents(spark, data_dir)).select(
        "incident_id", "split"
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the form entries with a vocabulary fitted on the incidents."""
    data = DataFolder(spark, data_dir)
    out = build_vocabulary(
        spark, incidents=data.path("incidents"), output=get_scratch_dir(spark)
    )
    entries_df = features.build_scorable_features(data.read("form_entries"), "entry_id")
    return vocabulary.one_hot_encode(
        entries_df, measure(out.read("vocabulary")), "entry_id"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank encoded features by squared correlation with resolution time and flag the top 60%."""
    usable_df = _read_usable_incidents(spark, data_dir)
    ranked_df = selection.rank_features(usable_df, selection.summarize_hours(usable_df))
    flagged_df = selection.select_top_features(
        ranked_df, STANDARD_SETTINGS.feature_selection_percentile
    )
    return flagged_df.select("feature", "score", "position", "selected")


def train_resolution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a new random forest, and return its test metrics and hyperparameters."""
    return DataFolder(spark, data_dir).training_output(retrain=True).read("evaluation")


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and train/test split assignment for every usable incident."""
    model = load_model(spark, DataFolder(spark, data_dir).model_path())
    return evaluation.holdout_predictions(
        model, _read_usable_incidents(spark, data_dir, spread=True)
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the standard random forest against two cheaper configurations."""
    return evaluation.cross_validate(
        _read_usable_incidents(spark, data_dir, spread=True)
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten features by permutation importance on the test set."""
    model = load_model(spark, DataFolder(spark, data_dir).model_path())
    return evaluation.permutation_importance(
        model, filter_by_split(_read_usable_incidents(spark, data_dir), TEST)
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's error on each of the last three years, training on prior years."""
    return evaluation.yearly_backtest(
        _read_usable_incidents(spark, data_dir, spread=True)
    )


def _read_usable_incidents(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return features.select_usable_incidents(
        DataFolder(spark, data_dir).read("incidents", spread)
    )
