"""Model release queries: startup checks and evaluation of logged predictions against actuals."""

from pyspark.sql import DataFrame, SparkSession

from aftermath.jobs import releases as jobs
from aftermath.operators import releases
from aftermath.plans.staging import get_scratch_dir
from aftermath.queries.folder import DataFolder
from aftermath.streaming.scores import stream_release_errors


def load_model_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each release's startup check result and the metadata it would report."""
    return releases.check_releases(DataFolder(spark, data_dir).read("model_releases"))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with the new reports, compare to the serving model and report which now serves."""
    folder = DataFolder(spark, data_dir)
    serving_dir = get_scratch_dir(spark)
    jobs.promote_model(
        spark, training=folder.training_output().location, output=serving_dir
    )
    return jobs.retrain_and_promote(
        spark,
        incidents=folder.path("incidents"),
        reports=folder.path("incident_reports"),
        serving=serving_dir,
        output=get_scratch_dir(spark),
    ).read("comparison")


def evaluate_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's RMSE, MAE and R-squared against the actual resolution hours."""
    return releases.evaluate_releases(_pairs(spark, data_dir))


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each release's prediction error by country, attack type and other dimensions."""
    return releases.error_by_segment(_pairs(spark, data_dir))


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual resolution times per release and 12-hour prediction bin."""
    return releases.compute_calibration(_pairs(spark, data_dir))


def compare_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of releases on the incidents that both have scored."""
    return releases.compare_releases(_pairs(spark, data_dir))


def stream_release_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scores as a stream and return each release's daily error metrics."""
    folder = DataFolder(spark, data_dir)
    output = stream_release_errors(
        spark,
        folder.feed("raw_scores"),
        incidents=folder.path("incidents"),
        output=get_scratch_dir(spark),
    )
    return output.read("daily_errors").drop("squared_error", "absolute_error")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = DataFolder(spark, data_dir)
    return releases.join_latest_scores(
        folder.read("raw_scores"), folder.read("incidents")
    )
