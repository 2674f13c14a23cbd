"""Queries that parse, validate and monitor prediction requests before scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.jobs.requests import encode_entries, validate_entries, validate_requests
from aftermath.operators import monitoring
from aftermath.operators.features import (
    with_features_and_status,
    select_usable_incidents,
)
from aftermath.operators.requests import decode_requests, fill_defaults
from aftermath.plans.staging import get_scratch_dir
from aftermath.queries.folder import DataFolder
from aftermath.schemas import REQUEST_FIELDS
from aftermath.streaming.requests import stream_features, stream_volume


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct JSON request into its nine typed fields."""
    decoded_df = _read_decoded_requests(DataFolder(spark, data_dir))
    return decoded_df.select("request_id", "is_object", *REQUEST_FIELDS).distinct()


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected JSON request's validation errors by field and rule."""
    requests_path = DataFolder(spark, data_dir).path("request_bodies")
    output = validate_requests(
        spark, requests=requests_path, output=get_scratch_dir(spark)
    )
    return output.read("rejected_requests").select("request_id", F.inline("errors"))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form entries that pass request validation, unchanged."""
    entries_path = DataFolder(spark, data_dir).path("form_entries")
    output = validate_entries(
        spark, entries=entries_path, output=get_scratch_dir(spark)
    )
    return output.read("valid_entries")


def fill_request_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null fields in the form entries with the form's default values."""
    folder = DataFolder(spark, data_dir)
    return fill_defaults(folder.read("form_entries"), folder.read("incidents"))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each complete form entry as a JSON request body."""
    entries_path = DataFolder(spark, data_dir).path("form_entries")
    return encode_entries(
        spark, entries=entries_path, output=get_scratch_dir(spark)
    ).read("bodies")


def request_outcomes_by_caller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per caller and day, including how many could not be scored."""
    return monitoring.count_outcomes_by_caller(
        with_features_and_status(_read_decoded_requests(DataFolder(spark, data_dir)))
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension values that appear in requests but not in the model's source data."""
    folder = DataFolder(spark, data_dir)
    reference_df = select_usable_incidents(folder.read("incidents"))
    return monitoring.unseen_categories(
        with_features_and_status(_read_decoded_requests(folder)), reference_df
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift between the incidents and the requests."""
    folder = DataFolder(spark, data_dir)
    reference_df = select_usable_incidents(folder.read("incidents"))
    return monitoring.feature_drift(
        with_features_and_status(_read_decoded_requests(folder)), reference_df
    )


def stream_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream and return the resulting feature table."""
    source = DataFolder(spark, data_dir).feed("request_bodies")
    return stream_features(spark, source, output=get_scratch_dir(spark)).read(
        "features"
    )


def stream_request_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the requests as a stream and count requests, rejections and active callers hourly."""
    source = DataFolder(spark, data_dir).feed("request_bodies")
    return stream_volume(spark, source, output=get_scratch_dir(spark)).read(
        "hourly_volume"
    )


def _read_decoded_requests(folder: DataFolder) -> DataFrame:
    return decode_requests(folder.read("request_bodies", spread=True))
