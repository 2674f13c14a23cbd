"""Jobs that validate and serialize requests without scoring them."""

from pyspark.sql import SparkSession

from aftermath import schemas
from aftermath.operators.requests import decode_requests, encode_requests
from aftermath.operators.validation import has_errors, is_valid_request, with_errors
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import read_table


def validate_requests(
    spark: SparkSession, *, requests: str, output: str
) -> OutputFolder:
    """Write deduplicated invalid JSON requests to `rejected_requests`, with body and errors."""
    requests_df = read_table(spark, requests, schemas.REQUEST_BODIES, spread=True)
    rejected_df = (
        decode_requests(requests_df)
        .filter(has_errors())
        .select(*requests_df.columns, "errors")
    )
    out = OutputFolder(spark, output)
    out.write("rejected_requests", rejected_df.distinct())
    return out.publish()


def validate_entries(spark: SparkSession, *, entries: str, output: str) -> OutputFolder:
    """Split typed form entries into `valid_entries` and `invalid_entries` with their errors."""
    entries_df = read_table(spark, entries, schemas.FORM_ENTRIES)
    out = OutputFolder(spark, output)
    out.write("valid_entries", entries_df.filter(is_valid_request()))
    out.write("invalid_entries", with_errors(entries_df).filter(has_errors()))
    return out.publish()


def encode_entries(spark: SparkSession, *, entries: str, output: str) -> OutputFolder:
    """Serialize form entries to `bodies` (keyed by entry ID) and `request_lines` (JSON Lines)."""
    out = OutputFolder(spark, output)
    out.write(
        "bodies", encode_requests(read_table(spark, entries, schemas.FORM_ENTRIES))
    )
    out.write("request_lines", out.read("bodies").select("body"), "text")
    return out.publish()
