"""Reader and writer options for lossless round trips in each file format."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n", **_TIMESTAMP_OPTIONS}

_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Limit file size: multiline CSV is not splittable, so each file is read by a single task.
        "maxRecordsPerFile": "1000000",
    },
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
}

_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        # Null is written as an empty field and an empty string as "". Spark would read both as
        # null unless nullValue is a sentinel that never appears in the data.
        "nullValue": uuid.uuid4().hex,
        # The default is U+0000, which would cause that character to be dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
    },
    "json": {"mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
}


def write_files(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write the rows to a folder that does not exist yet."""
    options = _WRITE_OPTIONS.get(file_format, {})
    df.write.save(
        folder, file_format, partitionBy=list(partition_by) or None, **options
    )


def read_files(
    spark: SparkSession, folders: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read files written by `write_files`."""
    options = _READ_OPTIONS.get(file_format, {})
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return spark.read.load(list(folders), file_format, schema, **options).select(
        *quoted_names
    )
