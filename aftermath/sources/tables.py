"""Read and validate input tables, failing fast with a clear error."""

import hashlib
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftermath.errors import InputError
from aftermath.sources import files
from aftermath.sources.outputs import find_published

# A table with fewer bytes per core than this has too few input splits to use all cores.
REPARTITION_LIMIT_SETTING = "spark.aftermath.spreadBelowBytesPerCore"
_DEFAULT_REPARTITION_LIMIT = 4 * 1024 * 1024


def read_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    optional: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Read the declared columns of a Parquet table or a published dataset.

    Missing `optional` columns are read as null. With `spread`, a small table is repartitioned
    across all cores to speed up expensive per-row work. Large tables are never repartitioned.
    """
    published = find_published(spark, location)
    df = (
        published[0].read(published[1]) if published else _read_parquet(spark, location)
    )
    missing_columns = [
        name for name in schema.names if name not in (*df.columns, *optional)
    ]
    if missing_columns:
        raise InputError(f"{location} lacks the columns {', '.join(missing_columns)}.")
    try:
        df = df.to(schema)
    except AnalysisException as error:
        raise InputError(
            f"{location} has a column of the wrong type: {error}"
        ) from error

    num_cores = spark.sparkContext.defaultParallelism
    min_bytes_per_core = int(
        spark.conf.get(REPARTITION_LIMIT_SETTING, None) or _DEFAULT_REPARTITION_LIMIT
    )
    if spread and get_table_size(spark, location) < num_cores * min_bytes_per_core:
        return df.repartition(num_cores)
    return df


def require_input(spark: SparkSession, location: str) -> None:
    if not files.exists(spark, location):
        raise InputError(f"The input {location} does not exist.")


def get_table_size(spark: SparkSession, location: str) -> int:
    """Return the total size of the table's current files, in bytes."""
    return sum(
        files.size_in_bytes(spark, path)
        for path in resolve_current_paths(spark, location)
    )


def get_file_sizes(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return the total and maximum size of the table's current data files, in bytes."""
    files_df = _list_files(spark, resolve_current_paths(spark, location))
    return tuple(files_df.agg(F.sum("length"), F.max("length")).first())


def fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Return a short hash of the tables' current file paths, sizes and modification times."""
    paths = [
        path
        for location in locations
        for path in resolve_current_paths(spark, location)
    ]
    files_df = _list_files(spark, paths)
    digest = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(repr((paths, digest)).encode()).hexdigest()[:16]


def resolve_current_paths(spark: SparkSession, location: str) -> list[str]:
    """Return a published dataset's current folders, or the location itself for any other input."""
    published = find_published(spark, location)
    return published[0].paths(published[1]) if published else [location]


def _list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    require_input(spark, location)
    try:
        return spark.read.parquet(location)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(
            f"The input {location} is not a readable Parquet table."
        ) from error
