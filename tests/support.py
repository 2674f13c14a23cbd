"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftermath.plans.joins import INLINE_LIMIT_SETTING
from aftermath.plans.staging import BROADCAST_LIMIT_SETTING
from aftermath.sources.tables import REPARTITION_LIMIT_SETTING

# Disable all size-based optimizations so that small test tables use the large-table query plans.
LARGE_TABLE_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    INLINE_LIMIT_SETTING: "0",
    REPARTITION_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from dictionaries, treating missing keys as null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_table(path: Path, rows: Iterable[Mapping], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dictionary indexed by the `key` column, which must be unique."""
    rows = records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"\n{actual_row}\n{expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_keys = [
        (value is None, str(value)) for value in values if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0.0:.6g}" for value in values if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
