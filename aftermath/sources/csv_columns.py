"""Type inference for CSV export columns that are not declared in a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftermath.functions.csv_text import unless_missing
from aftermath.functions.numbers import parse_number
from aftermath.plans.joins import lookup_join, salt_by
from aftermath.plans.staging import materialize_with_size
from aftermath.schemas import DOUBLE, LONG
from aftermath.sources.csv_exports import CsvExport
from aftermath.sources.text_lines import ORIGIN

# Headers may differ only in case, so reading or writing the table needs a case-sensitive session.
CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}

_CELL_TYPE = """struct<
    column_name: string, position: int, column_type: string,
    number_value: double, text_value: string
>"""


def with_all_columns(export: CsvExport, schema: StructType) -> DataFrame:
    """Select the origin columns, then one column per header name in order of first appearance.

    The export must contain the schema's columns and `fields`. Undeclared columns are inferred as
    bigint if every record has an integer, double if all non-null values are numeric, and string
    otherwise. The two origin columns get leading underscores if they collide with a header name.
    """
    headers = materialize_with_size(
        export.headers.withColumn("names", _deduplicate_column_names(F.col("names")))
    )
    first_positions_df = (
        headers.rows.select("file_id", F.posexplode("names").alias("place", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("file_id", "place")).alias("first"))
    )
    names = [
        row.name
        for row in sorted(first_positions_df.collect(), key=lambda row: row.first)
    ]
    records_df = lookup_join(
        export.records, headers, ["file_id"], salt_by(export.records, "line_no")
    )

    columns = {name: F.col(name) for name in schema.names}
    columns |= _infer_typed_columns(
        records_df, [name for name in names if name not in columns]
    )
    origin_columns = [
        F.col(name).alias(_make_unique_name(name, names)) for name in ORIGIN
    ]
    return records_df.select(
        *origin_columns, *[columns[name].alias(name) for name in names]
    )


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot `with_all_columns` output to one row per cell, with its column name and type."""
    cells = []
    for position, (name, dtype) in enumerate(df.dtypes[len(ORIGIN) :], 1):
        value = F.col(f"column_{position}")
        null_value = F.lit(None)
        number, text = (null_value, value) if dtype == "string" else (value, null_value)
        cell = F.struct(F.lit(name), F.lit(position), F.lit(dtype), number, text)
        cells.append(cell.cast(_CELL_TYPE))
    renamed_df = df.toDF(*ORIGIN, *[f"column_{i + 1}" for i in range(len(cells))])
    return renamed_df.select(
        *ORIGIN, F.inline(F.array(*cells).cast(f"array<{_CELL_TYPE}>"))
    )


def _deduplicate_column_names(names: Column) -> Column:
    """Name unnamed columns by position and give duplicate names the first unused numeric suffix."""
    filled_names = F.transform(
        names,
        lambda name, i: F.when(name != "", name).otherwise(
            F.concat(F.lit("Unnamed: "), i)
        ),
    )

    def append_unique_name(acc: Column, name: Column) -> Column:
        candidates = F.transform(
            filled_names, lambda _, i: F.concat_ws(".", name, i + 1)
        )
        unique_name = F.get(F.array_except(candidates, F.concat(acc, filled_names)), 0)
        return F.array_append(
            acc, F.when(F.array_contains(acc, name), unique_name).otherwise(name)
        )

    return F.aggregate(
        filled_names, F.array().cast("array<string>"), append_unique_name
    )


def _infer_typed_columns(records_df: DataFrame, names: list[str]) -> dict[str, Column]:
    """Return an expression for each named column, parsed as its narrowest lossless type."""
    candidates, type_exprs = {}, []
    for name in names:
        text = unless_missing(
            F.get("fields", F.array_position("names", name).cast("int") - 1)
        )
        as_long = F.when(~text.rlike("[.eE]"), parse_number(F.trim(text), LONG))
        as_double = parse_number(F.trim(text), DOUBLE)
        candidates[name] = (as_long, as_double, text)
        type_index = F.when(F.count(as_long) == F.count("*"), 0).when(
            F.count(as_double) == F.count(text), 1
        )
        type_exprs.append(type_index.otherwise(2))
    type_indices = records_df.agg(*type_exprs).first() if names else ()
    return {
        name: candidates[name][type_index]
        for name, type_index in zip(names, type_indices)
    }


def _make_unique_name(name: str, existing_names: list[str]) -> str:
    while name in map(str.lower, existing_names):
        name = f"_{name}"
    return name
