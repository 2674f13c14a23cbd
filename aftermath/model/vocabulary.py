"""One-hot encoding backed by a vocabulary table, which scales to any cardinality.

`StringIndexer` keeps every distinct value in driver memory, which does not scale to free text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from aftermath.operators.features import get_known_dimension_values
from aftermath.plans.joins import lookup_join, salt_by
from aftermath.plans.ranking import with_position
from aftermath.plans.staging import Sized
from aftermath.schemas import DIMENSIONS, NUMERIC_FEATURES


def learn_vocabulary(features: DataFrame) -> DataFrame:
    """Assign each dimension value a zero-based `slot`, ordered by dimension, then by code point."""
    dimension_order = F.array_position(F.lit(list(DIMENSIONS)), F.col("dimension"))
    indexed_values = with_position(
        get_known_dimension_values(features), [dimension_order, "value"]
    )
    return indexed_values.withColumn("slot", F.col("position") - 1).drop("position")


def look_up_values(
    features: DataFrame,
    lookup_table: Sized,
    column: str,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add `<dimension>_<column>` from a table keyed by dimension and value; null if unseen.

    Each dimension's lookup is broadcast if it is small, regardless of the others. Joins to large
    lookups are salted on the dimensions and numeric columns, which include the row ID.
    """
    numeric_columns = [
        field.name
        for field in features.schema
        if isinstance(field.dataType, NumericType)
    ]
    joined = features
    salt = salt_by(features, *numeric_columns, *dimensions)
    for name in dimensions:
        lookup_columns = F.col("value").alias(name), F.col(column).alias(
            f"{name}_{column}"
        )
        dimension_lookup = lookup_table.part(
            *lookup_columns, where=F.col("dimension") == name
        )
        joined = lookup_join(joined, dimension_lookup, [name], salt, keys_from=features)
    return joined


def one_hot_encode(
    features: DataFrame, vocabulary: Sized, *passthrough_columns: str
) -> DataFrame:
    """Return each row's sparse encoding: its active slots and unscaled numeric features."""
    active_slots = F.array_compact(F.array(*[f"{name}_slot" for name in DIMENSIONS]))
    return look_up_values(features, vocabulary, "slot").select(
        *passthrough_columns,
        F.lit(vocabulary.count + len(NUMERIC_FEATURES)).alias("width"),
        active_slots.cast("array<int>").alias("active_slots"),
        (len(DIMENSIONS) - F.size(active_slots)).alias("unseen_count"),
        *NUMERIC_FEATURES,
    )
