"""Running totals, ranking and deduplication that never need a whole group in one task."""

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.plans.staging import materialize


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
    aggregate: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add the running total of `value` within each group, including the current row.

    A plain window would sort each group in a single task. Instead the rows are range-partitioned,
    running totals are computed per partition, and a group that spans partitions is offset by its
    total from the preceding ones. The `within` columns must not be null.

    `aggregate` and `combine` may implement any associative operation, such as a sketch union.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    local_keys = ["_slice", *within]
    window = (
        Window.partitionBy(*local_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_total = aggregate(value).over(window)
    num_partitions = partitioned.rdd.getNumPartitions()
    if num_partitions <= 1:
        # Adaptive execution coalesced the data into one partition, so no offsets are needed.
        return (
            partitioned.coalesce(1).withColumn(output_col, local_total).drop("_slice")
        )

    preceding_partitions = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy(*local_keys)
        .agg(aggregate(value).alias("_subtotal"))
        .select(
            *local_keys,
            aggregate(F.col("_subtotal")).over(preceding_partitions).alias("_carried"),
            F.count("*").over(preceding_partitions).alias("_earlier"),
        )
        .filter("_earlier > 0")
    )
    running_total = F.coalesce(
        combine(F.col(output_col), F.col("_carried")), F.col(output_col)
    )
    return (
        partitioned.repartitionById(num_partitions, "_slice")
        .withColumn(output_col, local_total)
        .join(F.broadcast(offsets), local_keys, "left")
        .select(*df.columns, running_total.alias(output_col))
    )


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number within each group. `order_by` must have no ties."""
    ranked = with_running_total(df, "position", F.lit(1), order_by, within)
    return ranked.withColumn("position", F.col("position").cast("int"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, using map-side aggregation to reduce the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)
