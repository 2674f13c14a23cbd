"""Joins between a large table and one that is usually, but not always, small enough to broadcast."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aftermath.plans.ranking import with_position
from aftermath.plans.staging import (
    Sized,
    materialize,
    materialize_with_size,
    get_partition_count,
)

INLINE_LIMIT_SETTING = "spark.aftermath.inlineOptionLimit"
_DEFAULT_INLINE_LIMIT = 32


def lookup_join(
    df: DataFrame,
    lookup: Sized,
    on: Sequence[str],
    salt: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per join key, tolerating key skew in `df`.

    A table within the broadcast limit is broadcast. Otherwise the join is salted, and each lookup
    row is replicated only for the salts that occur with its key. `salt` must split each key's rows
    into small groups. If it is omitted, `df` is salted with its partition id and checkpointed.
    If it is given, `keys_from` may supply a cheaper DataFrame with the same keys and salts.
    """
    if lookup.fits_broadcast:
        return df.join(lookup.for_join(), list(on), "left")
    salt_col = f"_salt_{uuid.uuid4().hex}"
    if salt is None:
        salted = key_source = materialize(
            df.withColumn(salt_col, F.spark_partition_id())
        )
    else:
        salted = df.withColumn(salt_col, salt)
        key_source = (keys_from or df).withColumn(salt_col, salt)
    replicated = (
        key_source.select(*on, salt_col)
        .distinct()
        .join(lookup.rows.hint("merge"), list(on))
    )
    return salted.join(replicated.hint("merge"), [*on, salt_col], "left").drop(salt_col)


def salt_by(df: DataFrame, *columns: str) -> Column:
    """Build a salt for `lookup_join` by hashing high-cardinality columns, such as a row id."""
    return F.pmod(F.xxhash64(*columns), F.lit(get_partition_count(df.sparkSession)))


def prefilter_by_keys(df: DataFrame, keys: Sized) -> DataFrame:
    """Drop unmatched rows before a join using a broadcast semi-join, if `keys` is small enough."""
    if keys.fits_broadcast:
        return df.join(keys.for_join(), keys.rows.columns, "left_semi").select(
            *df.columns
        )
    return df


def get_newer_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: str,
    version: Column,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows that are new or have a higher `version` than the stored row.

    Both sides must have one row per key. `remember` lists stored columns to include in the result.
    Only those columns, the key and the version are read from the stored table.
    """
    stored_versions = stored.select(key, version.alias("_stored_version"), *remember)
    is_newer = F.isnull("_stored_version") | (version > F.col("_stored_version"))
    return (
        incoming.join(stored_versions, key, "left")
        .filter(is_newer)
        .drop("_stored_version")
    )


def upsert_rows(stored: DataFrame, changes: Sized, key: str) -> DataFrame:
    """Return `stored` with `changes` upserted on `key`, which must be unique and numeric."""
    unchanged = stored.join(changes.ids(key).for_join(), key, "left_anti")
    return unchanged.select(*stored.columns).unionByName(changes.rows)


def cross_join_options(
    df: DataFrame, options: DataFrame, key: str, salt: Column | None = None
) -> DataFrame:
    """Cross-join `df` with `options`, where `key` uniquely identifies an option.

    Each row is exploded over the option indices within its partition, then joined to the options.
    """
    indexed = materialize_with_size(
        with_position(options, [key]).withColumnRenamed("position", "_option")
    )
    indices = F.when(
        F.lit(indexed.count > 0), F.sequence(F.lit(1), F.lit(indexed.count))
    )
    exploded = df.withColumn("_option", F.explode(indices))
    return lookup_join(exploded, indexed, ["_option"], salt).drop("_option")


def with_min_cost_option(
    df: DataFrame,
    options: DataFrame,
    key: str,
    cost_fn: Callable[[Row | Column], Column],
    depends_on: Sequence[str],
) -> DataFrame:
    """Add `cheapest_cost` and `cheapest_key` for the option that minimises `cost_fn` on each row.

    `cost_fn` reads option fields with `option[name]`. From `df` it may read only the `depends_on`
    columns, which must be non-null. A null cost excludes the option, and ties go to the lowest key.

    Up to the inline limit, options are inlined as literals to avoid a shuffle. Above it, each
    option is evaluated once per distinct combination of `depends_on`.
    """
    limit = int(
        df.sparkSession.conf.get(INLINE_LIMIT_SETTING, None) or _DEFAULT_INLINE_LIMIT
    )
    collected = sorted(options.take(limit + 1), key=lambda option: option[key])
    if len(collected) <= limit:
        keys = F.lit([option[key] for option in collected]).cast(
            ArrayType(options.schema[key].dataType)
        )
        min_cost = F.array_min("_costs")
        min_cost_key = F.element_at(
            keys, F.array_position("_costs", min_cost).cast("int")
        )
        return (
            df.withColumn(
                "_costs", F.array(*map(cost_fn, collected)).cast("array<double>")
            )
            .withColumns({"cheapest_cost": min_cost, "cheapest_key": min_cost_key})
            .drop("_costs")
        )

    option_structs = options.select(
        F.col(key).alias("cheapest_key"), F.struct("*").alias("_fields")
    )
    inputs = df.select(*depends_on).distinct()
    min_cost_options = (
        cross_join_options(
            inputs, option_structs, "cheapest_key", salt_by(inputs, *depends_on)
        )
        .withColumn("cheapest_cost", cost_fn(F.col("_fields")))
        .filter("cheapest_cost IS NOT NULL")
        .groupBy(*depends_on)
        .agg(F.min(F.struct("cheapest_cost", "cheapest_key")).alias("_best"))
        .select(*depends_on, "_best.*")
    )
    return lookup_join(df, materialize_with_size(min_cost_options), depends_on)
