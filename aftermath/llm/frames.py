"""Shared DataFrame helpers for corpus operators: keys, salted joins, checkpointing and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.plans.joins import lookup_join
from aftermath.plans.staging import materialize, materialize_with_size

# The salts used by a key are stored in a 64-bit bitmask.
_SALT_COUNT = 64


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> tuple[Column, Column]:
    """Return a non-null (`doc`, `variant`) key that identifies texts despite duplicate or null ids."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text_or_empty()))
    return doc.alias("doc"), F.hash(text_or_empty()).alias("variant")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and clean up the upstream shuffle files that are no longer needed."""
    checkpointed_df = materialize(df)
    df.rdd.cleanShuffleDependencies(blocking=False)
    return checkpointed_df


def collect_salts(salt_source: str) -> Column:
    """Aggregate each group's salts into the `salts` bitmask required by `join_salted`."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_source))
    return F.bit_or(bit).alias("salts")


def join_salted(
    df: DataFrame,
    agg_df: DataFrame,
    on: Sequence[str],
    salt_source: str,
    how: str = "inner",
) -> DataFrame:
    """Join aggregates back to their source rows, salting the join key to handle skew.

    Each key's rows are hashed into 64 salts by the `salt_source` column, and its row in `agg_df` is
    replicated only for the salts in use. Both sides are plain shuffles, so adaptive query execution
    can split any partition that is still skewed.
    """
    all_salts = F.sequence(F.lit(0), F.lit(_SALT_COUNT - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated_df = agg_df.withColumn("_salt", F.explode(used_salts)).drop("salts")
    salted_df = df.withColumn("_salt", _salt(salt_source))
    return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def balanced_sample(df: DataFrame, label: str, key: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows for classifier training, balanced across the non-null labels.

    A label with fewer rows than its quota keeps them all. Sampling is deterministic, based on the
    hash of `key`, and rows with the same label and key are selected together.
    """
    label_counts = materialize_with_size(
        df.groupBy(label).agg(F.count("*").alias("_label_rows"))
    )
    ranked_df = lookup_join(
        df.filter(F.isnotnull(label)), label_counts, [label], _salt(key)
    ).withColumn("_priority", uniform(key) * F.col("_label_rows"))
    selected_df = ranked_df.select("_priority").orderBy("_priority").limit(limit)
    cutoff = selected_df.agg(F.max("_priority")).first()[0] or 0.0
    return ranked_df.filter(F.col("_priority") <= cutoff).select(*df.columns)


def _salt(salt_source: str) -> Column:
    return F.pmod(F.xxhash64(salt_source), F.lit(_SALT_COUNT)).cast("int")
