"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its current size. Each document's copy count
is drawn from a Poisson distribution with that mean, by evaluating the inverse CDF at a hash of its
id. Tasks therefore need no coordination, and a retried task produces the same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.llm.frames import document_key, uniform, text_or_empty
from aftermath.plans.joins import lookup_join, salt_by
from aftermath.plans.staging import (
    materialize,
    materialize_with_size,
    get_partition_count,
)

# Above this sampling rate, a source's copies are generated across tasks in chunks of this size.
_COPIES_PER_CHUNK = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each `source` to its target share, then shuffle all documents.

    Shares are proportional to `weights`, and unlisted sources are dropped. By default, a source's
    weight is its current size raised to `exponent`, which upweights small sources. The expected
    output size is `epochs` times the input size. All sizes are measured by `size`, which defaults
    to the text length in characters.

    Returns the input columns and adds or replaces `copy_no` (1-based), `repeat_rate` and
    `shuffle_key`. Rows are sorted by that key, both within and across partitions.

    Null is treated as a separate source, keyed by None in `weights`. Null, empty and very long texts
    are sampled like any other. A null size counts as 0, and sources with zero total size are
    dropped. Rows with a null `doc_id` are sampled by their text. Rows with the same id get the same
    random draws and shuffle keys. Empty input produces an empty result.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    input_aliases = [f"own_{i}" for i in range(len(docs.columns))]
    keyed_docs = docs.select(
        "*",
        # Wrap the join key in a struct for null-safe equality.
        F.struct(F.col("source").cast("string").alias("name")),
        F.length(text_or_empty()) if size is None else size,
        document_key()[0],
    ).toDF(*input_aliases, "source", "size", "doc")
    cdf_tables = materialize_with_size(
        _build_poisson_tables(
            _compute_sampling_rates(keyed_docs, weights, exponent, epochs)
        )
    )
    draw = uniform(F.lit(seed), "doc")
    below_draw = F.filter("cumulative", lambda probability: probability < draw)
    num_partitions = get_partition_count(docs.sparkSession)
    with_copy_counts = lookup_join(
        keyed_docs, cdf_tables, ["source"], salt_by(keyed_docs, "doc")
    ).select(
        *input_aliases,
        "doc",
        "rate",
        (F.col("fewest") + F.size(below_draw)).alias("copies"),
    )

    chunks = with_copy_counts.withColumn(
        "first", _explode_range(F.lit(1), F.col("copies"), _COPIES_PER_CHUNK)
    )
    is_high_rate = F.col("rate") > _COPIES_PER_CHUNK
    if not cdf_tables.rows.filter(is_high_rate).isEmpty():
        repartitioned = chunks.filter(is_high_rate).repartition(
            num_partitions, "doc", "first"
        )
        chunks = chunks.filter(~is_high_rate).union(repartitioned)
    last_copy = F.least("copies", F.col("first") + (_COPIES_PER_CHUNK - 1))
    added_cols = {"copy_no": "copy_no", "repeat_rate": "rate", "shuffle_key": "key"}
    passthrough_cols = [
        (name, column)
        for name, column in zip(docs.columns, input_aliases)
        if name.lower() not in added_cols
    ]
    return (
        chunks.withColumn("copy_no", _explode_range(F.col("first"), last_copy))
        .withColumn("key", uniform(F.lit(seed), "doc", "copy_no"))
        # Keys are uniform, so equal-width ranges give balanced partitions without sampling.
        .repartitionById(
            num_partitions, F.floor(F.col("key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("key", "doc", "copy_no")
        .select(
            *[
                F.col(column).alias(name)
                for name, column in (*passthrough_cols, *added_cols.items())
            ]
        )
    )


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Compute each source's expected copies per document, keeping only positive rates."""
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size")).filter("size > 0")
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        weight_rows = [((name,), float(weight)) for name, weight in weights.items()]
        schema = "source struct<name:string>, weight double"
        weighted = sizes.join(
            docs.sparkSession.createDataFrame(weight_rows, schema), "source", "left"
        )
    weighted = materialize(weighted)
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    size_per_weight = epochs * float(total_size) / total_weight if total_weight else 0.0
    rate = F.col("weight") * size_per_weight / F.col("size")
    return weighted.select("source", rate.alias("rate")).filter("rate > 0")


def _build_poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as a `cumulative` array starting at `fewest` copies.

    Each table spans ten standard deviations on either side of the mean; the tails beyond that are
    below the resolution of the uniform draws. Each probability is computed as the previous one
    times rate / count, which avoids underflow at high rates.
    """
    rate = F.col("rate")
    margin = 10 * F.sqrt("rate") + 10
    counts = F.sequence(
        F.greatest(F.floor(rate - margin), F.lit(0)), F.ceil(rate + margin)
    )
    source_window = Window.partitionBy("source")
    cumulative_window = source_window.orderBy("count")
    log_ratio = F.when(F.col("count") > 0, F.log(rate / F.col("count"))).otherwise(0.0)
    return (
        rates.withColumn("count", F.explode(counts))
        .withColumn("mass", F.exp(F.sum(log_ratio).over(cumulative_window)))
        .withColumn(
            "up_to",
            F.sum("mass").over(cumulative_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "rate")
        .agg(
            F.min("count").alias("fewest"),
            F.sort_array(F.collect_list("up_to")).alias("cumulative"),
        )
    )


def _explode_range(first: Column, last: Column, step: int = 1) -> Column:
    """Explode the inclusive range `first` to `last`, producing no rows if `last` < `first`."""
    return F.explode(F.when(last >= first, F.sequence(first, last, F.lit(step))))
