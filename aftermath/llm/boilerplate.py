"""Cross-site line deduplication: lines that occur on many distinct sites are boilerplate.

Each task builds a HyperLogLog sketch of the sites per line hash, and the aggregation merges the
sketches, so the cost per line is independent of its frequency. Exact distinct counts are computed
only for lines whose estimate is within the error margin of the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.binding import let
from aftermath.llm.frames import (
    document_key,
    unique_column_name,
    join_salted,
    collect_salts,
    checkpoint_and_cleanup,
    text_or_empty,
)

_LINE_KEY_COLUMNS = ("line_hash", "line_check")
# Characters trimmed from both ends of a line before comparison.
_PADDING = " \t\r"
_STANDARD_ERROR_MARGIN = 6


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = 5,
    precision: int = 10,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct sites.

    Returns all input rows and columns, and adds or replaces `n_lines_removed`. Lines are split on
    line feeds and compared in full after trimming spaces, tabs and carriage returns. Each
    HyperLogLog sketch has 2 ** `precision` registers.

    By default, a widely syndicated article is removed from all its copies. With `spare_originals`,
    a document that is more than half boilerplate by bytes keeps the boilerplate lines that do not
    occur in any document with a lower id.

    Blank lines are always kept, as are lines on fewer than `min_sites` sites, however frequent.
    Null sites are not counted, but their documents are still cleaned. Null text stays null, and
    text with all its lines removed becomes empty. Duplicate rows and rows with a duplicate or null
    `doc_id` are cleaned independently. Empty input gives an empty result.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1.")
    lines = checkpoint_and_cleanup(
        _hash_lines(docs, F.col(site) if isinstance(site, str) else site)
    )
    doc_col, variant_col, removed_col = (
        unique_column_name(docs, name) for name in ("doc", "variant", "removed")
    )
    removals = (
        join_salted(
            lines,
            _find_boilerplate_lines(lines, min_sites, precision),
            _LINE_KEY_COLUMNS,
            "doc",
        )
        .groupBy("doc", "variant")
        .agg(_lines_to_remove(spare_originals))
        .toDF(doc_col, variant_col, removed_col)
    )
    doc_key, variant_key = document_key()
    join_condition = (doc_key == F.col(doc_col)) & (variant_key == F.col(variant_col))
    cleaned_text = F.when(F.isnull(removed_col), F.col("text")).otherwise(
        _remove_lines(F.col(removed_col))
    )
    return (
        docs.join(
            checkpoint_and_cleanup(removals).hint("shuffle_hash"),
            join_condition,
            "left",
        )
        .withColumn("text", cleaned_text)
        .withColumn(
            "n_lines_removed", F.zeroifnull(F.array_size(removed_col)).cast("long")
        )
        .drop(doc_col, variant_col, removed_col)
    )


def _hash_lines(docs: DataFrame, site: Column) -> DataFrame:
    """Return each non-blank line's position, site, 96-bit hash, byte size and document size."""
    line = F.btrim("line", F.lit(_PADDING))
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    text_bytes = F.octet_length("text").alias("text_bytes")
    return (
        docs.select(
            *document_key(),
            site.cast("string").alias("site"),
            text_or_empty().alias("text")
        )
        .select("doc", "variant", "site", text_bytes, numbered_lines)
        .filter(line != "")
        .withColumns({"line_hash": F.xxhash64(line), "line_check": F.hash(line)})
        .withColumn("line_bytes", F.octet_length("line"))
        .drop("line")
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return the line hashes found on at least `min_sites` sites, each with its `first_doc`."""
    doc_aggs = F.min("doc").alias("first_doc"), collect_salts("doc")
    margin = 1 + min_sites * _STANDARD_ERROR_MARGIN * 1.04 / math.sqrt(2**precision)
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("site"), F.xxhash64("site")), precision
    )
    candidates = checkpoint_and_cleanup(
        lines.groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.hll_sketch_estimate(sketch).alias("estimate"), *doc_aggs)
        .filter(F.col("estimate") >= min_sites - margin)
    )
    exceeds_margin = F.col("estimate") > min_sites + margin
    confirmed = (
        join_salted(lines, candidates.filter(~exceeds_margin), _LINE_KEY_COLUMNS, "doc")
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.count_distinct("site").alias("sites"), *doc_aggs)
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(exceeds_margin)
        .drop("estimate")
        .unionByName(confirmed.drop("sites"))
    )


def _lines_to_remove(spare_originals: bool) -> Column:
    """Build the aggregate that collects the boilerplate line numbers to remove from a document."""
    if not spare_originals:
        return F.collect_set("line_no")
    is_original = (F.col("doc") == F.col("first_doc")).alias("is_original")
    # Collect a set so that duplicate rows do not double-count their bytes.
    lines = F.collect_set(F.struct("line_no", "line_bytes", is_original))
    total_bytes = F.aggregate(
        lines, F.lit(0), lambda acc, line: acc + line["line_bytes"]
    )
    copied_lines = F.filter(lines, lambda line: ~line["is_original"])
    return F.when(total_bytes > F.max("text_bytes") / 2, copied_lines).otherwise(lines)[
        "line_no"
    ]


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
        )

    return let(F.split(text_or_empty(), "\n"), join_remaining_lines)
