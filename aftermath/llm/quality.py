"""Quality rules with adaptive thresholds per language and source, using only built-in functions.

Signal distributions vary by group: German words are longer than English ones, and programming sites
use more symbols. Each signal's quartiles are therefore estimated from KLL sketches per language and
source, and a document fails a rule if it is an outlier by interquartile range (IQR). Unlike a fixed
quantile cutoff, this drops nothing from a group that contains only good documents.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.functions.binding import let
from aftermath.llm.frames import (
    unique_column_name,
    checkpoint_and_cleanup,
    text_or_empty,
)
from aftermath.plans.joins import lookup_join, salt_by
from aftermath.plans.staging import materialize_with_size, with_columns_evaluated_once

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_REPEAT_WINDOW = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A quality rule on a ratio of two counts. `least_spread` is a floor for a near-zero IQR."""

    name: str
    count: str
    per: str
    least_spread: float
    has_lower_limit: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.count, self.per).cast("float")

    def holds(self, limits: Column) -> Column:
        return self.signal().between(limits["low"], limits["high"])


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.5, has_lower_limit=True),
    Rule("symbols", "n_symbols", "n_words", 0.025),
    Rule("non_letters", "n_non_letters", "word_chars", 0.04),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.08),
)


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source`, `text_hash` and the counts used by the rules.

    Words are delimited by ASCII whitespace, and blank lines are ignored. `n_dup_lines` counts lines
    that duplicate an earlier line. `n_repeat_words` counts words covered by a trigram that occurs
    more than once in the text. All counts are 0 for null or empty text.
    """
    text = F.col("text")
    texts = docs.select("doc_id", "lang", "source", text_or_empty().alias("text"))
    tokenized_cols = {
        "words": F.regexp_extract_all(text, F.lit(_WORD), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
    }
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_non_letters": F.regexp_count(text, F.lit(_NON_LETTER)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return with_columns_evaluated_once(texts, tokenized_cols).select(
        "doc_id",
        "lang",
        "source",
        F.xxhash64(text).alias("text_hash"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = 4.0,
    min_group_size: int = 30,
    sketch_size: int = 1024,
) -> DataFrame:
    """Return the output of `compute_text_signals` plus `base_failed`, `failed_rules` and `kept`.

    A document fails the base checks if it has under 50 words or more than half are repeated.
    Thresholds are computed from the remaining documents, at `iqr_multiplier` times the IQR beyond
    the quartiles. A (language, source) group with fewer than `min_group_size` such documents falls
    back to the merged sketches of its language, then of the corpus. Thresholds are inclusive. Above
    `sketch_size` documents, quartiles are approximate and may vary slightly between runs.

    A null language or source is treated as a distinct value. Null or empty texts fail the base
    checks, and long texts are not truncated. Duplicate rows are each counted and evaluated,
    regardless of `doc_id`. Other columns are ignored, and empty input produces an empty result.
    """
    signals = checkpoint_and_cleanup(compute_text_signals(docs))
    # Wrap the join keys in a struct for null-safe equality.
    keyed_signals = signals.withColumn("group", F.struct("lang", "source"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    thresholds = _compute_thresholds(
        keyed_signals.filter(~base_failed), iqr_multiplier, min_group_size, sketch_size
    )
    salt = salt_by(signals, "doc_id", "text_hash")
    failed_rules = [
        F.when(~rule.holds(F.col("limits")[rule.name]), rule.name) for rule in RULES
    ]
    return (
        lookup_join(keyed_signals, materialize_with_size(thresholds), ["group"], salt)
        .select(
            *signals.columns,
            F.array_compact(F.array(*failed_rules)).alias("failed_rules"),
        )
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & (F.size("failed_rules") == 0))
    )


def filter_by_quality(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of `docs`, unchanged, that `evaluate_quality` marked as `kept`."""
    join_key = unique_column_name(docs, "good_row")
    key_cols = ("doc_id", "lang", "source")
    passing_keys = quality_results.filter("kept").select(
        F.struct(*key_cols, "text_hash").alias(join_key)
    )
    doc_key = F.struct(*key_cols, F.xxhash64(text_or_empty()).alias("text_hash"))
    return docs.join(passing_keys, doc_key == F.col(join_key), "left_semi")


def _compute_thresholds(
    signals: DataFrame, iqr_multiplier: float, min_group_size: int, sketch_size: int
) -> DataFrame:
    """Compute the `limits` of every rule for each `group`."""
    sketch_aggs = [
        F.kll_sketch_agg_float(rule.signal(), sketch_size).alias(rule.name)
        for rule in RULES
    ]
    merge_aggs = [
        F.kll_merge_agg_float(rule.name, sketch_size).alias(rule.name) for rule in RULES
    ]
    merge_aggs.append(F.sum("size").alias("size"))
    groups = checkpoint_and_cleanup(
        signals.groupBy("group", F.struct("lang").alias("language")).agg(
            *sketch_aggs, F.count("*").alias("size")
        )
    )
    languages = checkpoint_and_cleanup(groups.groupBy("language").agg(*merge_aggs))

    limits = F.struct(
        *[_rule_limits(rule, iqr_multiplier).alias(rule.name) for rule in RULES]
    )
    group_limits = F.when(F.col("size") >= min_group_size, limits)
    corpus_limits = (
        languages.agg(*merge_aggs).select(F.when(F.col("size") > 0, limits)).scalar()
    )
    fallbacks = languages.select(
        "language", F.coalesce(group_limits, corpus_limits).alias("fallback")
    )
    return lookup_join(
        groups, materialize_with_size(fallbacks), ["language"], F.hash("group")
    ).select("group", F.coalesce(group_limits, "fallback").alias("limits"))


def _rule_limits(rule: Rule, iqr_multiplier: float) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_float(rule.name, F.lit(q)) for q in (0.25, 0.75)
    )
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
    lower_limit = q1 - margin if rule.has_lower_limit else F.lit(0.0)
    return F.struct(lower_limit.alias("low"), (q3 + margin).alias("high"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. Integers sort much faster than strings, so n-grams are
    first sorted by hash, and only those with matching hashes are then compared word for word.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def encode_ngram(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def decode_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    last_start = F.size(words) - _REPEAT_WINDOW
    packed_keys = F.transform(F.sequence(F.lit(0), last_start), encode_ngram)
    candidates = _find_duplicates(
        packed_keys, lambda packed_key: F.shiftright(packed_key, 32)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        duplicates["start"], lambda pos: F.sequence(pos, pos + (_REPEAT_WINDOW - 1))
    )
    return F.when(
        last_start > 0, F.size(F.array_distinct(F.flatten(covered_positions)))
    ).otherwise(0)


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a non-unique key. Sorting the items must also sort their keys."""

    def select_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, pos: Column) -> Column:
            prev_key = key(F.get(sorted_items, pos - 1))
            next_key = key(F.get(sorted_items, pos + 1))
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), select_duplicates)
