"""I-Match fingerprints with randomised lexicons (Kolcz et al., 2004). Built-in functions only.

The lexicon excludes very common terms, which are uninformative, and very rare ones, which are
mostly noise. The first part of a fingerprint hashes the text's sorted distinct lexicon terms, so
edits to other terms do not affect it. The remaining parts hash the terms in each of several random
lexicon subsets, so editing a lexicon term changes only some parts.

Each subset is 10% smaller than the previous one. Large subsets distinguish short texts, while small
subsets still match after heavy edits to a long text.
"""

import math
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
from aftermath.plans.staging import Sized, measure

_TERM = r"[\p{L}\p{M}\p{N}]+"
_SUBSET_COUNT = 48
_SUBSET_SHRINKAGE = 0.9
# Texts with fewer lexicon terms fall back to using all their terms, to avoid false matches.
_MIN_TERMS = 5
_TERMS_PER_BUCKET = 4


@dataclass(frozen=True)
class Lexicon:
    """The terms used for fingerprinting, stored as 64-bit hashes in the `term` column."""

    terms: Sized


def build_lexicon(
    docs: DataFrame, min_idf: float = 3.0, max_idf: float = 8.0
) -> Lexicon:
    """Build a lexicon of terms whose inverse document frequency is in [`min_idf`, `max_idf`].

    IDF is ln(document count / document frequency), and a term is a lower-cased run of letters and
    digits. Every row counts as a document, including duplicates and rows with null or empty text.
    Text is never truncated, and other columns are ignored. Empty input gives an empty lexicon.

    The lexicon size is bounded regardless of corpus size: at most e ** `max_idf` times the mean
    number of terms per document.
    """
    idf = F.log(F.lit(docs.count()) / F.col("count"))
    frequencies = (
        docs.select(F.explode(_hash_terms(text_or_empty())).alias("term"))
        .groupBy("term")
        .count()
    )
    return Lexicon(
        measure(
            checkpoint_and_cleanup(
                frequencies.filter(idf.between(min_idf, max_idf)).select("term")
            )
        )
    )


def with_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of `text_col`, keeping all rows and columns.

    A fingerprint consists of colon-separated hexadecimal parts. A part is empty if the text has no
    terms in that subset. The fingerprint depends only on the full text and the lexicon. All texts
    without terms, including null, share the same fingerprint.
    """
    terms = _hash_terms(text_or_empty(text_col))
    if lexicon.terms.fits_broadcast:
        buckets, bucket_count = _bucket_lexicon(lexicon.terms)
        lexicon_col = unique_column_name(df, "lexicon")

        def is_known(term: Column) -> Column:
            return F.array_contains(
                F.get(lexicon_col, _bucket_index(term, bucket_count)), term
            )

        fingerprint = let(
            terms,
            lambda all_terms: _compute_fingerprint(
                F.filter(all_terms, is_known), all_terms
            ),
        )
        return (
            df.withColumn(lexicon_col, buckets)
            .withColumn(output_col, fingerprint)
            .drop(lexicon_col)
        )

    join_key = unique_column_name(df, "text_digest")
    known_terms_col = unique_column_name(df, "known_terms")
    keyed_df = df.withColumn(join_key, F.unhex(F.md5(text_or_empty(text_col))))
    salt = salt_by(df, join_key)
    term_lookup = lexicon.terms.part("term", F.lit(True).alias("is_known"))
    known_terms = (
        lookup_join(
            keyed_df.select(join_key, F.explode(terms).alias("term")),
            term_lookup,
            ["term"],
            salt,
        )
        .filter("is_known")
        .groupBy(join_key)
        .agg(F.collect_set("term").alias(known_terms_col))
    )
    joined_df = lookup_join(
        keyed_df, measure(checkpoint_and_cleanup(known_terms)), [join_key]
    )
    return joined_df.withColumn(
        output_col, _compute_fingerprint(F.col(known_terms_col), terms)
    ).drop(join_key, known_terms_col)


def fingerprint_similarity(fingerprint_a: Column, fingerprint_b: Column) -> Column:
    """Return the fraction of matching parts, ignoring those empty in both. Nulls propagate."""
    part_matches = F.zip_with(
        F.split(fingerprint_a, ":"),
        F.split(fingerprint_b, ":"),
        lambda left, right: F.when((left != "") | (right != ""), left == right),
    )
    return let(
        F.array_compact(part_matches),
        lambda matches: F.array_size(F.array_remove(matches, False))
        / F.array_size(matches),
    )


def _hash_terms(text: Column) -> Column:
    terms = F.regexp_extract_all(F.lower(text), F.lit(_TERM), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _bucket_lexicon(terms: Sized) -> tuple[Column, int]:
    """Return the lexicon's hash buckets as a scalar subquery, along with the bucket count."""
    bucket_count = terms.count // _TERMS_PER_BUCKET + 1
    buckets = (
        terms.rows.select(
            _bucket_index(F.col("term"), bucket_count).alias("id"), "term"
        )
        .unionByName(
            terms.rows.sparkSession.range(bucket_count), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.collect_list("term").alias("terms"))
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("id", "terms")))
    return buckets.agg(sorted_buckets["terms"]).scalar(), bucket_count


def _bucket_index(term: Column, bucket_count: int) -> Column:
    return F.pmod(term, F.lit(bucket_count)).cast("int")


def _compute_fingerprint(known_terms: Column, all_terms: Column) -> Column:
    def join_parts(terms: Column) -> Column:
        subset_ids = F.transform(terms, _subset_index)
        parts = let(subset_ids, lambda ids: _subset_hashes(terms, ids))
        return F.lower(F.concat_ws(":", F.hex(F.xxhash64(terms)), parts))

    selected_terms = let(
        known_terms,
        lambda terms: F.when(F.size(terms) >= _MIN_TERMS, terms).otherwise(all_terms),
    )
    return let(F.sort_array(selected_terms), join_parts)


def _subset_index(term: Column) -> Column:
    """Assign a term to a pseudo-random subset by hash range. Subset 0 has the highest hashes."""
    scaled_hash = F.greatest(term / 2.0**64 + 0.5, F.lit(2.0**-64))
    index = F.floor(F.log(scaled_hash) / math.log(_SUBSET_SHRINKAGE))
    return F.least(index, F.lit(_SUBSET_COUNT - 1)).cast("int")


def _subset_hashes(terms: Column, subset_ids: Column) -> Column:
    """Return one hash per subset. `terms` must be sorted so that each subset is contiguous."""

    def hash_by_subset(bounds: Column) -> Column:
        def build_entry(start: Column, index: Column) -> Column:
            digest = F.xxhash64(F.slice(terms, start + 1, bounds[index + 1] - start))
            return F.struct(subset_ids[start], F.hex(F.shiftrightunsigned(digest, 32)))

        return F.map_from_entries(
            F.transform(F.array_remove(bounds, F.size(terms)), build_entry)
        )

    def to_dense_array(hashes: Column) -> Column:
        all_ids = F.sequence(F.lit(0), F.lit(_SUBSET_COUNT - 1))
        return F.transform(
            all_ids, lambda subset_id: F.coalesce(hashes[subset_id], F.lit(""))
        )

    subset_bounds = F.filter(
        F.sequence(F.lit(0), F.size(terms)),
        lambda index: ~F.get(subset_ids, index).eqNullSafe(
            F.get(subset_ids, index - 1)
        ),
    )
    return let(let(subset_bounds, hash_by_subset), to_dense_array)
