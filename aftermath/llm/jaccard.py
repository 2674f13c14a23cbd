"""Similarity self-join of documents using the Jaccard similarity of their word shingles.

1. Compute a MinHash signature per document and collapse exact duplicates into one representative.
2. Use LSH banding to find candidates: representatives that match on a band of the signature.
3. Compare each candidate pair's signatures incrementally, pruning the pair once its posterior
   probability of reaching the threshold is below the tolerance (Satuluri and Parthasarathy, 2012).
4. Verify the remaining pairs against their full shingle sets.

Candidate pairs are never materialized as rows. Each bucket is assigned to its minimum id, the
leader, so similar texts are compared once rather than once per band. A leader's members are split
into bounded-size blocks, and each unit of work compares one pair of blocks (a tile). A group of
distinct but similar texts has a quadratic number of links, so counting them is quadratic too and is
distributed over as many tiles as needed. Clustering alone avoids that cost by skipping comparisons
between texts already known to be in the same cluster.

All operators in this module lowercase words and treat a text shorter than a shingle as one shingle.
Long texts are not truncated. Null or blank texts match nothing. Rows sharing a `doc_id` are treated
as one document, using the text with the lowest hash. Rows with a null `doc_id` are excluded from
matching. Other columns are ignored, and empty input produces an empty result.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aftermath.llm.batches import map_column
from aftermath.llm.components import component_roots
from aftermath.llm.frames import (
    unique_column_name,
    join_salted,
    collect_salts,
    checkpoint_and_cleanup,
    text_or_empty,
)
from aftermath.llm.shingles import (
    exact_similarity,
    compute_min_matches,
    minhash,
    prune_candidate_pairs,
    shingle_hashes,
)
from aftermath.plans.joins import prefilter_by_keys
from aftermath.plans.staging import measure, get_partition_count

_TILE = ("leader", "low_block", "high_block")


@dataclass(frozen=True)
class JoinSettings:
    """Similarity join settings. The defaults miss under 1 in 100,000 pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    bands: int = 32
    band_width: int = 5
    block_documents: int = 256
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 <= self.tolerance < 1 and 0 < self.bands <= 64
        ):
            raise ValueError(
                "Needs 0 < threshold <= 1, 0 <= tolerance < 1 and 1 to 64 bands."
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links`, `representative` and `n_rows` for each document.

    `n_links` counts the other documents at or above the threshold, including exact duplicates.
    `class_id` is the minimum id in the connected component, and `representative` is the minimum id
    with the same words. `n_rows` counts the input rows with this id. If `count_links` is false, the
    clusters are the same but `n_links` is omitted.
    """
    sketches = _compute_sketches(docs, settings)
    representatives = _select_representatives(sketches)
    assignments = _assign_blocks(_find_candidates(representatives, settings), settings)

    def compare_blocks(assignments: DataFrame) -> DataFrame:
        return _link_summaries(
            _build_tiles(docs, representatives, assignments), settings
        )

    if count_links:
        summaries = compare_blocks(assignments)
        link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
        components = link_counts.join(
            component_roots(summaries.drop("links")), "node", "left"
        )
    else:
        components = _find_roots_in_two_passes(
            assignments, compare_blocks, settings
        ).withColumn("links", F.lit(0))
    clusters = representatives.join(
        components, F.expr("node = representative"), "left"
    ).select("digest", "salts", "representative", "root", "copies", "links")
    documents = sketches.select("doc_id", "digest", "n_rows")
    result = join_salted(documents, clusters, ["digest"], "doc_id", "left").select(
        "doc_id",
        F.coalesce("root", "representative", "doc_id").alias("class_id"),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("representative", "doc_id").alias("representative"),
        "n_rows",
    )
    return result if count_links else result.drop("n_links")


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each similar pair of representatives once: `left_id` < `right_id`, `similarity`."""
    min_matches = _min_matches(settings)

    def list_links(tile: pa.Table) -> pa.Table:
        pairs, similarity = _find_tile_links(tile, settings, min_matches)
        ids = tile["representative"].to_numpy()[pairs]
        return pa.table(
            {"left_id": ids.min(1), "right_id": ids.max(1), "similarity": similarity}
        )

    representatives = _select_representatives(_compute_sketches(docs, settings))
    tiles = _build_tiles(
        docs,
        representatives,
        _assign_blocks(_find_candidates(representatives, settings), settings),
    )
    return tiles.applyInArrow(
        list_links, "left_id long, right_id long, similarity double"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one unchanged row per cluster, with the minimum id, plus all rows with a null id."""
    join_key = unique_column_name(docs, "crowded_id")
    duplicates = measure(
        checkpoint_and_cleanup(
            cluster_near_duplicates(docs, settings, count_links=False)
            .filter("doc_id != class_id OR n_rows > 1")
            .select(
                F.col("doc_id").alias(join_key),
                F.expr("doc_id = class_id").alias("stays"),
            )
        )
    )
    join_condition = F.col("doc_id") == F.col(join_key)
    unique_docs = docs.join(
        duplicates.ids(join_key).for_join(), join_condition, "left_anti"
    )
    repeated_ids = duplicates.rows.filter("stays").select(join_key)
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = F.min_by(F.struct("*"), F.xxhash64(text_or_empty())).alias("row")
    deduplicated = (
        docs.join(repeated_ids, join_condition, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _min_matches(settings: JoinSettings) -> dict[int, int]:
    signature_length = settings.bands * settings.band_width
    return compute_min_matches(settings.threshold, settings.tolerance, signature_length)


def _compute_sketches(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the shingle digest, shingle count and MinHash signature of each document."""

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        hashes, offsets = shingle_hashes(texts, settings.shingle_words)
        signatures = minhash(hashes, offsets, settings.bands * settings.band_width)
        return [
            pa.array(
                xxhash.xxh3_128_digest(hashes[start:end])
                for start, end in pairwise(offsets)
            ),
            pa.array(np.diff(offsets)),
            pa.array(signature.tobytes() for signature in signatures),
        ]

    schema = "digest binary, shingles long, signature binary"
    row_sketches = map_column(
        _texts(docs), F.col("text"), sketch_batch, schema, ["doc_id", "text_hash"]
    )
    sketch = F.min(F.struct("text_hash", "digest", "shingles", "signature")).alias(
        "sketch"
    )
    documents = row_sketches.groupBy("doc_id").agg(sketch, F.count("*").alias("n_rows"))
    return checkpoint_and_cleanup(documents.select("doc_id", "n_rows", "sketch.*"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )


def _select_representatives(sketches: DataFrame) -> DataFrame:
    member = F.struct(
        F.col("doc_id").alias("representative"), "text_hash", "shingles", "signature"
    )
    return checkpoint_and_cleanup(
        sketches.filter("shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(member).alias("first"),
            F.count("*").alias("copies"),
            collect_salts("doc_id"),
        )
        .select("digest", "copies", "salts", "first.*")
    )


def _find_candidates(representatives: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per candidate and leader, with a bitmask of the bands having that leader."""
    band_bytes = F.lit(2 * settings.band_width)
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    entries = representatives.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    ).select(
        "representative",
        "shingles",
        "band",
        F.xxhash64("band", band_values).alias("bucket"),
    )
    buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("representative").alias("leader"),
            F.count("*").alias("size"),
            collect_salts("representative"),
        )
        .filter("size > 1")
    )
    return checkpoint_and_cleanup(
        join_salted(entries, buckets, ["bucket"], "representative")
        .groupBy("leader", "representative", "shingles")
        .agg(F.bit_or(F.expr("shiftleft(1L, band)")).alias("led_bands"))
        .withColumn("is_insider", F.lit(False))
    )


def _assign_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each member a `block` and a range of blocks, `first` to `last`, to compare against.

    Members flagged `is_insider` go in separate, trailing blocks and are not compared to each other.
    """

    def count_blocks(condition: Column) -> Column:
        count = F.count_if(condition)
        shingles = F.sum(F.when(condition, F.col("shingles")))
        blocks_needed = F.greatest(
            count / settings.block_documents, shingles / settings.block_shingles
        )
        return F.least(F.ceil(blocks_needed), count)

    is_insider = F.col("is_insider")
    outer = F.col("outer")
    inner = F.col("inner")
    groups = members.groupBy("leader").agg(
        count_blocks(~is_insider).alias("outer"),
        count_blocks(is_insider).alias("inner"),
        collect_salts("representative"),
    )
    member_hash = F.xxhash64("leader", "representative")
    return join_salted(
        members, groups.filter(outer > 0), ["leader"], "representative"
    ).select(
        *members.columns,
        F.when(is_insider, outer + F.pmod(member_hash, inner))
        .otherwise(F.pmod(member_hash, outer))
        .alias("block"),
        F.lit(0).alias("first"),
        (F.when(is_insider, outer).otherwise(outer + inner) - 1).alias("last"),
    )


def _find_roots_in_two_passes(
    assignments: DataFrame,
    compare_blocks: Callable[[DataFrame], DataFrame],
    settings: JoinSettings,
) -> DataFrame:
    """Find the same component roots as an exhaustive comparison while skipping most tiles.

    The first pass compares each block only with itself and adjacent blocks, which connects nearly
    all of a large group of similar texts. The second pass flags the members of each group's largest
    cluster as `is_insider` and skips comparisons among them.
    """
    assignments = checkpoint_and_cleanup(assignments)
    adjacent_range = {
        "first": F.expr("greatest(0, block - 1)"),
        "last": F.expr("least(last, block + 1)"),
    }
    roots = component_roots(
        compare_blocks(assignments.withColumns(adjacent_range)).drop("links")
    )
    pending = assignments.filter("last > 1").drop("block", "first", "last")
    if not pending.count():
        return roots

    members = checkpoint_and_cleanup(
        pending.join(roots, F.expr("node = representative"), "left")
        .withColumn("root", F.coalesce("root", "representative"))
        .drop("node")
    )
    largest_clusters = (
        members.groupBy("leader", "root")
        .agg(F.count("*").alias("size"), collect_salts("representative"))
        .groupBy("leader")
        .agg(
            F.expr("max(struct(size, root)).root AS largest"),
            F.bit_or("salts").alias("salts"),
        )
    )
    flagged = join_salted(
        members, largest_clusters, ["leader"], "representative"
    ).withColumn("is_insider", F.col("root") == F.col("largest"))
    remaining_links = compare_blocks(
        _assign_blocks(checkpoint_and_cleanup(flagged), settings)
    ).drop("links")
    return component_roots(remaining_links.union(roots))


def _build_tiles(
    docs: DataFrame, representatives: DataFrame, assignments: DataFrame
) -> GroupedData:
    """Replicate each candidate, with its text and signature, to every tile that has its block."""
    assignment = F.struct("leader", "led_bands", "block", "first", "last")
    by_representative = assignments.groupBy("representative").agg(
        F.collect_list(assignment).alias("seats")
    )
    candidates = measure(checkpoint_and_cleanup(by_representative))
    join_keys = ["representative", "text_hash"]
    texts = prefilter_by_keys(
        _texts(docs).withColumnRenamed("doc_id", "representative"),
        candidates.ids("representative"),
    )
    return (
        candidates.rows.join(representatives.hint("merge"), "representative")
        .join(texts.dropDuplicates(join_keys).hint("merge"), join_keys)
        .select("representative", "copies", "signature", "text", F.inline("seats"))
        .withColumn("partner", F.explode(F.sequence("first", "last")))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("first", "last", "partner")
        .repartition(get_partition_count(docs.sparkSession), *_TILE)
        .groupBy(*_TILE)
    )


def _link_summaries(tiles: GroupedData, settings: JoinSettings) -> DataFrame:
    """For each tile and linked `node`, count `links` and find the minimum connected id, `other`."""
    min_matches = _min_matches(settings)

    def summarize_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("representative")
        pairs, _ = _find_tile_links(tile, settings, min_matches)
        ids = tile["representative"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        np.add.at(link_counts, pairs.ravel(), copies[pairs[:, ::-1]].ravel())
        is_linked = link_counts > 0
        roots = _find_local_roots(len(tile), pairs)
        return pa.table(
            {
                "node": ids[is_linked],
                "other": ids[roots[is_linked]],
                "links": link_counts[is_linked],
            }
        )

    return checkpoint_and_cleanup(
        tiles.applyInArrow(summarize_tile, "node long, other long, links long")
    )


def _find_tile_links(
    tile: pa.Table, settings: JoinSettings, min_matches: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's row index pairs that meet the threshold, and their similarities."""
    signature_bytes = b"".join(tile["signature"].to_pylist())
    signatures = np.frombuffer(signature_bytes, np.uint16).reshape(len(tile), -1)
    band_values = np.frombuffer(signature_bytes, f"S{2 * settings.band_width}").reshape(
        len(tile), -1
    )
    buckets = np.unique(band_values, return_inverse=True)[1]

    block, low, high = (
        tile[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    left_rows = np.flatnonzero(block == low)
    right_rows = np.flatnonzero(block == high)
    collisions = buckets[left_rows, None] == buckets[right_rows]
    # Assign each pair to the leader of its first colliding band so it is evaluated only once.
    is_assigned = (
        tile["led_bands"].to_numpy()[left_rows, None] >> collisions.argmax(axis=2) & 1
        == 1
    )
    is_candidate = collisions.any(axis=2) & is_assigned
    left, right = np.nonzero(
        np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate
    )

    pairs = prune_candidate_pairs(
        signatures, np.column_stack([left_rows[left], right_rows[right]]), min_matches
    )
    similarity = exact_similarity(
        tile["text"].combine_chunks(), pairs, settings.shingle_words
    )
    is_link = similarity >= settings.threshold
    return pairs[is_link], similarity[is_link]


def _find_local_roots(count: int, pairs: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component within a tile."""
    roots = np.arange(count)
    while len(pairs := pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]):
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=1), pair_roots.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
