"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Finding repeated substrings of a given length only requires sorting suffixes to that depth. The
groups that are still equal at that depth are exactly the repeats. Passes run from the most to the
least significant digit, and singleton buckets need no further passes.

- The first pass is a shuffle. Its digit is a minimiser of the suffix's leading bytes rather than a
  prefix, so adjacent suffixes share it and are shuffled as one run instead of one row each. Bytes
  are fetched only for runs in non-singleton buckets.
- The remaining passes compare eight bytes each within a task. Only these passes determine equality.
- A bucket too large for one task is sorted in parts. Each part emits its repeats and one
  representative suffix per group. The representatives are repartitioned by a more selective digit
  until no bucket needs splitting.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftermath.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_bounds,
    run_start_mask,
)
from aftermath.llm.frames import (
    document_key,
    join_salted,
    collect_salts,
    checkpoint_and_cleanup,
    text_or_empty,
)
from aftermath.llm.suffix_radix import find_equal_suffixes, leading_digits
from aftermath.plans.staging import get_partition_count

# A chunk is a contiguous range of a document's `bytes`, starting at `offset`.
_CHUNK_KEY_COLUMNS = ["doc", "variant", "offset"]
_CHUNK_KEY_SCHEMA = "doc long, variant int, offset int"
_SCAN_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 17


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Returns one row per input row with `doc_id`, the UTF-8 length `n_bytes`, `n_removed`, the
    maximal removed `spans` (`start` and exclusive `end`) and the `kept` bytes, which may split a
    multi-byte character. All occurrences are removed, including the first. Occurrences may be in
    the same text and may overlap, but never cross document boundaries. `bucket_bytes` affects only
    how the work is partitioned.

    Null text is treated as empty, and long texts are not truncated. Each row is a separate document
    regardless of `doc_id`, so duplicate rows count as repeats. Other columns are ignored, and empty
    input returns an empty result.
    """
    if min_bytes < 1 or bucket_bytes < 8 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and bucket_bytes at least 8 times as much."
        )
    texts = docs.select(
        "doc_id", *document_key(), text_or_empty().cast("binary").alias("bytes")
    )
    chunks = texts.select("doc", "variant", F.lit(0).alias("offset"), "bytes")
    repeats_by_level = []
    for level in count():
        spans = _sort_suffixes(chunks, min_bytes, bucket_bytes, level)
        repeats_by_level.append(spans.filter("bytes IS NULL"))
        chunks = spans.filter("bytes IS NOT NULL").drop("end")
        if not chunks.count():
            return _remove_repeated_spans(
                texts, reduce(DataFrame.union, repeats_by_level)
            )


def _sort_suffixes(
    chunks: DataFrame, depth: int, bucket_bytes: int, level: int
) -> DataFrame:
    """Return spans from `offset` to `end`. `bytes` is null if repeated and set if unresolved."""
    gram = max(1, (depth // 3, depth * 4 // 5, depth)[min(level, 2)])
    runs = checkpoint_and_cleanup(
        chunks.mapInArrow(
            partial(_find_runs, depth=depth, gram=gram, seed=level),
            f"{_CHUNK_KEY_SCHEMA}, digit long, start int, length int, anchors int",
        )
    )
    buckets = (
        runs.groupBy("digit")
        .agg(
            F.sum("anchors").alias("anchors"),
            F.least(F.ceil(F.sum("length") / bucket_bytes), F.count("*")).alias(
                "parts"
            ),
            collect_salts("doc"),
        )
        .filter("anchors > 1")
        .drop("anchors")
    )
    candidate_runs = checkpoint_and_cleanup(
        join_salted(runs, buckets, ["digit"], "doc")
        .groupBy(*_CHUNK_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("digit", "parts", "start", "length")).alias("runs"))
    )
    sorted_runs = (
        chunks.join(candidate_runs.hint("shuffle_hash"), _CHUNK_KEY_COLUMNS)
        .select(*_CHUNK_KEY_COLUMNS, "bytes", F.inline("runs"))
        .withColumn("bytes", F.substring("bytes", F.col("start") + 1, F.col("length")))
        .withColumn("offset", F.col("offset") + F.col("start"))
        .withColumn(
            "part", F.pmod(F.xxhash64(*_CHUNK_KEY_COLUMNS, F.lit(level)), "parts")
        )
        .select(
            *_CHUNK_KEY_COLUMNS,
            "digit",
            "part",
            (F.col("parts") > 1).alias("is_partial"),
            "bytes",
        )
        .repartition(get_partition_count(chunks.sparkSession), "digit", "part")
        .sortWithinPartitions("digit", "part")
    )
    schema = f"{_CHUNK_KEY_SCHEMA}, end int, bytes binary"
    return checkpoint_and_cleanup(
        sorted_runs.mapInArrow(partial(_sort_buckets, depth=depth), schema)
    )


def _find_runs(
    batches: Iterator[pa.RecordBatch], depth: int, gram: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of adjacent suffixes that share a leading digit, with their `length` in bytes.

    `anchors` counts the minimiser positions in a run. Equal suffixes have their minimisers at
    different positions, so a bucket with a single anchor cannot contain a repeat.
    """
    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        bases = range(0, len(data) - depth + 1, _SCAN_BATCH_SIZE)
        if not bases:
            continue
        runs = [
            _find_runs_in_slice(base, data, offsets, depth, gram, seed)
            for base in bases
        ]
        rows, digits, starts, ends, anchor_counts = np.concatenate(runs, axis=1)
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in _CHUNK_KEY_COLUMNS}
            | {
                "digit": digits,
                "start": np.int32(starts - offsets[rows]),
                "length": np.int32(ends - starts + depth - 1),
                "anchors": np.int32(anchor_counts),
            }
        )


def _find_runs_in_slice(
    base: int, data: np.ndarray, offsets: np.ndarray, depth: int, gram: int, seed: int
) -> np.ndarray:
    """Find runs in a bounded slice of suffixes, which caps run length even for repetitive text."""
    window = data[base : base + _SCAN_BATCH_SIZE + depth - 1]
    digits, anchors = leading_digits(window, depth, gram, seed)
    is_run_start = run_start_mask(anchors)
    first_row, last_row = offsets.searchsorted([base, base + len(digits)])
    is_run_start[offsets[first_row:last_row] - base] = True

    starts = base + np.flatnonzero(is_run_start)
    rows = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], base + len(digits)), offsets[rows + 1] - depth + 1
    )
    rows, starts, ends = np.stack([rows, starts, ends])[:, ends > starts]

    digits = digits[starts - base]
    bounds = np.append(np.flatnonzero(run_start_mask(rows, digits)), len(rows))
    first, last = bounds[:-1], bounds[1:] - 1
    return np.stack(
        [rows[first], digits[first], starts[first], ends[last], np.diff(bounds)]
    )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch, is_bucket_start in _rebatch_by_bucket(batches):
        data, offsets = flatten_bytes(batch["bytes"])
        suffix_counts = np.maximum(np.diff(offsets) - depth + 1, 0)
        suffixes = concat_ranges(offsets[:-1], suffix_counts)
        bucket_ids = np.repeat(np.cumsum(is_bucket_start), suffix_counts)
        repeated, is_group_start = find_equal_suffixes(
            data, suffixes, run_start_mask(bucket_ids), depth
        )

        is_selected = np.zeros(len(data), bool)
        is_selected[repeated] = True
        yield _build_spans(batch, is_selected, depth, with_bytes=False)
        is_partial = batch["is_partial"].to_numpy(zero_copy_only=False)
        if is_partial.any():
            is_selected[suffixes] = np.repeat(is_partial, suffix_counts)
            is_selected[repeated[~is_group_start]] = False
            yield _build_spans(batch, is_selected, depth, with_bytes=True)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted rows in small batches of whole buckets, each with a mask of bucket starts."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending[0], batch])
        is_start = run_start_mask(batch["digit"].to_numpy(), batch["part"].to_numpy())
        bucket_bounds = np.append(np.flatnonzero(is_start), len(batch))
        sizes = np.diff(
            lengths_to_offsets(pc.binary_length(batch["bytes"]).to_numpy())[
                bucket_bounds
            ]
        )
        splits = bucket_bounds[slice_bounds(sizes, _SORT_BATCH_SIZE)]
        *complete, pending = [
            (batch[start:end], is_start[start:end]) for start, end in pairwise(splits)
        ]
        yield from complete
    if pending is not None:
        yield pending


def _build_spans(
    batch: pa.RecordBatch, is_selected: np.ndarray, depth: int, with_bytes: bool
) -> pa.RecordBatch:
    """Return the document span covered by each run of selected suffixes, to `depth` bytes."""
    data, offsets = flatten_bytes(batch["bytes"])
    is_boundary = np.append(run_start_mask(is_selected), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    run_mask = is_selected[bounds[:-1]]
    starts = bounds[:-1][run_mask]
    ends = bounds[1:][run_mask] + depth - 1
    rows = offsets.searchsorted(starts, "right") - 1
    shift = batch["offset"].to_numpy()[rows] - offsets[rows]
    content = [
        bytes(data[start:end]) if with_bytes else None
        for start, end in zip(starts, ends)
    ]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(rows),
            "variant": batch["variant"].take(rows),
            "offset": np.int32(starts + shift),
            "end": np.int32(ends + shift),
            "bytes": pa.array(content, pa.binary()),
        }
    )


def _remove_repeated_spans(texts: DataFrame, repeated_spans: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_set(F.array("offset", "end"))).alias(
        "stretches"
    )
    spans_by_doc = repeated_spans.groupBy("doc", "variant").agg(sorted_spans)
    schema = "doc_id long, n_bytes long, spans array<struct<start:int, end:int>>, kept binary"
    return (
        texts.join(spans_by_doc.hint("shuffle_hash"), ["doc", "variant"], "left")
        .select(F.col("doc_id").cast("long"), "bytes", "stretches")
        .mapInArrow(_remove_spans_in_batches, schema)
        .withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept"))
    )


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in batches:
        sizes = pc.binary_length(batch["bytes"]).to_numpy()
        for start, end in pairwise(slice_bounds(sizes, 1 << 20)):
            sub_batch = batch[start:end]
            spans = [
                _merge_spans(ranges or [])
                for ranges in sub_batch["stretches"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "n_bytes": np.int64(sizes[start:end]),
                    "spans": pa.array(spans, span_type),
                    "kept": pa.array(
                        map(_remove_spans, sub_batch["bytes"].to_pylist(), spans),
                        pa.binary(),
                    ),
                }
            )


def _merge_spans(sorted_spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(content: bytes, spans: list[tuple[int, int]]) -> bytes:
    gaps = pairwise([(0, 0), *spans, (len(content), len(content))])
    return b"".join(
        content[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
    )
