import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aftermath.llm.queries import suffix_dedup
from aftermath.llm.repeats import remove_repeats
from aftermath.llm.suffix_radix import find_equal_suffixes
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, records, table_rows


def reference_remove_repeats(
    texts: list[str | None], depth: int
) -> list[tuple[list, bytes]]:
    """Return each text's repeated spans and remaining bytes by counting all `depth`-byte windows."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        c[i : i + depth] for c in contents for i in range(len(c) - depth + 1)
    )
    results = []
    for content in contents:
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - depth + 1):
            if window_counts[content[i : i + depth]] > 1:
                repeat_mask[i : i + depth] = b"x" * depth
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(byte for byte, masked in zip(content, repeat_mask) if not masked),
            )
        )
    return results


def collect_removal_results(df) -> list[tuple[list, bytes]]:
    return [
        ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for _, row in sorted(index_by_key(df, "doc_id").items())
    ]


@settings(deadline=None)
@given(st.text("ab\0", min_size=20, max_size=200), st.integers(1, 20))
def test_find_equal_suffixes_returns_repeated_windows_in_sorted_order(text, depth):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - depth + 1)
    offsets, is_group_start = find_equal_suffixes(data, starts, starts == 0, depth)
    window_counts = Counter(text[i : i + depth] for i in starts)
    repeated = sorted(
        window for window in window_counts.elements() if window_counts[window] > 1
    )
    assert [text[i : i + depth] for i in offsets] == repeated
    assert is_group_start.sum() == len(set(repeated))


@pytest.mark.parametrize(
    ("depth", "bucket_bytes"), [(200, 1 << 18), (200, 4000), (13, 200), (1, 64)]
)
def test_remove_repeats_matches_reference(spark, depth, bucket_bytes):
    rng = random.Random(0)
    passage = generate_text("passage", 90, "abcé")
    texts = [
        generate_text(seed, 20) + passage + generate_text(-seed, 20)
        for seed in range(1, 80)
    ]
    texts += [replace_words(generate_text("near", 300), seed, 3) for seed in range(10)]
    texts += ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(40)]
    texts += [
        "la " * 2000,
        "z" * 201,
        "y" * 200,
        generate_text(0, 40) * 2,
        generate_text("alone", 9000),
    ]
    result_df = remove_repeats(documents(spark, texts), depth, bucket_bytes)
    assert collect_removal_results(result_df) == reference_remove_repeats(texts, depth)


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    first, second, third = (generate_text(seed, 90)[:300] for seed in range(3))
    texts = [
        f"<{first[:200]}>",
        f"[{first[:200]}]",
        f"<{second[:199]}>",
        f"[{second[:199]}]",
    ]
    texts += [third[:150], third[150:], third]
    results = index_by_key(
        remove_repeats(documents(spark, texts).orderBy("doc_id").coalesce(1)), "doc_id"
    )
    assert [results[doc_id]["n_removed"] for doc_id in range(7)] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
    ]
    assert results[0]["kept"] == b"<>"


def test_handles_long_repetitive_text(spark):
    [row] = records(remove_repeats(documents(spark, ["<" + "ab" * 1_500_000 + ">"])))
    assert (row["kept"], row["spans"]) == (b"<>", [{"start": 1, "end": 3_000_001}])


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 300_000)
    duplicate_row = {"doc_id": None, "text": generate_text("twice")}
    rows = [None, "", f"{long_text}|{long_text[:500]}", duplicate_row, duplicate_row]
    rows += [{"doc_id": 2, "text": generate_text("same id")}]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    text_counts = Counter(
        row["kept"].decode() for row in records(remove_repeats(docs_df))
    )
    assert text_counts == {"": 4, f"{long_text[500:]}|": 1, generate_text("same id"): 1}
    assert not records(remove_repeats(documents(spark, [])))


def test_suffix_dedup_query_matches_reference(spark, small_dir):
    docs = table_rows(small_dir, "documents")
    results = index_by_key(suffix_dedup(spark, small_dir), "doc_id")
    for doc, (spans, remaining_bytes) in zip(
        docs, reference_remove_repeats([doc["text"] for doc in docs], 200)
    ):
        size = len(doc["text"].encode())
        expected = (doc["doc_id"], size, size - len(remaining_bytes), len(spans))
        assert (*results[doc["doc_id"]].values(),) == (
            *expected,
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
