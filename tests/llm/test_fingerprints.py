import math
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from aftermath.llm.fingerprints import (
    build_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from aftermath.llm.queries import read_documents
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import (
    LARGE_TABLE_SETTINGS,
    make_dataframe,
    get_physical_plan,
    records,
    settings,
    table_rows,
)

SPARK_HASH_SEED = 42


def extract_term_hashes(text: str) -> set[int]:
    terms = re.findall(r"[^\W_]+", text.lower())
    digests = (xxhash.xxh64_digest(term, SPARK_HASH_SEED) for term in terms)
    return {int.from_bytes(digest, signed=True) for digest in digests}


def hash_terms(terms: list[int]) -> int:
    hash_value = SPARK_HASH_SEED
    for term in sorted(terms):
        hash_value = xxhash.xxh64_intdigest(
            term.to_bytes(8, "little", signed=True), hash_value
        )
    return hash_value


def reference_fingerprint(text: str, lexicon: set[int]) -> str:
    terms = extract_term_hashes(text)
    terms = terms & lexicon if len(terms & lexicon) >= 5 else terms
    buckets = [[] for _ in range(48)]
    for term in terms:
        buckets[min(47, int(math.log(term / 2**64 + 0.5, 0.9)))].append(term)
    bucket_hashes = [
        f"{hash_terms(bucket) >> 32:x}" if bucket else "" for bucket in buckets
    ]
    return ":".join([f"{hash_terms(terms):x}", *bucket_hashes])


def collect_fingerprints(docs, lexicon) -> dict[int, str]:
    return dict(
        with_fingerprint(docs, lexicon).select("doc_id", "fingerprint").collect()
    )


@pytest.fixture(scope="module")
def lexicon(spark, small_dir):
    return build_lexicon(read_documents(spark, small_dir), min_idf=2.0, max_idf=5.0)


@pytest.mark.parametrize(
    "changes", [{}, LARGE_TABLE_SETTINGS], ids=["shared lexicon", "joined lexicon"]
)
def test_fingerprints_match_reference_implementation(
    spark, small_dir, lexicon, changes
):
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(small_dir, "documents")}
    doc_freqs = Counter(
        term for text in texts.values() for term in extract_term_hashes(text)
    )
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(texts) / count) <= 5
    }
    with settings(spark, changes):
        docs = read_documents(spark, small_dir)
        assert not re.search(
            "Python|Arrow|Pandas", get_physical_plan(with_fingerprint(docs, lexicon))
        )
        actual = collect_fingerprints(docs, lexicon)
    assert actual == {
        doc_id: reference_fingerprint(text, lexicon_terms)
        for doc_id, text in texts.items()
    }


def test_ignores_word_order_case_and_terms_outside_idf_range(spark, small_dir, lexicon):
    text = max((doc["text"] for doc in table_rows(small_dir, "documents")), key=len)
    reworded = " ".join(sorted(text.lower().split())) + " the unheardofword"
    actual = collect_fingerprints(
        documents(spark, [text, reworded, text[: len(text) // 2]]), lexicon
    )
    assert actual[0] == actual[1] != actual[2]


def test_similarity_counts_parts_populated_in_either_fingerprint(spark):
    pairs = [("a:1::3", "a:1::3"), ("a:1::3:", "b:1:::"), ("a::", "b::"), (None, "a::")]
    df = make_dataframe(
        spark, [{"one": a, "other": b} for a, b in pairs], "one string, other string"
    )
    actual = df.select(fingerprint_similarity(F.col("one"), F.col("other"))).collect()
    assert [row[0] for row in actual] == [1.0, 1 / 3, 0.0, None]


@pytest.mark.parametrize(
    "changes", [{}, LARGE_TABLE_SETTINGS], ids=["shared lexicon", "joined lexicon"]
)
def test_handles_edge_case_rows(spark, changes):
    long_text = generate_text(0, 100_000)
    duplicate = {"doc_id": None, "text": generate_text(1)}
    rows = [None, "", "...", long_text, long_text + " ending", duplicate, duplicate]
    docs = with_conflicting_columns(documents(spark, rows), "fingerprint")
    empty_df = documents(spark, [])
    with settings(spark, changes):
        result_df = with_fingerprint(docs, build_lexicon(docs, min_idf=0.0))
        assert result_df.columns == docs.columns
        fingerprint_counts = Counter(row["fingerprint"] for row in records(result_df))
        assert sorted(fingerprint_counts.values()) == [1, 1, 2, 3]
        assert not collect_fingerprints(empty_df, build_lexicon(empty_df))
