import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from aftermath.llm import language_id as module
from aftermath.llm.language_id import (
    identify_languages,
    filter_by_language_confidence,
    train_language_model,
)
from aftermath.llm.queries import DOCUMENTS, language_id
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import index_by_key, records, table_rows, write_table

ALPHABETS = {"low": "abcdeé", "high": "uvwxyz"}
LABELLED_DOCS = [
    {"text": generate_text(seed, 30, letters), "lang": lang}
    for lang, letters in ALPHABETS.items()
    for seed in range(20)
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Return the code length in bits under byte-level PPM with escape method C and exclusions."""
    counts_by_context = defaultdict(Counter)
    for content in map(str.encode, training_texts):
        for i, byte in enumerate(content):
            for depth in range(min(order, i) + 1):
                counts_by_context[content[i - depth : i]][byte] += 1
    content, bits = text.encode(), 0.0
    for i, byte in enumerate(content):
        excluded = set()
        for depth in reversed(range(min(order, i) + 1)):
            if counts := counts_by_context[content[i - depth : i]]:
                total = len(counts) + sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                )
                bits += math.log2(total / (counts[byte] or len(counts)))
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, LABELLED_DOCS))


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_implementation(spark, monkeypatch, order):
    trained_model = train_language_model(documents(spark, LABELLED_DOCS), order)
    rng = random.Random(0)
    texts = ["".join(rng.choices("abcé uvz\0日", k=size % 12)) for size in range(100)]
    texts += [LABELLED_DOCS[0]["text"], generate_text(99, 50, "abcxyz")]
    expected = [
        reference_ppm_bits(
            [row["text"] for row in LABELLED_DOCS if row["lang"] == lang], text, order
        )
        for text in texts
        for lang in trained_model.trees
    ]
    actual = trained_model.code_lengths(pa.array(texts))
    assert actual.ravel().tolist() == pytest.approx(expected, abs=1e-4)
    monkeypatch.setattr(module, "_PIECE_BYTES", 97)
    assert (trained_model.code_lengths(pa.array(texts)) == actual).all()


def test_handles_edge_case_rows(spark, model):
    mostly_high = generate_text(1, 5000, ALPHABETS["low"]) + generate_text(
        2, 500_000, ALPHABETS["high"]
    )
    rows = [
        None,
        "",
        "12 -- 34 😀",
        mostly_high,
        *[{"doc_id": None, "text": "abc"}] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    actual = records(identify_languages(docs, model, keep=["doc_id", "score"]))
    assert Counter((row["lang_pred"], round(row["score"])) for row in actual) == {
        ("und", 0): 3,
        ("high", 1): 1,
        ("low", 1): 2,
    }
    assert not records(identify_languages(documents(spark, []), model))


def test_breaks_ties_alphabetically_and_predicts_undetermined_without_labels(spark):
    tied_docs = documents(
        spark, [{"text": "same", "lang": lang} for lang in ("b", "a", None)]
    )
    result_df = identify_languages(tied_docs, train_language_model(tied_docs)).select(
        "lang_pred", "score"
    )
    assert set(result_df.collect()) == {("a", 0.5)}
    for training_rows in ([], [{"text": None, "lang": "a"}, "no label"]):
        result_df = identify_languages(
            tied_docs, train_language_model(documents(spark, training_rows))
        )
        assert {row["lang_pred"] for row in records(result_df)} == {"und"}


def test_small_training_sample_includes_rare_language(spark):
    rows = [{"text": "aaa", "lang": "common"}] * 2000 + [
        {"text": "zzz", "lang": "rare"}
    ]
    trained_model = train_language_model(documents(spark, rows), max_documents=20)
    assert list(trained_model.trees) == ["common", "rare"]


def test_filters_out_low_confidence_and_unknown_languages(spark, model):
    rows = [
        {"text": generate_text(77, 30, ALPHABETS["low"]), "lang": "wrong"},
        "日本語の文章です",
        None,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    filtered_df = filter_by_language_confidence(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.select("doc_id", "lang", "score").collect() == [
        (0, "low", "own")
    ]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = index_by_key(language_id(spark, medium_dir), "doc_id")
    docs = table_rows(medium_dir, "documents")
    held_out = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    n_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert n_correct >= 0.98 * len(held_out) > 200


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    held_out_ids = {
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    held_out_doc = {"text": "zzz", "lang": "hidden"}
    rows = [
        {"doc_id": n} | (held_out_doc if n in held_out_ids else LABELLED_DOCS[0])
        for n in range(40)
    ]
    write_table(tmp_path / "documents.parquet", rows, DOCUMENTS)
    predictions = records(language_id(spark, str(tmp_path)))
    assert {row["doc_id"] for row in predictions if row["held_out"]} == held_out_ids
    assert {row["lang_pred"] for row in predictions} == {"low"}
