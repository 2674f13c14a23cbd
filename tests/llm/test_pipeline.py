import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from aftermath.llm.queries import DOCUMENTS, default_vocabulary
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, records, write_table


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Return each stage's output for a corpus that exercises every filter."""
    rows = [
        {
            "text": f"{generate_text(n, 200)}\nAll rights kept.",
            "lang": "xx",
            "source": f"site {n % 6}",
        }
        for n in range(60)
    ]
    rows += [
        {"text": None},
        {"text": "1234 5678"},
        {"text": "All rights kept."},
        {"text": generate_text(0, 200)},
        {"text": replace_words(generate_text(1, 200), "edit", 1)},
        {"text": generate_text("long", 100_000)},
        *[{"doc_id": 70, "text": generate_text("twice", 200)}] * 2,
    ]
    rows += [
        {"doc_id": 80 + n, "text": generate_text("reprint"), "source": f"site {n}"}
        for n in range(6)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    output_dir = tmp_path_factory.mktemp("stages")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        outputs[name] = records(docs)
        docs = with_conflicting_columns(docs)
    return outputs


def sorted_doc_ids(rows: list[dict]) -> list[int]:
    return sorted(row["doc_id"] for row in rows)


def test_each_filter_drops_expected_rows_and_keeps_clean_documents(results):
    assert sorted_doc_ids(results["language_id"]) == [
        *range(60),
        62,
        63,
        64,
        65,
        70,
        70,
        *range(80, 86),
    ]
    assert sorted_doc_ids(results["line_dedup"]) == [*range(60), 63, 64, 65, 70, 70, 80]
    assert sorted_doc_ids(results["near_duplicates"]) == [*range(60), 65, 70, 80]
    for row in results["line_dedup"]:
        assert "rights" not in row["text"]
        assert (row["lang"], row["n_chars"]) == ("xx", len(row["text"]))


def test_all_stages_except_last_return_document_columns(results):
    for rows in list(results.values())[:-1]:
        assert list(rows[0]) == DOCUMENTS.names


def test_tokenizes_every_sampled_copy(results):
    sampled_ids = sorted_doc_ids(results["source_mix"])
    assert len(set(sampled_ids)) < len(sampled_ids)
    assert set(sampled_ids) < set(sorted_doc_ids(results["near_duplicates"]))
    assert sorted_doc_ids(results["bpe"]) == sampled_ids
    tokenizer = Tokenizer.from_file(default_vocabulary())
    texts = {row["doc_id"]: row["text"] for row in results["source_mix"]}
    for row in results["bpe"]:
        assert row["token_ids"] == tokenizer.encode(texts[row["doc_id"]]).ids


def test_unlabelled_corpus_keeps_texts_as_undetermined(spark):
    docs = documents(
        spark, [generate_text(0), None, "", "1234", {"doc_id": None, "text": "é"}]
    )
    actual = index_by_key(corpus_pipeline.identify_language(spark, docs, ""), "doc_id")
    assert {doc_id: row["lang"] for doc_id, row in actual.items()} == {
        0: "und",
        None: "und",
    }


@pytest.mark.parametrize(
    "rows", [[], [{}, {"doc_id": 1, "text": ""}]], ids=["empty", "nulls"]
)
def test_corpus_without_text_produces_no_tokens(spark, tmp_path, rows):
    write_table(tmp_path / "documents.parquet", rows, DOCUMENTS)
    assert not records(corpus_pipeline.run(spark, str(tmp_path)))
