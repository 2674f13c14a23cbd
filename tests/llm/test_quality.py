import random
import re
from collections import Counter

from aftermath.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    compute_text_signals,
)
from aftermath.llm.queries import quality_rules
from tests.llm.corpus import documents, generate_text, with_conflicting_columns, words
from tests.support import index_by_key, get_physical_plan, records, table_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(text: str | None) -> dict[str, int]:
    tokens = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(3)}
        ),
    }


def generate_text_with_symbols(seed: int) -> str:
    return " ".join(word + "#" * (i % 3 == 0) for i, word in enumerate(words(seed, 90)))


def test_text_signals_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    alphabet = [
        "a",
        "b",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        " ",
    ]
    texts = ["".join(rng.choices(alphabet, k=size % 90)) for size in range(400)]
    texts += [
        None,
        "a a a",
        "a a a a",
        "x y z x y z",
        "la " * 100_000,
        generate_text(1, 100_000),
    ]
    signals_df = compute_text_signals(documents(spark, texts))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(signals_df))
    for doc_id, row in index_by_key(signals_df, "doc_id").items():
        assert reference_quality_counts(texts[doc_id]).items() <= row.items()


def test_quality_thresholds_vary_by_source(spark):
    rows = [
        {"text": generate_text_with_symbols(0), "source": source}
        for source in ("news", "code", "small")
    ]
    rows += [{"text": generate_text(seed), "source": "news"} for seed in range(150)]
    rows += [
        {"text": generate_text_with_symbols(seed), "source": "code"}
        for seed in range(35)
    ]
    results = index_by_key(evaluate_quality(documents(spark, rows)), "doc_id")
    failures = {
        doc_id: row["failed_rules"]
        for doc_id, row in results.items()
        if not row["kept"]
    }
    assert failures == {0: ["symbols"], 2: ["symbols"]}


def test_base_rules_at_boundary_values(spark):
    half_repeated = " ".join([*words(1, 25), *words(2, 50), *words(1, 25)])
    over_half_repeated = " ".join([*words(1, 25), *words(2, 49), *words(1, 25)])
    docs_df = documents(
        spark,
        [generate_text(0, 49), generate_text(0, 50), half_repeated, over_half_repeated],
    )
    results = index_by_key(evaluate_quality(docs_df), "doc_id")
    assert [results[doc_id]["base_failed"] for doc_id in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_handles_edge_case_rows(spark):
    duplicate_row = {"doc_id": None, "text": generate_text(1)}
    rows = [
        None,
        "",
        duplicate_row,
        duplicate_row,
        {"doc_id": None, "text": "short"},
        generate_text(2),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    filtered_df = filter_by_quality(docs_df, evaluate_quality(docs_df))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row["text"] for row in records(filtered_df)) == {
        generate_text(1): 2,
        generate_text(2): 1,
    }
    assert [
        row["kept"] for row in records(evaluate_quality(documents(spark, [None])))
    ] == [False]
    assert not records(evaluate_quality(documents(spark, [])))


def test_quality_rules_query_agrees_with_labels(spark, medium_dir):
    results = index_by_key(quality_rules(spark, medium_dir), "doc_id")
    for doc in table_rows(medium_dir, "documents"):
        assert (
            reference_quality_counts(doc["text"]).items()
            <= results[doc["doc_id"]].items()
        )
    confusion_matrix = Counter(
        (label["quality"], results[label["doc_id"]]["kept"])
        for label in table_rows(medium_dir, "labels")
        if results[label["doc_id"]]["n_words"] >= 50
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
