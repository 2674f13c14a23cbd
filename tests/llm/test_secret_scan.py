"""Tests for secret scanning. All credentials are fake, either generated from a seed or handwritten."""

import hashlib
import math
import random
import re
import string

import pytest

from aftermath.llm.automata import infer_automaton
from aftermath.llm.credential_layouts import COMMON_LAYOUTS
from aftermath.llm.queries import DOCUMENTS, secret_scan
from aftermath.llm.secret_scan import (
    extract_credentials_by_rule,
    learn_formats,
    scan_secrets,
)
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import make_dataframe, index_by_key, records, table_rows, write_table

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def by_rule(text: str) -> list[tuple[str, int, int]]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *match.span()) for match in assignments if len(match[2]) >= 12]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 18),
        ("hex", "[0-9a-f]+", 16),
    ):
        spans += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(df) -> dict[int, list[tuple[str, int, int]]]:
    return {
        doc_id: [(span["kind"], span["start"], span["end"]) for span in row["secrets"]]
        for doc_id, row in index_by_key(df, "doc_id").items()
    }


def make_fake_key(seed: int) -> str:
    body = random.Random(seed).choices(string.ascii_letters + string.digits, k=30)
    return "zq_test_" + "".join(body)


@pytest.fixture(scope="module")
def formats(spark):
    labelled_rows = [
        {"kind": "zq", "value": make_fake_key(seed)} for seed in range(200)
    ]
    labelled_rows += [
        {"kind": None, "value": "x"},
        {"kind": "zq"},
        {"kind": "long", "value": "y" * 999},
    ]
    background_df = documents(
        spark, [generate_text(seed).replace(" a", "a") for seed in range(100)]
    )
    return learn_formats(
        make_dataframe(spark, labelled_rows, "kind string, value string"), background_df
    )


def test_automaton_states_merge_into_prefix_and_loop():
    automaton = infer_automaton([make_fake_key(seed) for seed in range(200)])
    assert len(automaton.moves) == len("zq_test_") + 1
    assert automaton.bits(make_fake_key(999)) == pytest.approx(
        30 * math.log2(62), abs=12
    )
    assert automaton.bits("zq_best_" + make_fake_key(999)[8:]) == math.inf
    assert automaton.bits(make_fake_key(999)[:20]) == math.inf


def test_learned_format_detects_unseen_keys_and_ignores_prose(spark, formats):
    key = make_fake_key(12345)
    texts = [
        f"😀 use {key}.",
        f"token={key}",
        "uncharacteristically well-intentioned " + "z" * 50,
    ]
    assert list(formats.automata) == ["zq"]
    result_df = scan_secrets(documents(spark, texts), formats)
    assert collect_secret_spans(result_df) == {
        0: [("learned", 6, 44)],
        1: [("assign", 0, 44)],
        2: [],
    }
    standalone, assigned = (
        result_df.selectExpr("inline(secrets)").select("format", "score").collect()
    )
    assert (
        standalone == assigned and standalone.format == "zq" and standalone.score > 50
    )


def test_rules_match_reference_on_random_fragments(spark, formats):
    fragments = [
        "token",
        "API_KEY",
        "ApiKey",
        "paſſword",
        "toKen",
        " ",
        " = ",
        ":",
        '"',
        "'",
    ]
    fragments += [
        "AKIA",
        "0123456789",
        "abcdef",
        "ABCDEFG",
        "é😀",
        "\n",
        "x.y-z",
        "secret=",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    spans_by_doc = collect_secret_spans(scan_secrets(documents(spark, texts), formats))
    assert spans_by_doc == dict(enumerate(map(by_rule, texts)))
    assert {kind for spans in spans_by_doc.values() for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_handles_edge_case_rows(spark, formats):
    rows = [
        None,
        "",
        "word " * 400_000 + "f" * 100_000,
        *[{"doc_id": None, "text": "a" * 16}] * 2,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "secrets")
    results = records(
        scan_secrets(docs_df, formats, keep=["doc_id", "value", "secrets"])
    )
    end_offsets = sorted([span["end"] for span in row["secrets"]] for row in results)
    assert end_offsets == [[], [], [16], [16], [2_100_000]]

    empty_df = documents(spark, [])
    empty_formats = learn_formats(extract_credentials_by_rule(empty_df), empty_df)
    assert not empty_formats.automata
    assert not records(scan_secrets(empty_df, empty_formats))


def test_secret_scan_query_detects_common_standalone_keys_without_false_positives(
    spark, tmp_path
):
    rng = random.Random("held out")
    keys = [
        layout.prefix + "".join(rng.choices(layout.alphabet, k=layout.length))
        for layout in COMMON_LAYOUTS
        for _ in range(20)
    ]
    negatives = [
        generate_text(seed, 400).replace(" a", "a").replace(" e", "e")
        for seed in range(100)
    ]
    negatives += [
        "ASIA-PACIFIC-ECONOMIC-FORUM",
        "npm_config_registry_and_cache_folder_of_user",
    ]
    negatives += [
        "hf_hub_download_with_retries_and_progress",
        "sk_live_connection_pool_size_limit",
    ]
    texts = [f"use {key} here" for key in keys] + negatives
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_table(tmp_path / "documents.parquet", rows, DOCUMENTS)
    results = index_by_key(secret_scan(spark, str(tmp_path)), "doc_id")
    hits = [
        results[n]["spans"] == f"learned:4:{4 + len(key)}" for n, key in enumerate(keys)
    ]
    assert sum(hits) >= 0.95 * len(keys)
    assert not [texts[n] for n in range(len(keys), len(texts)) if results[n]["spans"]]


def test_secret_scan_query_reports_all_rule_based_spans(spark, medium_dir):
    results = index_by_key(secret_scan(spark, medium_dir), "doc_id")
    for doc in table_rows(medium_dir, "documents"):
        spans, row = by_rule(doc["text"]), results[doc["doc_id"]]
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        reported = row["spans"].split(",") if row["spans"] else []
        assert [span for span in reported if not span.startswith("learned")] == expected
        for _, start, end in (
            span.split(":") for span in set(reported) - set(expected)
        ):
            assert not doc["text"][int(start) : int(end)].isalpha()
