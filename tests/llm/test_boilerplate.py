from collections import defaultdict

from aftermath.llm.boilerplate import remove_boilerplate
from aftermath.llm.queries import line_dedup
from aftermath.llm.queries_sql import LINE_DEDUP
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, index_by_key, records, run_sql


def reference_strip_boilerplate(docs: list[dict], min_sites: int) -> dict[int, str]:
    sites_by_line = defaultdict(set)
    for doc in docs:
        for line in doc["text"].split("\n"):
            sites_by_line[line.strip(" \t\r")].add(doc["source"])
    sites_by_line[""] = set()
    return {
        doc["doc_id"]: "\n".join(
            line
            for line in doc["text"].split("\n")
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        )
        for doc in docs
    }


def collect_texts(df) -> dict[int, str]:
    return {doc_id: row["text"] for doc_id, row in index_by_key(df, "doc_id").items()}


def test_threshold_counts_distinct_sources_not_occurrences(spark):
    rows = [{"text": f"menu\nown {site}\n\n menu\r", "source": site} for site in "abc"]
    rows += [
        {"text": "house style\n\nhouse style", "source": "ab"[n % 2]} for n in range(40)
    ]
    actual = index_by_key(
        remove_boilerplate(documents(spark, rows), min_sites=3), "doc_id"
    )
    assert (actual[0]["text"], actual[0]["n_lines_removed"]) == ("own a\n", 2)
    assert (actual[3]["text"], actual[3]["n_lines_removed"]) == (
        "house style\n\nhouse style",
        0,
    )


def test_counts_near_threshold_are_exact_with_low_precision_sketches(spark):
    site_counts = [*range(290, 311), 20, 700]
    docs = [
        {
            "doc_id": site,
            "source": f"site {site}",
            "text": "\n".join(
                f"on {count} sites" for count in site_counts if site < count
            ),
        }
        for site in range(700)
    ]
    result_df = remove_boilerplate(documents(spark, docs), min_sites=300, precision=7)
    assert collect_texts(result_df) == reference_strip_boilerplate(docs, 300)


def test_preserves_only_first_copy_of_reprinted_article(spark):
    article = "headline\nthe first paragraph\n\nthe second paragraph"
    rows = [{"doc_id": 0, "text": "menu\nmine", "source": "a"}] * 2
    rows += [{"text": f"menu\n{article}", "source": site} for site in "abc"]
    rows += [
        {"text": f"{article}\ncomment", "source": None},
        {"text": None},
        {"text": ""},
    ]
    docs = with_conflicting_columns(documents(spark, rows), "first_doc", "text_bytes")
    actual = records(
        remove_boilerplate(docs, min_sites=3, spare_originals=True).orderBy("doc_id")
    )
    assert [(row["text"], row["n_lines_removed"]) for row in actual] == [
        *[("mine", 1)] * 2,
        (article, 1),
        *[("", 4)] * 2,
        ("\ncomment", 3),
        (None, 0),
        ("", 0),
    ]


def test_handles_edge_case_rows(spark):
    unique_lines = [f"line {index}" for index in range(100_000)]
    rows = [
        {"text": None, "source": "a"},
        {"text": "", "source": "b"},
        {"text": "menu", "source": "a"},
        {"text": "menu\nrare", "source": None},
        {"text": "\nmenu\n".join(unique_lines), "source": "b"},
        *[{"doc_id": None, "text": "rare\nmenu", "source": "a"}] * 2,
        {"doc_id": 2, "text": "same id\nmenu", "source": "a"},
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_lines_removed")
    result_df = remove_boilerplate(docs, min_sites=2)
    assert result_df.columns == docs.columns
    assert sorted([row["text"] for row in records(result_df)], key=repr) == sorted(
        [None, "", "", "rare", "\n".join(unique_lines), "rare", "rare", "same id"],
        key=repr,
    )
    assert not records(remove_boilerplate(documents(spark, [])))


def test_query_matches_exact_sql_counts(spark, medium_dir):
    actual = records(line_dedup(spark, medium_dir))
    assert any(row["n_lines_removed"] for row in actual)
    assert_same_rows(actual, run_sql(LINE_DEDUP, medium_dir).to_pylist())
