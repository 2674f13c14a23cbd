import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from aftermath.llm import jaccard
from aftermath.llm.components import component_roots
from aftermath.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from aftermath.llm.queries import jaccard_classes
from aftermath.llm.shingles import (
    probability_of_reaching_threshold,
    compute_min_matches,
    prune_candidate_pairs,
)
from tests.llm.corpus import (
    documents,
    replace_words,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import index_by_key, records, table_rows


def reference_similar_pairs(
    texts: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    shingles = {}
    for doc_id, text in sorted(texts.items()):
        if tokens := (text or "").lower().split():
            shingles[doc_id] = {
                tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
            }
    similarities = {
        (left, right): overlap / len(shingles[left] | shingles[right])
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_duplicate_classes(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    edges, clusters = reference_similar_pairs(texts), {
        doc_id: {doc_id} for doc_id in texts
    }
    for left, right in edges:
        if right not in clusters[left]:
            merged = clusters[left] | clusters[right]
            clusters |= dict.fromkeys(merged, merged)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return {doc_id: (min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts}


def collect_duplicate_classes(df) -> dict[int, tuple[int, int]]:
    return {
        doc_id: (row["class_id"], row["n_links"])
        for doc_id, row in index_by_key(df, "doc_id").items()
    }


@pytest.mark.parametrize("block_documents", [256, 7])
def test_clusters_and_link_counts_match_brute_force(spark, block_documents):
    base = generate_text("base", 150)
    tokens = words("strip", 500)
    variants = [replace_words(base, seed, seed % 4) for seed in range(60)]
    sliding_windows = [
        " ".join(tokens[start : start + 100]) for start in range(0, 400, 8)
    ]
    texts = [
        *variants,
        *sliding_windows,
        *[generate_text(seed) + base[:200] for seed in range(30)],
    ]
    random.Random(0).shuffle(texts)
    settings = JoinSettings(block_documents=block_documents)
    docs = documents(spark, texts)
    expected = reference_duplicate_classes(dict(enumerate(texts)))
    assert (
        collect_duplicate_classes(cluster_near_duplicates(docs, settings)) == expected
    )
    deduplicated = index_by_key(drop_near_duplicates(docs, settings), "doc_id")
    assert deduplicated.keys() == {class_id for class_id, _ in expected.values()}


def test_deduplicates_large_cluster_in_few_tiles(spark, monkeypatch):
    base, tile_counts = generate_text("base", 120), []
    texts = [replace_words(base, seed, 1) for seed in range(400)]
    # Add pairs that hash to the cluster's buckets but are near duplicates only of each other.
    outliers = [replace_words(base, -seed, 4) for seed in range(1, 4)]
    texts += [*outliers, *[f"{outlier} again" for outlier in outliers]]

    def record_tile_count(tiles, settings, summarize=jaccard._link_summaries):
        tile_counts.append(tiles.count().count())
        return summarize(tiles, settings)

    monkeypatch.setattr(jaccard, "_link_summaries", record_tile_count)
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), JoinSettings(block_documents=5)
    )
    expected = {
        class_id
        for class_id, _ in reference_duplicate_classes(dict(enumerate(texts))).values()
    }
    assert (
        index_by_key(deduplicated_df, "doc_id").keys() == expected == {0, 400, 401, 402}
    )
    assert len(tile_counts) == 2 and sum(tile_counts) < 80 * 80 / 2 / 2


def test_includes_pair_at_threshold_and_excludes_pair_just_below(spark):
    tokens = words("strip", 104)
    texts = [" ".join(tokens), " ".join(tokens[:84]), " ".join(tokens[21:])]
    assert records(find_similar_pairs(documents(spark, texts))) == [
        {"left_id": 0, "right_id": 1, "similarity": 0.8}
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 200_000)
    duplicate = {"doc_id": 20, "text": generate_text("twice")}
    rows = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        long_text,
    ]
    rows += [
        replace_words(long_text, 1, 500),
        long_text[:700_000],
        duplicate,
        duplicate,
    ]
    rows += [{"doc_id": None, "text": "Two words"}]
    docs = with_conflicting_columns(documents(spark, rows), "class_id")
    singletons = {doc_id: (doc_id, 0) for doc_id in (0, 1, 2, 3, 6, 9, 20)}
    clustered = {4: (4, 1), 5: (4, 1), 7: (7, 1), 8: (7, 1)}
    assert (
        collect_duplicate_classes(cluster_near_duplicates(docs))
        == singletons | clustered
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert index_by_key(deduplicated_df, "doc_id").keys() == {*singletons, 4, 7, None}


def test_handles_empty_input(spark):
    assert not records(drop_near_duplicates(documents(spark, [])))


def test_posterior_matches_beta_distribution_tail():
    grid = np.linspace(0, 1, 200_001)
    density = grid**22 * (1 - grid) ** 10
    tail = density[grid >= 0.8].sum() / density.sum()
    assert probability_of_reaching_threshold(0.8, 22, 32) == pytest.approx(
        tail, rel=1e-3
    )


def test_prunes_pair_at_first_check_below_min_matches():
    signatures = np.zeros((4, 160), np.uint16)
    signatures[1, :25], signatures[2, ::5], signatures[3, ::2] = 1, 1, 1
    pairs = np.array([[0, 1], [0, 2], [0, 3]])
    assert prune_candidate_pairs(
        signatures, pairs, compute_min_matches(0.8, 1e-7, 160)
    ).tolist() == [[0, 2]]
    assert (
        len(
            prune_candidate_pairs(signatures, pairs, compute_min_matches(0.8, 0.0, 160))
        )
        == 3
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(1, 200), 199)
    edges = [
        *pairwise(chain),
        *[(5000, leaf) for leaf in range(1000, 1300)],
        (7000, 7000),
    ]
    roots = dict(
        component_roots(spark.createDataFrame(edges, "node long, other long")).collect()
    )
    star_roots = dict.fromkeys([*range(1001, 1300), 5000], 1000)
    assert roots == dict.fromkeys(range(2, 200), 1) | star_roots


def test_query_matches_brute_force(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(medium_dir, "documents")}
    assert collect_duplicate_classes(
        jaccard_classes(spark, medium_dir)
    ) == reference_duplicate_classes(texts)
