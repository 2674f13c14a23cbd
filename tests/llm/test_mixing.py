import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aftermath.llm.frames import uniform
from aftermath.llm.mixing import mix_sources
from aftermath.llm.queries import source_mix
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import records, table_rows


def poisson_quantile(probability: float, rate: float) -> int:
    count, cdf = 0, math.exp(-rate)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_at_each_rate(spark):
    sources = ["large"] * 3000 + ["small"] * 500 + ["tiny"] * 2 + ["unwanted"] * 498
    docs = documents(spark, [{"text": "x", "source": source} for source in sources])
    mixed = records(
        mix_sources(docs, {"large": 1, "small": 1, "tiny": 2, "absent": 9}, seed=7)
    )

    rates = {"large": 1 / 3, "small": 2.0, "tiny": 1000.0}
    assert {row["source"]: row["repeat_rate"] for row in mixed} == pytest.approx(rates)
    uniform_df = docs.filter("source != 'unwanted'").select(
        "doc_id", uniform(F.lit(7), "doc_id")
    )
    assert sorted((row["doc_id"], row["copy_no"]) for row in mixed) == sorted(
        (doc_id, copy_index + 1)
        for doc_id, probability in uniform_df.collect()
        for copy_index in range(poisson_quantile(probability, rates[sources[doc_id]]))
    )
    source_counts = Counter(row["source"] for row in mixed)
    assert source_counts == pytest.approx(
        {"large": 1000, "small": 1000, "tiny": 2000}, rel=0.1
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    docs = documents(
        spark, [{"text": "x", "source": str(index % 3)} for index in range(600)]
    )
    mixed = records(mix_sources(docs))
    keys = [row["shuffle_key"] for row in mixed]
    assert keys == sorted(keys)
    assert len({row["source"] for row in mixed[:20]}) == 3
    assert records(mix_sources(docs.repartition(7))) == mixed
    assert records(mix_sources(docs, seed=1)) != mixed


def test_handles_edge_case_rows(spark):
    rows = [
        {"text": None, "source": None},
        {"text": "x" * 500_000, "source": None},
        {"text": "", "source": "hollow"},
        *[{"doc_id": 9, "text": "twice", "source": None}] * 2,
        {"doc_id": None, "text": "no id", "source": None},
    ]
    docs = with_conflicting_columns(documents(spark, rows), "copy_no")
    mixed_df = mix_sources(docs, {None: 1, "hollow": 1}, epochs=20)
    assert mixed_df.columns == [*docs.columns, "repeat_rate", "shuffle_key"]
    copy_counts = Counter(
        (row["doc_id"], row["copy_no"], row["rate"]) for row in records(mixed_df)
    )
    assert {
        (doc_id, passthrough, count)
        for (doc_id, _, passthrough), count in copy_counts.items()
    } == {
        (0, "own", 1),
        (1, "own", 1),
        (9, "own", 2),
        (None, "own", 1),
    }


def test_handles_empty_inputs_and_rejects_negative_weights(spark):
    assert not records(mix_sources(documents(spark, [])))
    assert not records(mix_sources(documents(spark, ["text"]), {}))
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})


def test_query_weights_sources_by_square_root_of_size(spark, medium_dir):
    sizes = Counter()
    for doc in table_rows(medium_dir, "documents"):
        sizes[doc["source"]] += len(doc["text"])
    scale = sizes.total() / sum(map(math.sqrt, sizes.values()))
    rates = {
        row["source"]: row["repeat_rate"]
        for row in records(source_mix(spark, medium_dir))
    }
    assert rates == pytest.approx(
        {name: scale / math.sqrt(size) for name, size in sizes.items()}
    )
