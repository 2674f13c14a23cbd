"""Helpers for building small, fully synthetic test corpora."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.llm.queries import DOCUMENTS
from tests.support import make_dataframe

# The operators' intermediate column names, plus some names that are tricky to reference.
CONFLICTING_COLUMN_NAMES = (
    "value doc variant removed line line_no site row key rate copies first size group limits words "
    "lines bytes offset digest signature salts _salt crowded_id stays text_hash lexicon term "
    "known_terms text_digest payload original shard content good_row _priority a.b Count"
).split()


def documents(spark: SparkSession, rows: Iterable[Mapping | str | None]) -> DataFrame:
    """Build a documents DataFrame from texts or dicts. `doc_id` defaults to the row index."""
    doc_rows = [
        {"doc_id": index} | (dict(row) if isinstance(row, Mapping) else {"text": row})
        for index, row in enumerate(rows)
    ]
    return make_dataframe(spark, doc_rows, DOCUMENTS).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("own").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ]
    )


def words(
    seed: object, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    rng = random.Random(repr(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(
    seed: object, count: int = 80, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(words(seed, count, alphabet))


def replace_words(text: str, seed: object, count: int) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    rng = random.Random(repr(seed))
    tokens = text.split(" ")
    for index, word in zip(rng.sample(range(len(tokens)), count), words(seed, count)):
        tokens[index] = word
    return " ".join(tokens)
