"""From raw documents to a shuffled, tokenised training set.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last return the documents schema. Every stage drops extra columns regardless of name,
processes texts without truncation, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftermath.llm import bpe
from aftermath.llm.boilerplate import remove_boilerplate
from aftermath.llm.jaccard import drop_near_duplicates
from aftermath.llm.language_id import (
    filter_by_language_confidence,
    train_language_model,
)
from aftermath.llm.mixing import mix_sources
from aftermath.llm.queries import DOCUMENTS, default_vocabulary, read_documents
from aftermath.plans.staging import get_scratch_dir
from aftermath.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with its predicted language and drop low-confidence predictions.

    Null and empty texts are dropped. Rows with a null `lang` are excluded from training but still
    classified; if every `lang` is null, all texts containing a letter are kept as "und". A tie
    between two languages counts as low confidence. Duplicate rows and nulls in other columns are
    preserved.
    """
    docs = docs.select(*DOCUMENTS.names)
    return filter_by_language_confidence(docs, train_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and drop documents that contain only boilerplate.

    An article reprinted by many sources is kept in the copy with the lowest id, including ties.
    Null and empty texts are unchanged, and null sources are not counted. Duplicate rows and rows
    with a null id are each cleaned. `n_chars` is recomputed, and is null for a null text.
    """
    return (
        remove_boilerplate(docs.select(*DOCUMENTS.names), spare_originals=True)
        .filter((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENTS.names)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id in each cluster.

    The similarity threshold of 0.8 is inclusive. Null and blank texts never match, and all rows
    with a null id are kept. Rows sharing an id are deduplicated. Other nulls are preserved.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.names))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, upsampling small sources. Copies keep their document's id.

    Null is treated as a separate source. Null and empty texts are sampled normally, unless their
    source has no other texts. Rows sharing an id get the same random value; rows with a null id
    derive it from their text. Other nulls are preserved.
    """
    return mix_sources(docs.select(*DOCUMENTS.names)).select(*DOCUMENTS.names)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with a hash of the decoded text for downstream validation.

    Null and empty texts produce no tokens. When pairs have the same rank, the leftmost is merged
    first. Duplicate rows are each encoded, and null metadata values are preserved.
    """
    metadata_columns = ["doc_id", "lang", "source"]
    return bpe.round_trip(docs, default_vocabulary(), keep=metadata_columns).select(
        *metadata_columns,
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_class),
    ("source_mix", mix),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the scratch directory."""
    scratch_dir = get_scratch_dir(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
