"""Queries that apply each corpus operator to a table in a data directory and summarise it."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from aftermath.errors import InputError
from aftermath.llm import bpe
from aftermath.llm.boilerplate import remove_boilerplate
from aftermath.llm.credential_layouts import generate_credentials
from aftermath.llm.jaccard import cluster_near_duplicates
from aftermath.llm.language_id import identify_languages, train_language_model
from aftermath.llm.mixing import mix_sources
from aftermath.llm.quality import evaluate_quality
from aftermath.llm.repeats import remove_repeats
from aftermath.llm.secret_scan import (
    LEARNED,
    extract_credentials_by_rule,
    learn_formats,
    scan_secrets,
)
from aftermath.llm.warc import read_warc, write_warc
from aftermath.plans.staging import get_scratch_dir
from aftermath.sources.tables import read_table

DOCUMENTS = (
    StructType()
    .add("doc_id", LongType())
    .add("text", StringType())
    .add("lang", StringType())
    .add("source", StringType())
    .add("n_chars", LongType())
)
PAGES = (
    StructType()
    .add("page_id", LongType())
    .add("url", StringType())
    .add("html", StringType())
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/documents.parquet", DOCUMENTS, spread=True)


def default_vocabulary() -> str:
    """Return the path of the word-level BPE vocabulary in `TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(
            "Set TOKENIZER_DIR to the folder that holds word_bpe_49k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), default_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return cluster_near_duplicates(read_documents(spark, data_dir)).drop("n_rows")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines_removed")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, learning formats from rule matches and common layouts."""
    docs = read_documents(spark, data_dir)
    labelled = extract_credentials_by_rule(docs).unionByName(
        generate_credentials(spark)
    )
    scanned = scan_secrets(docs, learn_formats(labelled, docs))

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.concat_ws(",", spans)

    rule_matches = F.filter("secrets", lambda secret: secret["kind"] != LEARNED)
    return scanned.select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(LEARNED),
        F.array_max("secrets.score").alias("best_score"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, whether it is kept, and its failed adaptive rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_documents(spark, data_dir))
    return results.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC to the shared scratch directory and read back record metadata."""
    scratch_dir = get_scratch_dir(spark)
    write_warc(read_table(spark, f"{data_dir}/pages.parquet", PAGES), scratch_dir)
    return read_warc(spark, scratch_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes and return per-document counts and a digest of kept bytes."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model, keep=["doc_id", "held_out"])
