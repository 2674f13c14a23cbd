"""Write web pages as deterministic WARC archives, and read archives back.

Records are range-partitioned into shards sorted by URL, and each shard rolls over to a new file by
compressed size. Range bounds come from record hashes rather than random sampling, so the same pages
produce the same bytes and file names regardless of input partitioning or task retries.

Each file is written under a temporary name and renamed once complete. The manifest is published
last, in the same way. Readers use only the files listed in the manifest.
"""

import hashlib
import io
import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftermath.errors import ConcurrentPublishError, InputError, JobError
from aftermath.llm.frames import (
    join_salted,
    collect_salts,
    checkpoint_and_cleanup,
    uniform,
    text_or_empty,
)
from aftermath.llm.warc_records import build_info_record, build_page_record, read_pages
from aftermath.plans.ranking import with_position
from aftermath.plans.staging import get_partition_count
from aftermath.sources import files

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string"
_RECORD_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to long, "
    "refers_to_record string, payload_digest string, payload_bytes long, payload binary, "
    "file string"
)

_URL_SORT_PREFIX_LENGTH = 128
_HEADER_BYTES = 500
_TARGET_SHARDS = 64
_MIN_SHARD_BYTES = 1 << 20
_SAMPLES_PER_SHARD = 32
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1_000_000_000,
    shard_bytes: int = 8 << 30,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive the `html` of each page with its `page_id` and `url`, and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response record and the others as revisit records. A shard holds up to about
    `shard_bytes` uncompressed; small inputs get smaller shards. A file exceeds `file_bytes` only if
    a single page does. `folder` must be accessible from all executors and must not already contain
    a published archive.

    Null `html` is treated as empty, and long pages are not truncated. A null or empty `url` is
    written as about:blank, and invalid URI characters are percent-encoded. A null `page_id` is
    omitted from its record and ranks lowest. Rows identical in all three columns produce one
    record; other rows with the same id are ranked by URL. Other columns are ignored, and empty
    input produces an empty manifest.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise JobError(f"{folder} already holds an archive.")
    records = _with_sort_key(pages)
    metadata = checkpoint_and_cleanup(
        records.withColumns(
            {
                "content": F.unhex(F.sha2("payload", 256)),
                "size": F.octet_length("payload").cast("long"),
            }
        ).drop("payload")
    )
    bounds = _compute_shard_bounds(metadata, shard_bytes)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(bounds, key) for key in keys.to_pylist()], pa.int32()
        )

    # Sort each revisit marker directly before its page to avoid a join.
    sorted_records = (
        records.unionByName(
            _find_revisits(metadata, min_revisit_bytes), allowMissingColumns=True
        )
        .withColumn("shard", assign_shard("key"))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("key", F.isnull("original"))
    )
    write = partial(
        _write_shards, uri=files.to_uri(spark, folder), file_bytes=file_bytes, date=date
    )
    staging_path = f"{folder}/{MANIFEST}.{uuid.uuid4().hex}.open"
    sorted_records.mapInArrow(write, _MANIFEST_SCHEMA).hint("rebalance").write.json(
        staging_path
    )
    if not files.rename_if_free(spark, staging_path, f"{folder}/{MANIFEST}"):
        raise ConcurrentPublishError(
            f"Another run has published an archive in {folder}."
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, record count, size and SHA-256 of each file in a published archive."""
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        raise InputError(f"{folder} holds no finished archive.")
    return spark.read.json(f"{folder}/{MANIFEST}", _MANIFEST_SCHEMA, mode="FAILFAST")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files listed in the manifest. See `read_warc_files` for the output."""
    path = F.concat(F.lit(files.to_uri(spark, folder) + "/"), "file")
    return read_warc_files(
        read_manifest(spark, folder).select(path.alias("path"), "records")
    )


def read_warc_files(listing: DataFrame) -> DataFrame:
    """Return one row per response or revisit record in the files whose URIs are in `path`.

    Files from any WARC writer are supported. A revisit has no `payload`, but carries the size and
    digest of the original. Files are streamed, so they can be any size. The job fails if a file is
    truncated, fails a digest check, or does not match the count in the optional `records` column.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    expected_count = (
        F.col("records") if "records" in listing.columns else F.lit(None).cast("long")
    )
    return (
        listing.select("path", expected_count.alias("records"))
        .repartition(get_partition_count(listing.sparkSession))
        .mapInArrow(partial(_read_files, schema=to_arrow_schema(schema)), schema)
    )


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a `key` that sorts pages by URL and is equal only for duplicate rows."""
    records = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    url_prefix = F.left(text_or_empty("url"), F.lit(_URL_SORT_PREFIX_LENGTH))
    tiebreakers = F.lpad(F.hex("page_id"), 16, "0"), F.hex(F.xxhash64("url", "payload"))
    return records.withColumn(
        "key", F.concat_ws("\0", url_prefix, *tiebreakers).cast("binary")
    )


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `key` of each page with a duplicate payload, and the `original` it refers to."""
    metadata = metadata.where(F.col("size") >= min_bytes)
    payload_groups = metadata.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
        collect_salts("key"),
    )
    return checkpoint_and_cleanup(
        join_salted(metadata, payload_groups.where("copies > 1"), ["content"], "key")
        .where(F.struct("page_id", "url") != F.col("original"))
        .select("key", "original")
    )


def _compute_shard_bounds(metadata: DataFrame, shard_bytes: int) -> list[bytes]:
    """Return the start key of every shard except the first.

    Keys are sampled by hash, weighted by record size, and every 32nd sampled key becomes a bound.
    """
    weight = F.col("size") + _HEADER_BYTES
    total_bytes = metadata.agg(F.sum(weight)).first()[0] or 0
    target_bytes = min(
        shard_bytes, max(_MIN_SHARD_BYTES, math.ceil(total_bytes / _TARGET_SHARDS))
    )
    is_sampled = uniform("key") * target_bytes < weight * _SAMPLES_PER_SHARD
    sampled_keys = metadata.where(is_sampled).select("key").distinct()
    bounds = with_position(sampled_keys, ["key"]).where(
        F.col("position") % _SAMPLES_PER_SHARD == 0
    )
    return sorted(bytes(row.key) for row in bounds.collect())


def _write_shards(
    batches: Iterator[pa.RecordBatch], uri: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        staged_file = _StagedFile(uri, shard, 0, date)
        for record in _serialize_records(shard_rows, date):
            if staged_file.records and staged_file.size + len(record) > file_bytes:
                yield staged_file.commit()
                staged_file = _StagedFile(uri, shard, staged_file.number + 1, date)
            staged_file.add(record)
        yield staged_file.commit()


def _serialize_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for _, group in groupby(rows, itemgetter("key")):
        original = None
        while (row := next(group))["original"] is not None:
            original = row["original"]
        yield build_page_record(row, original, date)


class _StagedFile:
    """A file written to a temporary path unique to this task attempt, and renamed on commit."""

    def __init__(self, uri: str, shard: int, number: int, date: str):
        self.number = number
        self.records = 0
        self.size = 0
        self._system, self._folder = _resolve_filesystem(uri)
        self._stem = f"pages-{shard:06d}-{number:05d}"
        self._draft = f"{self._folder}/{self._stem}.{uuid.uuid4().hex}.open"
        self._digest = hashlib.sha256()
        self._system.create_dir(self._folder)
        self._stream = self._system.open_output_stream(self._draft, None, _BATCH_BYTES)
        self._write(build_info_record(self._stem, date))

    def add(self, record: bytes) -> None:
        self._write(record)
        self.records += 1

    def commit(self) -> pa.RecordBatch:
        """Move the file to its final path and return its manifest entry."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{self._stem}-{digest[:16]}.warc.gz"
        # The name includes the digest, so an existing file from an earlier attempt is identical.
        if self._system.get_file_info(f"{self._folder}/{name}").is_file:
            self._system.delete_file(self._draft)
        else:
            self._system.move(self._draft, f"{self._folder}/{name}")
        entry = {
            "file": name,
            "records": self.records,
            "bytes": self.size,
            "sha256": digest,
        }
        return pa.RecordBatch.from_pylist([entry])

    def _write(self, record: bytes) -> None:
        self._stream.write(record)
        self._digest.update(record)
        self.size += len(record)


def _read_files(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        for page in _read_file(entry["path"], entry["records"]):
            pending.append(page)
            pending_bytes += _HEADER_BYTES + len(page["payload"] or b"")
            if pending_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(pending, schema)
                pending, pending_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pending, schema)


def _read_file(uri: str, expected_count: int | None) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    count = 0
    try:
        with filesystem.open_input_stream(path) as stream:
            for count, page in enumerate(
                read_pages(io.BufferedReader(stream, _BATCH_BYTES)), 1
            ):
                yield page | {"file": path.rpartition("/")[2]}
    except (OSError, ValueError) as error:
        raise OSError(f"{uri} cannot be read: {error}") from error
    if expected_count not in (None, count):
        raise OSError(f"{uri} holds {count} records instead of {expected_count}.")


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a mounted, HDFS or object store URI with Arrow, mapping Hadoop's s3a scheme to s3."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
