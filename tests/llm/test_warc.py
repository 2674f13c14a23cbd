import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from aftermath.errors import InputError, JobError
from aftermath.llm.queries import PAGES, warc_round_trip
from aftermath.llm.warc import read_warc, read_warc_files, write_warc
from aftermath.sources import files
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import make_dataframe, index_by_key, records, table_rows

SAMPLE_PAGES = [
    {
        "page_id": n,
        "url": f"http://h{n % 7}.example/{n}",
        "html": generate_text(n % 250),
    }
    for n in range(300)
]
SMALL_SIZE_LIMITS = {"file_bytes": 10_000, "shard_bytes": 60_000}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_output_files(output_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(output_dir.glob("pages-*"))}


def test_output_is_sorted_split_by_size_in_manifest_and_independent_of_partitioning(
    spark, tmp_path
):
    manifest = index_by_key(
        write_warc(
            make_dataframe(spark, SAMPLE_PAGES, PAGES),
            str(tmp_path / "a"),
            **SMALL_SIZE_LIMITS,
        ),
        "file",
    )
    write_warc(
        make_dataframe(spark, SAMPLE_PAGES[::-1], PAGES).repartition(5),
        str(tmp_path / "b é"),
        **SMALL_SIZE_LIMITS,
    )
    output_files = read_output_files(tmp_path / "a")
    assert output_files == read_output_files(tmp_path / "b é")
    assert {name: row["sha256"] for name, row in manifest.items()} == {
        name: hashlib.sha256(content).hexdigest()
        for name, content in output_files.items()
    }
    assert 1 < len({name.split("-")[1] for name in output_files}) < len(output_files)
    assert 9_000 < max(map(len, output_files.values())) <= 10_000
    urls = re.findall(
        rb"\nWARC-Target-URI: (\S+)", gzip.decompress(b"".join(output_files.values()))
    )
    assert urls == sorted(page["url"].encode() for page in SAMPLE_PAGES)


def test_duplicate_payloads_become_revisit_records_referring_to_max_page_id(
    spark, tmp_path
):
    write_warc(
        make_dataframe(spark, SAMPLE_PAGES, PAGES), str(tmp_path), **SMALL_SIZE_LIMITS
    )
    results = index_by_key(read_warc(spark, str(tmp_path)), "page_id")
    for page in SAMPLE_PAGES:
        row = results[page["page_id"]]
        payload = page["html"].encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            digest(payload),
        )
        if page["page_id"] < 50:
            assert (row["record_type"], row["refers_to"]) == (
                "revisit",
                page["page_id"] + 250,
            )
            assert row["refers_to_record"] == results[row["refers_to"]]["record_id"]
        else:
            assert (row["record_type"], row["payload"]) == ("response", payload)


def test_handles_edge_case_rows(spark, tmp_path):
    # Synthetic payload that mimics the boundary between two WARC records.
    fake_boundary_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 200_000
    rows = [
        {"page_id": -1},
        {"page_id": 2, "url": "", "html": ""},
        *[
            {
                "page_id": 3,
                "url": "http://x.example/a b\r\nPage-ID: 9",
                "html": fake_boundary_html,
            }
        ]
        * 2,
        {"page_id": None, "url": "http://x.example/", "html": "no id"},
    ]
    write_warc(
        with_conflicting_columns(make_dataframe(spark, rows, PAGES)),
        str(tmp_path / "odd"),
    )
    results = index_by_key(read_warc(spark, str(tmp_path / "odd")), "page_id")
    assert {
        key: (row["url"], row["refers_to"], row["payload"])
        for key, row in results.items()
    } == {
        -1: ("about:blank", 2, None),
        2: ("about:blank", None, b""),
        3: (
            "http://x.example/a%20b%0D%0APage-ID:%209",
            None,
            fake_boundary_html.encode(),
        ),
        None: ("http://x.example/", None, b"no id"),
    }

    write_warc(
        make_dataframe(spark, rows[:2], PAGES),
        str(tmp_path / "small"),
        min_revisit_bytes=1,
    )
    empty_payload_rows = records(read_warc(spark, str(tmp_path / "small")))
    assert [row["record_type"] for row in empty_payload_rows] == [
        "response",
        "response",
    ]

    assert not records(
        write_warc(make_dataframe(spark, [], PAGES), str(tmp_path / "empty"))
    )
    assert not records(read_warc(spark, str(tmp_path / "empty")))


def test_failed_run_publishes_nothing_and_retry_adds_no_files(
    spark, tmp_path, monkeypatch
):
    pages_df = make_dataframe(spark, SAMPLE_PAGES, PAGES)
    with monkeypatch.context() as patched, pytest.raises(JobError):
        patched.setattr(files, "rename_if_free", lambda *_: False)
        write_warc(pages_df, str(tmp_path), **SMALL_SIZE_LIMITS)
    with pytest.raises(InputError, match="no finished archive"):
        read_warc(spark, str(tmp_path))

    uncommitted_files = read_output_files(tmp_path)
    write_warc(pages_df, str(tmp_path), **SMALL_SIZE_LIMITS)
    assert read_output_files(tmp_path) == uncommitted_files
    assert read_warc(spark, str(tmp_path)).count() == len(SAMPLE_PAGES)
    with pytest.raises(JobError, match="already holds"):
        write_warc(pages_df, str(tmp_path))


def test_reads_third_party_files_and_fails_on_truncated_files(spark, tmp_path):
    # Synthetic record, read once intact and once deliberately truncated.
    block = b"HTTP/1.0 200 OK\r\n\r\nhello"
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: 24\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )

    def write_and_read(name: str, content: bytes) -> list:
        (tmp_path / name).write_bytes(content)
        paths_df = make_dataframe(
            spark, [{"path": (tmp_path / name).as_uri()}], "path string"
        )
        return read_warc_files(paths_df).select("payload", "payload_digest").collect()

    assert write_and_read("whole.warc", record) == [(b"hello", digest(b"hello"))]
    with pytest.raises(PythonException, match="cut.warc.gz cannot be read"):
        write_and_read("cut.warc.gz", gzip.compress(record[:-6]))


def test_warc_round_trip_query_preserves_all_pages(spark, small_dir):
    results = index_by_key(warc_round_trip(spark, small_dir), "page_id")
    assert {page_id: row["payload_digest"] for page_id, row in results.items()} == {
        page["page_id"]: digest(page["html"].encode())
        for page in table_rows(small_dir, "pages")
    }
