"""Tests for CSV import and export. Input lines are synthetic, and many are deliberately malformed."""

import csv
import gzip
import random
from itertools import groupby
from pathlib import Path

import pytest

from aftermath import schemas
from aftermath.errors import InputError, JobError
from aftermath.jobs import exports
from aftermath.jobs.intake import clean_reports
from aftermath.jobs.profiles import build_profiles
from tests.made_up import EDGE_CASE_STRINGS, make_incident
from tests.support import (
    assert_same_rows,
    records,
    table_rows,
    write_table,
)


def partition_size_settings(max_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(max_bytes),
        "spark.sql.files.openCostInBytes": "0",
    }


def reference_split_line(line: str) -> list[str] | None:
    rows = list(csv.reader([line + "\n", "next line\n"]))
    return rows[0] if len(rows) == 2 else None


def test_every_data_line_is_parsed_or_reported_as_malformed(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/incident_csv_lines.parquet"
    result = exports.import_incidents(spark, export=source, output=str(tmp_path))
    valid_rows = records(result.read("records"))
    malformed_lines = records(result.read("broken_lines"))
    data_lines = [
        line
        for line in table_rows(awkward_dir, "incident_csv_lines")
        if line["line_no"] > 1
    ]

    def get_line_keys(rows):
        return sorted((row["file_id"], row["line_no"]) for row in rows)

    assert get_line_keys(valid_rows + malformed_lines) == get_line_keys(data_lines)
    expected_reasons = {"no_header", "empty", "unclosed_quote", "surplus_fields"}
    assert {line["reason"] for line in malformed_lines} == expected_reasons


def test_missing_or_unreadable_input_fails_before_writing(spark, small_dir, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "cut.parquet").write_bytes(b"PAR1")
    (tmp_path / "cut.csv.gz").write_bytes(b"not gzip")
    expected_errors = {
        f"{tmp_path}/absent": "does not exist",
        f"{tmp_path}/empty": "holds no files",
        f"{tmp_path}/cut.parquet": "not a readable Parquet table",
        f"{tmp_path}/cut.csv.gz": "cannot be read as text",
        f"{small_dir}/incidents.parquet": "lacks the columns file_id",
    }
    for input_path, message in expected_errors.items():
        with pytest.raises(InputError, match=message):
            exports.import_incidents(spark, export=input_path, output=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_export_is_lossless_and_rerun_overwrites_output(spark, awkward_dir, tmp_path):
    rng = random.Random(9)
    random_strings = [
        "".join(rng.choices('",\\\r\n\t\x00 a#', k=rng.randint(1, 4)))
        for _ in range(2000)
    ]
    rows = table_rows(awkward_dir, "incidents") + [
        make_incident(1000 + i, country=text, defense_mechanism=text)
        for i, text in enumerate(EDGE_CASE_STRINGS + random_strings)
    ]
    source = write_table(tmp_path / "incidents.parquet", rows, schemas.INCIDENT_RECORDS)
    output = f"{tmp_path}/out"
    exports.export_incidents(
        spark, incidents=f"{awkward_dir}/incidents.parquet", output=output
    )
    result = exports.export_incidents(spark, incidents=source, output=output)

    exported_rows = records(result.read("incidents").drop("year_label"))
    assert_same_rows(exported_rows, table_rows(str(tmp_path), "incidents"))

    export_dir = Path(output, "incidents")
    assert spark.read.csv(
        str(export_dir), header=True, multiLine=True, escape='"'
    ).count() == len(rows)
    assert {"year_label=2020", "year_label=unknown"} <= {
        path.name for path in export_dir.iterdir()
    }
    countries = {}
    for path in export_dir.glob("*/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            countries |= {
                int(row["incident_id"]): row["country"] for row in csv.DictReader(file)
            }
    assert countries == {row["incident_id"]: row["country"] or "" for row in rows}


def test_export_refuses_to_overwrite_directory_it_did_not_create(
    spark, small_dir, tmp_path
):
    (tmp_path / "incidents").mkdir()
    (tmp_path / "incidents" / "mine.txt").write_text("precious")
    source = f"{small_dir}/incidents.parquet"
    with pytest.raises(JobError, match="not written by this job"):
        exports.export_incidents(spark, incidents=source, output=str(tmp_path))
    assert [path.name for path in (tmp_path / "incidents").iterdir()] == ["mine.txt"]
