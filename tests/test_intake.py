"""Tests for report cleaning, report merging and the full refresh job."""

import math
from pathlib import Path

import pytest

from aftermath import schemas
from aftermath.errors import InputError
from aftermath.jobs import intake, refresh
from aftermath.queries import intake_sql
from aftermath.schemas import LOSS
from aftermath.sources.outputs import OutputFolder
from tests.made_up import make_incident, make_report
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    table_rows,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_, **__):
    raise SimulatedCrash


@pytest.fixture
def report_batches(awkward_dir, tmp_path) -> list[str]:
    """Return paths to two report batches, followed by a replay of the first."""
    rows = table_rows(awkward_dir, "incident_reports")
    first_batch, second_batch = (
        write_table(
            tmp_path / f"batch{n}.parquet", rows[n::2], schemas.INCIDENT_REPORTS
        )
        for n in range(2)
    )
    return [first_batch, second_batch, first_batch]


def test_invalid_reports_are_deduplicated_and_quarantined_unchanged(spark, tmp_path):
    invalid_report = make_report(
        2, 7, 10, country=" ", year=" 1999", affected_users="12,000"
    )
    rows = [
        make_report(1, 7, 0),
        invalid_report,
        invalid_report,
        make_report(3, None, 0),
    ]
    reports_path = write_table(
        tmp_path / "feed.parquet", rows, schemas.INCIDENT_REPORTS
    )
    out = intake.clean_reports(spark, reports=reports_path, output=f"{tmp_path}/out")

    assert list(index_by_key(out.read("cleaned_incidents"), "report_id")) == [1]
    quarantined = index_by_key(out.read("quarantined_reports"), "report_id")
    errors = {
        report_id: [(error["field"], error["rule"]) for error in row.pop("errors")]
        for report_id, row in quarantined.items()
    }
    assert quarantined[2] == invalid_report
    assert errors == {
        2: [
            ("country", "missing"),
            ("year", "out_of_range"),
            ("affected_users", "unreadable"),
        ],
        3: [("incident_id", "missing")],
    }


def test_incremental_merge_matches_single_upsert(
    spark, awkward_dir, report_batches, tmp_path
):
    incidents = f"{awkward_dir}/incidents.parquet"
    for batch in report_batches:
        out = intake.merge_reports(
            spark, incidents=incidents, reports=batch, output=f"{tmp_path}/out"
        )
        incidents = f"{tmp_path}/out/incidents"
    expected = run_sql(intake_sql.UPSERT_INCIDENTS, awkward_dir).to_pylist()
    assert_same_rows(records(out.read("incidents")), expected)


def test_failed_merge_preserves_previous_table_version(
    spark, awkward_dir, report_batches, tmp_path, monkeypatch
):
    incidents = f"{awkward_dir}/incidents.parquet"
    output = f"{tmp_path}/out"
    out = intake.merge_reports(
        spark, incidents=incidents, reports=report_batches[0], output=output
    )
    expected = records(out.read("incidents"))
    monkeypatch.setattr(intake, "unacceptable_reports", stop)
    with pytest.raises(SimulatedCrash):
        intake.merge_reports(
            spark,
            incidents=f"{output}/incidents",
            reports=report_batches[1],
            output=output,
        )
    assert_same_rows(records(OutputFolder(spark, output).read("incidents")), expected)


def test_refresh_totals_applies_changes_exactly_once(
    spark, awkward_dir, report_batches, tmp_path
):
    incidents = f"{awkward_dir}/incidents.parquet"
    for batch in report_batches:
        out = intake.refresh_totals(
            spark, incidents=incidents, reports=batch, output=str(tmp_path)
        )
    expected = run_sql(intake_sql.REFRESH_DASHBOARD_TOTALS, awkward_dir).to_pylist()
    assert_same_rows(records(out.read("totals").filter("incident_count > 0")), expected)


def test_refresh_totals_initializes_from_merged_table(spark, tmp_path):
    merged = [make_incident(1, report_id=1, action="inserted")]
    reports = [make_report(1, 1, 0), make_report(2, 1, 0, year="2025")]
    out = intake.refresh_totals(
        spark,
        incidents=write_table(
            tmp_path / "merged.parquet", merged, schemas.MERGED_INCIDENTS
        ),
        reports=write_table(
            tmp_path / "feed.parquet", reports, schemas.INCIDENT_REPORTS
        ),
        output=f"{tmp_path}/out",
    )
    assert sorted(map(tuple, out.read("totals").drop("attack_type").collect())) == [
        (2024, 0, 0.0, 0, 1),
        (2025, 1, 50.0, 1, 0),
    ]


@pytest.mark.parametrize("mistaken_loss", [math.inf, 1e300])
def test_correcting_extreme_loss_restores_group_totals(spark, tmp_path, mistaken_loss):
    incidents = [
        make_incident(1, **{LOSS: mistaken_loss}),
        make_incident(2, **{LOSS: 0.25}),
    ]
    correction = [make_report(1, 1, 10, **{LOSS: "1.5"})]
    out = intake.refresh_totals(
        spark,
        incidents=write_table(
            tmp_path / "stored.parquet", incidents, schemas.INCIDENTS
        ),
        reports=write_table(
            tmp_path / "feed.parquet", correction, schemas.INCIDENT_REPORTS
        ),
        output=f"{tmp_path}/out",
    )
    assert tuple(out.read("totals").first()) == (2024, "Ransomware", 2, 1.75, 1, 1)


def get_refresh_inputs(data_dir: str) -> dict[str, str]:
    tables = {
        "incidents": "incidents",
        "reports": "incident_reports",
        "requests": "request_bodies",
    }
    return {option: f"{data_dir}/{table}.parquet" for option, table in tables.items()}


def test_full_refresh_validates_all_inputs_before_writing(spark, small_dir, tmp_path):
    inputs = get_refresh_inputs(small_dir) | {
        "requests": f"{small_dir}/raw_scores.parquet"
    }
    with pytest.raises(InputError, match="lacks the columns request_id"):
        refresh.full_refresh(spark, **inputs, output=f"{tmp_path}/out")
    assert not Path(tmp_path, "out").exists()


def test_failed_refresh_publishes_nothing_and_resumes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def run_refresh() -> list[dict]:
        refresh.full_refresh(
            spark, **get_refresh_inputs(awkward_dir), output=str(tmp_path)
        )
        out = OutputFolder(spark, str(tmp_path))
        return [
            {"dataset": name, "row_count": out.read(name).count()}
            for name in refresh.DATASETS
        ]

    with monkeypatch.context() as crash_patch:
        crash_patch.setattr(refresh, "write_model", stop)
        with pytest.raises(SimulatedCrash):
            run_refresh()
    assert OutputFolder(spark, str(tmp_path)).names == []

    expected = run_sql(intake_sql.FULL_REFRESH, awkward_dir).to_pylist()
    for completed_stages in (
        ["write_merged", "write_profiles"],
        ["write_model", "write_scores"],
    ):
        for stage in completed_stages:
            monkeypatch.setattr(refresh, stage, stop)
        assert_same_rows(run_refresh(), expected)
