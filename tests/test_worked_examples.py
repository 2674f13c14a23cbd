"""Query tests on small synthetic tables with hand-calculated expected results."""

from datetime import date
from math import log, nan, sqrt

import pytest

from aftermath.queries.catalog import QUERIES
from aftermath.schemas import HOURS, LOSS, NUMERIC_FEATURES, USERS, YEAR
from tests.made_up import (
    make_timestamp,
    make_incident,
    make_report,
    request,
    score,
    write_data_folder,
)
from tests.support import records


@pytest.fixture
def tables(spark, tmp_path):
    """Write the given tables and return a function that runs a query and collects sorted rows."""

    def write_tables(**rows_by_table: list[dict]):
        data_dir = write_data_folder(tmp_path, rows_by_table)

        def run_query(query_name: str, *columns: str) -> list[tuple]:
            result_rows = records(
                QUERIES[query_name](spark, data_dir).select(*columns or "*")
            )
            rounded_rows = [
                tuple(
                    round(value, 6) if isinstance(value, float) else value
                    for value in row.values()
                )
                for row in result_rows
            ]
            return sorted(
                rounded_rows, key=lambda row: [(value is None, value) for value in row]
            )

        return run_query

    return write_tables


def test_builds_numeric_features(tables):
    inputs = [(2024, 50.0, 100_000), (2015, 0.0, 0), (2030, 50.0, 0), (2020, 1.0, 1)]
    rows = [
        make_incident(n, **dict(zip((YEAR, LOSS, USERS), row)))
        for n, row in enumerate(inputs)
    ]
    assert tables(incidents=rows)(
        "build_features", "incident_id", *NUMERIC_FEATURES
    ) == [
        (0, 9, 3.931826, 11.512935, 500.0),
        (1, 0, 0.0, 0.0, 0.0),
        (2, 15, 3.931826, 0.0, 0.0),
        (3, 5, 0.693147, 0.693147, 1_000_000.0),
    ]


def test_formats_predictions(tables):
    raw_hours = [-3.2, nan, 2.675, 3.0, 3.004, 36.125, 1234.5]
    run_query = tables(
        raw_scores=[
            score(score_id, 1, 0, hours) for score_id, hours in enumerate(raw_hours)
        ]
    )
    assert run_query(
        "format_predictions", "score_id", "hours_label", "predicted_resolution_days"
    ) == [
        (0, "0.00 Hours", 0.0),
        (1, "0.00 Hours", 0.0),
        (2, "2.67 Hours", 0.11),
        (3, "3.00 Hours", 0.12),
        (4, "3.00 Hours", 0.13),
        (5, "36.12 Hours", 1.51),
        (6, "1234.50 Hours", 51.44),
    ]


def test_computes_drill_down_aggregates(tables):
    inputs = [(2020, "A", 1.0, 10.0), (2021, "A", 3.0, 20.0), (2021, "A", 3.0, 30.0)]
    inputs.append((2021, "B", 4.0, 100.0))
    columns = (YEAR, "attack_type", LOSS, HOURS)
    run_query = tables(
        incidents=[
            make_incident(n, **dict(zip(columns, row))) for n, row in enumerate(inputs)
        ]
    )
    assert run_query("attack_trends") == [
        (2020, "A", 1, 1.0, 1.0, 0, None),
        (2021, "A", 2, 0.666667, 6.0, 1, 1.0),
        (2021, "B", 1, 0.333333, 4.0, 0, None),
    ]
    assert run_query(
        "costliest_incidents", "incident_id", "position", "loss_share"
    ) == [
        (0, 1, 1.0),
        (1, 2, 0.3),
        (2, 3, 0.3),
        (3, 1, 0.4),
    ]
    assert run_query("resolution_percentiles") == [
        ("Norland", 4, 40.0, 20.0, 100.0, 100.0)
    ]
    assert run_query("frequent_attack_patterns", "attack_type", "estimated_count") == [
        ("A", 3),
        ("B", 1),
    ]
    cube = run_query("dashboard_cube")
    assert len(cube) == (1 + 2 + 2 + 3) * 4
    assert {(2021, None, "A", None, 2, 6.0, 25.0), (*[None] * 4, 4, 11.0, 40.0)} <= set(
        cube
    )


def test_computes_request_monitoring_metrics(tables):
    drifted_request = request(1, country=" Sudland")
    rows = [
        drifted_request,
        drifted_request,
        request(2, 5, None, country="Sudland"),
        request(3, year=1999),
    ]
    run_query = tables(
        incidents=[make_incident(1), make_incident(2)], request_bodies=rows
    )
    drift = {feature: metrics for feature, *metrics in run_query("feature_drift")}
    assert drift.pop("country") == [2, round(4 / 3 * log(5), 6)]
    assert list(drift.values()) == [[1, 0.0]] * 9
    assert run_query("unseen_categories") == [
        ("country", "Sudland", 2, 1, make_timestamp(0), make_timestamp(5))
    ]
    assert run_query("request_outcomes_by_caller") == [
        (1, date(2026, 1, 1), 2, 1, 0, 1, 0, 1),
        (None, date(2026, 1, 1), 1, 0, 0, 0, 0, 1),
    ]


def test_computes_release_metrics(tables):
    run_query = tables(
        incidents=[
            make_incident(1, **{HOURS: 10.0}),
            make_incident(2, **{HOURS: 30.0}),
        ],
        raw_scores=[
            *(score(1, 1, 0, 99.0), score(2, 1, 1, 13.0), score(3, 2, 0, 26.0)),
            *(score(4, 1, 0, -5.0, release_id=2), score(5, 2, 0, 30.0, release_id=2)),
        ],
    )
    assert run_query("evaluate_releases") == [
        (1, 2, round(sqrt(12.5), 6), 3.5, 0.875, 10.0),
        (2, 2, round(sqrt(50), 6), 5.0, 0.5, 10.0),
    ]
    assert run_query("compare_releases") == [(1, 2, 2, 3.5, 5.0, 1, 1)]
    assert run_query("prediction_calibration") == [
        (1, 12, 1, 13.0, 10.0, 0),
        (1, 24, 1, 26.0, 30.0, 1),
        (2, 0, 1, 0.0, 10.0, 1),
        (2, 24, 1, 30.0, 30.0, 0),
    ]
    assert (1, "country", "Norland", 2, 19.5, 20.0, 3.535534, 3.5) in run_query(
        "error_by_segment"
    )


@pytest.mark.parametrize(
    ("loss", "hours"), [(3.0, 1.0), (1e160, 1e200), (1e-200, 1e-200)]
)
def test_feature_scores_are_scale_invariant(tables, loss, hours):
    inputs = [("A", 0.0, 0.0), ("B", 0.0, hours), ("B", loss, 2 * hours)]
    columns = ("attack_type", LOSS, HOURS)
    run_query = tables(
        incidents=[
            make_incident(n, **dict(zip(columns, row))) for n, row in enumerate(inputs)
        ]
    )
    scores = dict(run_query("select_features", "feature", "score"))
    varying_features = [
        "attack_type=A",
        "attack_type=B",
        "log_financial_loss",
        "loss_per_user_usd",
    ]
    assert {name: scores.pop(name) for name in varying_features} == dict.fromkeys(
        varying_features, 0.75
    )
    assert list(scores.values()) == [0.0] * 7


def test_one_hot_encodes_known_categories_and_counts_unseen(tables):
    run_query = tables(
        incidents=[make_incident(1, country="B"), make_incident(2, country=" A ")],
        form_entries=[
            make_incident(0, entry_id=1, country="B"),
            make_incident(0, entry_id=2, country="new"),
        ],
    )
    assert run_query(
        "encode_features", "entry_id", "width", "active_slots", "unseen_count"
    ) == [
        (1, 11, [1, 2, 3, 4, 5, 6], 0),
        (2, 11, [2, 3, 4, 5, 6], 1),
    ]


def test_audits_csv_files(tables):
    raw_lines = ["year,note", "2020,a", "", '2020,"open', "2020,a,b", "2021"]
    rows = [
        {"file_id": 1, "line_no": n, "line_text": text}
        for n, text in enumerate(raw_lines, 1)
    ]
    run_query = tables(
        incident_csv_lines=[*rows, {"file_id": 2, "line_no": 2, "line_text": "2020"}]
    )
    with_header, without_header = run_query("csv_file_audit")
    assert with_header[:6] == (1, 2, 0, 1, 1, 1) and with_header[7] == ["note"]
    assert len(with_header[6]) == 10 and YEAR not in with_header[6]
    assert without_header == (2, 0, 1, 0, 0, 0, None, None)


def test_rejects_and_audits_invalid_reports(tables):
    invalid_report = make_report(2, 7, 0, year="2031", country=" ")
    run_query = tables(
        incident_reports=[make_report(1, 7, 0), invalid_report, invalid_report]
    )
    assert run_query("rejected_reports") == [
        (2, "country", "missing"),
        (2, YEAR, "out_of_range"),
    ]
    audit = {row[1]: row[2:] for row in run_query("report_quality_audit")}
    assert (audit["country"], audit[YEAR]) == ((1, 0, 0, 1, 1), (0, 0, 1, 1, 0))
