"""Tests that all scoring paths produce consistent, plausible predictions."""

import pandas as pd
import pytest
from pyspark.ml.feature import SQLTransformer

from aftermath import schemas
from aftermath.errors import JobError, ModelNotFoundError
from aftermath.jobs import scoring as jobs
from aftermath.operators.predictions import PREDICTED_DAYS, PREDICTED_HOURS
from aftermath.queries import requests_sql, scoring, scoring_sql, training_sql
from aftermath.queries.folder import DataFolder
from aftermath.queries.shared_sql import IS_VALID_REQUEST, USABLE_INCIDENTS
from aftermath.schemas import HOURS, LOSS
from tests.made_up import request
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    table_rows,
    write_table,
)

CONSTANT_PREDICTION_SQL = "SELECT *, 2 AS prediction FROM __THIS__"


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def attack_means(medium_dir) -> pd.Series:
    usable_df = run_sql(f"WITH {USABLE_INCIDENTS} FROM usable", medium_dir).to_pandas()
    return usable_df.groupby("attack_type")[HOURS].mean()


@pytest.fixture(scope="module")
def answers(spark, medium_dir) -> pd.DataFrame:
    return to_pandas(scoring.score_requests(spark, medium_dir))


@pytest.fixture(scope="module")
def form_answers(spark, medium_dir) -> pd.DataFrame:
    return to_pandas(scoring.score_form_entries(spark, medium_dir))


def test_requests_get_expected_status_and_plausible_predictions(
    answers, attack_means, medium_dir
):
    expected_df = run_sql(scoring_sql.SCORE_WITH_SUPPLIED_MODEL, medium_dir).to_pandas()
    matched_df = answers.merge(expected_df, on=["request_id", "status"])
    assert len(matched_df) == len(answers) == len(expected_df)
    assert answers[answers.status != "scored"].iloc[:, 2:].isna().all(axis=None)

    scored_df = answers.merge(
        run_sql(requests_sql.STREAM_REQUEST_FEATURES, medium_dir).to_pandas()
    )
    assert set(zip(scored_df.model, scored_df.unit)) == {("Random Forest", "hours")}
    assert (
        scored_df[PREDICTED_HOURS].corr(scored_df.attack_type.map(attack_means)) > 0.6
    )
    assert scored_df[PREDICTED_HOURS].corr(scored_df.log_financial_loss) > 0.4


def test_streaming_predictions_match_batch(spark, answers, medium_dir):
    streamed_df = to_pandas(scoring.score_request_stream(spark, medium_dir))
    assert len(streamed_df.merge(answers)) == len(streamed_df) == len(answers)
    rejected_ids = (
        run_sql(requests_sql.REJECTED_REQUESTS, medium_dir).to_pandas().request_id
    )
    assert (
        streamed_df.error_count
        == streamed_df.request_id.map(rejected_ids.value_counts()).fillna(0)
    ).all()


def test_form_entries_get_predictions_with_display_labels(
    form_answers, attack_means, medium_dir
):
    valid_entries_sql = (
        f"FROM ({requests_sql.FILL_REQUEST_DEFAULTS}) WHERE {IS_VALID_REQUEST}"
    )
    valid_df = run_sql(valid_entries_sql, medium_dir).to_pandas()
    assert len(form_answers) == len(table_rows(medium_dir, "form_entries"))
    assert set(form_answers[form_answers.status != "rejected"].entry_id) == set(
        valid_df.entry_id
    )

    scored_df = form_answers[form_answers.status == "scored"].merge(valid_df)
    assert (
        scored_df.hours_label == scored_df[PREDICTED_HOURS].map("{:.2f} Hours".format)
    ).all()
    assert (
        scored_df.days_label == scored_df[PREDICTED_DAYS].map("{:.2f} Days".format)
    ).all()
    assert (
        scored_df[PREDICTED_HOURS].corr(
            scored_df.attack_type.str.strip().map(attack_means)
        )
        > 0.6
    )


def test_submitted_request_prediction_matches_form_entry(spark, medium_dir, tmp_path):
    data_folder = DataFolder(spark, medium_dir)
    form_out = jobs.score_form_entries(
        spark,
        model=data_folder.model_path(),
        entries=data_folder.path("form_entries"),
        incidents=data_folder.path("incidents"),
        output=f"{tmp_path}/form",
    )
    scored_entries = records(form_out.read("answers"))
    bodies = [request(row["entry_id"], **row["request"]) for row in scored_entries]
    requests_path = write_table(
        tmp_path / "bodies.parquet", bodies, schemas.REQUEST_BODIES
    )
    out = jobs.score_requests(
        spark,
        model=data_folder.model_path(),
        requests=requests_path,
        output=str(tmp_path),
    )
    assert dict(
        out.read("predictions").select("request_id", PREDICTED_HOURS).collect()
    ) == {row["entry_id"]: row[PREDICTED_HOURS] for row in scored_entries}


def test_open_incidents_are_scored(spark, attack_means, medium_dir):
    open_incidents_sql = (
        f"{training_sql.BUILD_FEATURES} AND coalesce(isnan({HOURS}), true)"
    )
    expected_df = run_sql(open_incidents_sql, medium_dir).to_pandas()
    predictions_df = to_pandas(scoring.predict_open_incidents(spark, medium_dir))
    assert sorted(predictions_df.incident_id) == sorted(expected_df.incident_id)
    joined_df = predictions_df.merge(expected_df)
    assert (
        joined_df[PREDICTED_HOURS].corr(joined_df.attack_type.map(attack_means)) > 0.6
    )


def test_each_entry_is_scored_for_every_defense_scenario(
    spark, form_answers, medium_dir
):
    scenarios_df = to_pandas(scoring.defense_what_if(spark, medium_dir))
    incidents = table_rows(medium_dir, "incidents")
    defenses = {(row["defense_mechanism"] or "").strip() for row in incidents}
    entry_ids = run_sql(training_sql.ENCODE_FEATURES, medium_dir)[
        "entry_id"
    ].to_pylist()
    assert sorted(zip(scenarios_df.entry_id, scenarios_df.defense_mechanism)) == sorted(
        (entry_id, defense) for entry_id in entry_ids for defense in defenses - {""}
    )
    sorted_df = scenarios_df.sort_values([PREDICTED_HOURS, "defense_mechanism"])
    assert (sorted_df.groupby("entry_id").cumcount() + 1 == sorted_df.position).all()
    current_df = scenarios_df[scenarios_df.is_current]
    assert len(current_df.merge(form_answers)) == len(current_df) > 0.9 * len(entry_ids)


def test_scoring_is_idempotent_and_records_reasons_for_unscored_requests(
    spark, tmp_path
):
    rows = [request(1), request(1), request(2, year=1999), request(3, **{LOSS: 1e305})]
    requests_path = write_table(
        tmp_path / "bodies.parquet", rows, schemas.REQUEST_BODIES
    )
    for _ in range(2):
        out = jobs.score_requests(
            spark,
            model=SQLTransformer(statement=CONSTANT_PREDICTION_SQL),
            requests=requests_path,
            output=str(tmp_path),
        )
    assert (
        index_by_key(out.read("predictions"), "request_id")[1][PREDICTED_DAYS] == 0.08
    )
    expected_failures = {
        2: ("rejected", "invalid", {"field": "year", "rule": "range"}),
        3: (
            "failed",
            "non_finite_feature",
            {"field": "loss_per_user_usd", "rule": "not_finite"},
        ),
    }
    assert index_by_key(out.read("unscored_requests"), "request_id") == {
        key: rows[key] | {"status": status, "reason": reason, "errors": [error]}
        for key, (status, reason, error) in expected_failures.items()
    }


def test_missing_model_raises_without_writing_output(spark, small_dir, tmp_path):
    requests_path = f"{small_dir}/request_bodies.parquet"
    with pytest.raises(ModelNotFoundError):
        jobs.score_requests(
            spark,
            model=f"{tmp_path}/model",
            requests=requests_path,
            output=str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_predictions_can_be_written_as_parquet(spark, awkward_dir, tmp_path):
    options = {"scores": f"{awkward_dir}/raw_scores.parquet", "output": str(tmp_path)}
    out = jobs.format_scores(spark, **options, file_format="parquet")
    expected = run_sql(scoring_sql.FORMAT_PREDICTIONS, awkward_dir).to_pylist()
    assert_same_rows(records(spark.read.parquet(*out.paths("predictions"))), expected)
    with pytest.raises(JobError, match="format"):
        jobs.format_scores(spark, **options, file_format="xls")


def test_request_with_failed_prediction_is_quarantined_once_with_its_body(
    spark, tmp_path
):
    attack_sources = ["Insider", "Activist", "Employee", " Contractor", "Lone Actor"]
    rows = [
        request(request_id, attack_source=source)
        for request_id, source in enumerate(attack_sources)
    ]
    requests_path = write_table(
        tmp_path / "requests.parquet", rows * 2, schemas.REQUEST_BODIES
    )
    prediction_sql = f"SELECT *, {scoring.UNRELIABLE_RULE} AS prediction FROM __THIS__"
    for _ in range(2):
        model = SQLTransformer(statement=prediction_sql)
        output_dir = f"{tmp_path}/out"
        jobs.score_requests(
            spark, model=model, requests=requests_path, output=output_dir
        )

    predictions = index_by_key(
        spark.read.json(f"{output_dir}/predictions"), "request_id"
    )
    assert {key: row[PREDICTED_HOURS] for key, row in predictions.items()} == {
        0: 44.6,
        1: 0,
        2: 0,
    }
    quarantined_df = spark.read.parquet(f"{output_dir}/unscored_requests")
    assert sorted(
        quarantined_df.select("request_id", "body", "status", "reason").collect()
    ) == [
        (3, rows[3]["body"], "failed", "no_prediction"),
        (4, rows[4]["body"], "failed", "infinite_prediction"),
    ]
