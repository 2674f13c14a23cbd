"""Tests that streaming jobs match batch results across crashes and restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.feature import SQLTransformer

from aftermath import schemas
from aftermath.errors import InputError, JobError, ModelNotFoundError
from aftermath.queries import (
    dashboard_sql,
    intake_sql,
    releases_sql,
    requests_sql,
    scoring_sql,
)
from aftermath.queries.folder import TABLES
from aftermath.queries.scoring import RULE_OF_THUMB
from aftermath.sources.outputs import OutputFolder
from aftermath.streaming.feed import (
    BATCH_LIMIT_SETTING,
    FileStreamSource,
    create_replay_source,
)
from aftermath.streaming.incidents import stream_reports, stream_totals
from aftermath.streaming.requests import stream_features, stream_scores, stream_volume
from aftermath.streaming.scores import stream_latest_predictions, stream_release_errors
from tests.made_up import make_incident
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    run_sql,
    settings,
    table_rows,
    write_table,
)


@pytest.fixture
def run_with_crashes(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a streaming job over three files, injecting crashes before batch 0 and after batch 1
    are published. The last file arrives once the job has caught up and is backdated 30 days.
    """

    def run_job(job, table: str, **options) -> OutputFolder:
        rows = table_rows(awkward_dir, table)
        original_publish = OutputFolder.publish

        def write_input_file(part: int) -> None:
            write_table(
                tmp_path / "inbox" / f"{part}.parquet", rows[part::3], TABLES[table]
            )

        def run_stream() -> OutputFolder:
            source = FileStreamSource(f"{tmp_path}/inbox", bytes_per_batch=1)
            return job(spark, source, output=f"{tmp_path}/out", **options)

        def crash_before_first_publish(
            out: OutputFolder, batch: int | None = None
        ) -> None:
            assert batch != 0, "crash"
            original_publish(out, batch)

        def crash_after_second_publish(
            out: OutputFolder, batch: int | None = None
        ) -> None:
            original_publish(out, batch)
            assert batch != 1, "crash"

        write_input_file(0)
        write_input_file(1)
        for failing_publish in (crash_before_first_publish, crash_after_second_publish):
            with monkeypatch.context() as patch:
                patch.setattr(OutputFolder, "publish", failing_publish)
                with pytest.raises(StreamingQueryException, match="crash"):
                    run_stream()
        assert run_stream().last_batch == 1
        write_input_file(2)
        os.utime(tmp_path / "inbox" / "2.parquet", (0, time.time() - 30 * 24 * 3600))
        assert run_stream().last_batch == 2
        return OutputFolder(spark, f"{tmp_path}/out")

    return run_job


@pytest.fixture
def assert_matches(awkward_dir):
    def assert_matches_sql(df, reference_sql: str) -> None:
        expected = run_sql(reference_sql, awkward_dir)
        assert_same_rows(
            records(df.select(*expected.column_names)), expected.to_pylist()
        )

    return assert_matches_sql


def test_scores_match_batch_after_crashes(run_with_crashes, assert_matches):
    model = SQLTransformer(
        statement=f"SELECT *, {RULE_OF_THUMB} AS prediction FROM __THIS__"
    )
    out = run_with_crashes(stream_scores, "request_bodies", model=model)
    outcomes_sql = f"({scoring_sql.SCORE_WITH_SUPPLIED_MODEL})"
    scored_sql = (
        f"SELECT * EXCLUDE (status) FROM {outcomes_sql} WHERE status = 'scored'"
    )
    assert_matches(out.read("predictions"), scored_sql)
    unscored_sql = (
        f"SELECT request_id, status FROM {outcomes_sql} WHERE status <> 'scored'"
    )
    assert_matches(out.read("unscored_requests"), unscored_sql)


def test_features_match_batch_after_crashes(run_with_crashes, assert_matches):
    out = run_with_crashes(stream_features, "request_bodies")
    assert_matches(out.read("features"), requests_sql.STREAM_REQUEST_FEATURES)
    quarantined = index_by_key(out.read("quarantined_requests"), "request_id")
    assert sorted(
        [*quarantined, *index_by_key(out.read("features"), "request_id")]
    ) == list(range(400))
    assert all(row["errors"] for row in quarantined.values())


def test_hourly_volume_matches_batch_after_crashes(run_with_crashes, assert_matches):
    out = run_with_crashes(stream_volume, "request_bodies")
    assert_matches(out.read("hourly_volume"), requests_sql.STREAM_REQUEST_VOLUME)


def test_report_upserts_match_batch_after_crashes(
    run_with_crashes, assert_matches, awkward_dir
):
    incidents_path = f"{awkward_dir}/incidents.parquet"
    out = run_with_crashes(stream_reports, "incident_reports", incidents=incidents_path)
    assert_matches(out.read("incidents"), intake_sql.UPSERT_INCIDENTS)
    expected_counts = dict(
        zip(*run_sql(intake_sql.FULL_REFRESH, awkward_dir).to_pydict().values())
    )
    quarantined = index_by_key(out.read("quarantined_reports"), "report_id")
    assert len(quarantined) == expected_counts["quarantined_reports"]


def test_totals_match_batch_after_crashes(run_with_crashes, assert_matches):
    out = run_with_crashes(stream_totals, "incidents")
    assert_matches(out.read("totals"), dashboard_sql.STREAM_DASHBOARD_TOTALS)


def test_latest_predictions_match_batch_after_crashes(run_with_crashes, assert_matches):
    out = run_with_crashes(stream_latest_predictions, "raw_scores")
    assert_matches(
        out.read("latest_predictions"), scoring_sql.UPSERT_LATEST_PREDICTIONS
    )


def test_release_errors_match_batch_after_crashes(
    run_with_crashes, assert_matches, awkward_dir
):
    incidents_path = f"{awkward_dir}/incidents.parquet"
    out = run_with_crashes(
        stream_release_errors, "raw_scores", incidents=incidents_path
    )
    assert_matches(out.read("daily_errors"), releases_sql.STREAM_RELEASE_ERROR)


def test_replay_uses_multiple_batches_and_copies_only_tables_with_few_files(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    source = create_replay_source(
        spark, f"{small_dir}/incidents.parquet", schemas.INCIDENT_RECORDS
    )
    assert stream_totals(spark, source, output=str(tmp_path)).last_batch == 2
    assert (
        create_replay_source(spark, source.location, schemas.INCIDENT_RECORDS) == source
    )
    assert spark.conf.getAll == original_conf
    assert list(
        tmp_path.glob("_stream/state/0/0/*.changelog")
    ), "the state is not in RocksDB"


def test_large_table_streams_in_place_in_size_limited_batches(spark, tmp_path):
    for index in range(12):
        rows = [make_incident(index, attack_type=f"kind {index:02}")]
        file_path = write_table(
            tmp_path / "table" / f"{index}.parquet", rows, schemas.INCIDENTS
        )
    two_file_limit_per_core = (
        int(2.1 * os.path.getsize(file_path)) // spark.sparkContext.defaultParallelism
    )
    with settings(spark, {BATCH_LIMIT_SETTING: str(two_file_limit_per_core)}):
        source = create_replay_source(
            spark, f"{tmp_path}/table", schemas.INCIDENT_RECORDS
        )
    assert source.location == f"{tmp_path}/table"

    out = stream_totals(spark, source, output=f"{tmp_path}/out")
    assert out.last_batch == 5
    assert out.read("totals").count() == 14
    assert spark.read.parquet(out.paths("totals")[-1]).count() == 4


def test_stream_with_trigger_interval_ingests_files_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    stop_event = Event()
    output_dir = f"{tmp_path}/out"
    source = FileStreamSource(
        f"{tmp_path}/inbox",
        interval="1 second",
        partitions=1,
        should_stop=stop_event.is_set,
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream_totals, spark, source, output=output_dir)
        for batch_id in range(2):
            staged_file = tmp_path / f"{batch_id}.parquet"
            write_table(staged_file, [make_incident(batch_id)], schemas.INCIDENTS)
            staged_file.rename(tmp_path / "inbox" / staged_file.name)
            deadline = time.monotonic() + 120
            while (
                OutputFolder(spark, output_dir).last_batch != batch_id
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
        stop_event.set()
        assert (
            future.result()
            .read("totals")
            .filter("panel = 'all'")
            .first()
            .incident_count
            == 2
        )


def test_stream_fails_fast_on_invalid_source_or_missing_model(
    spark, small_dir, tmp_path
):
    output_dir = f"{tmp_path}/out"
    with pytest.raises(InputError, match="does not exist"):
        stream_totals(spark, FileStreamSource(f"{tmp_path}/absent"), output=output_dir)
    write_table(tmp_path / "scores" / "0.parquet", [], schemas.RAW_SCORES)
    with pytest.raises(InputError, match="lacks the columns country"):
        stream_totals(spark, FileStreamSource(f"{tmp_path}/scores"), output=output_dir)
    with pytest.raises(ModelNotFoundError):
        stream_scores(
            spark,
            FileStreamSource(small_dir),
            model=f"{tmp_path}/absent",
            output=output_dir,
        )
    assert not Path(output_dir).exists()


def test_stream_cannot_resume_without_checkpoint(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    OutputFolder(spark, f"{tmp_path}/out").publish(batch=4)
    with pytest.raises(JobError, match="cannot resume"):
        stream_totals(
            spark, FileStreamSource(f"{tmp_path}/inbox"), output=f"{tmp_path}/out"
        )
