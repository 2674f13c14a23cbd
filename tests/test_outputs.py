"""Tests for publishing datasets to an output folder."""

import pytest

from aftermath.errors import ConcurrentPublishError, InputError
from aftermath.plans.staging import materialize_with_size
from aftermath.schemas import LONG, TIMESTAMP, build_schema
from aftermath.sources import outputs
from aftermath.sources.outputs import OutputFolder
from aftermath.sources.tables import fingerprint, read_table
from tests.support import make_dataframe


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: OutputFolder(spark, str(tmp_path))


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_writes_become_visible_atomically_on_publish(spark, reopen):
    first_writer = reopen()
    first_writer.write("a", spark.range(1))
    first_writer.publish()

    second_writer = reopen()
    second_writer.write("a", spark.range(2))
    second_writer.write("b", spark.range(3))
    assert reopen().names == ["a"] and ids(reopen().read("a")) == [0]
    second_writer.publish()
    assert reopen().names == ["a", "b"] and ids(reopen().read("a")) == [0, 1]
    assert ids(first_writer.read("a")) == [0]


def test_output_folder_opens_latest_version(reopen):
    for version in range(10):
        out = reopen()
        assert out.version == version
        out.publish()


def test_concurrent_publish_is_rejected(reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.publish()
    with pytest.raises(ConcurrentPublishError):
        second_writer.publish()


def test_appends_are_compacted_without_data_loss(spark, reopen, monkeypatch):
    monkeypatch.setattr(outputs, "_MERGE_RUN", 3)
    out = reopen()
    for i in range(14):
        out.append("log", spark.range(i, i + 1, 1, 1))
    assert ids(out.publish().read("log")) == list(range(14))
    assert len(reopen().paths("log")) == 4


@pytest.mark.parametrize(("table_rows", "is_rewritten"), [(5, True), (200_000, False)])
def test_upserts_rewrite_base_table_only_when_deltas_outgrow_it(
    spark, reopen, monkeypatch, table_rows, is_rewritten
):
    monkeypatch.setattr(outputs, "_MERGE_RUN", 3)
    out = reopen()
    out.upsert("table", spark.range(table_rows).selectExpr("id", "0 AS edition"), "id")
    [base_path] = out.paths("table")
    for version in range(1, 5):
        changes = [{"id": key, "edition": version} for key in (0, version, -version)]
        out.upsert(
            "table",
            make_dataframe(spark, changes, "id long, edition int").coalesce(1),
            "id",
        )
    out.publish()

    result_df = reopen().read("table")
    assert result_df.count() == table_rows + 4
    expected = {key: abs(key) or 4 for key in range(-4, 5)}
    assert dict(result_df.filter("edition > 0").collect()) == expected
    assert dict(
        reopen().read("table", for_keys=materialize_with_size(spark.range(2))).collect()
    ) == {0: 4, 1: 1}
    assert (base_path not in out.paths("table")) == is_rewritten


def test_published_dataset_is_readable_as_input_table(spark, reopen, tmp_path):
    location = f"{tmp_path}/numbers"
    fingerprints = set()
    for num_rows in (1, 2):
        out = reopen()
        out.write("numbers", spark.range(num_rows), "csv")
        out.publish()
        fingerprints |= {fingerprint(spark, [location]), fingerprint(spark, [location])}
    assert ids(read_table(spark, location, build_schema(id=LONG))) == [0, 1]
    assert len(fingerprints) == 2
    with pytest.raises(InputError, match="wrong type"):
        read_table(spark, location, build_schema(id=TIMESTAMP))
    with pytest.raises(InputError, match="No dataset 'letters'"):
        reopen().read("letters")
