"""Tests that physical query plans keep execution distributed."""

import pytest
from pyspark.sql import functions as F

from aftermath.errors import JobError
from aftermath.model.vocabulary import learn_vocabulary, look_up_values
from aftermath.plans import staging
from aftermath.plans.joins import cross_join_options, lookup_join
from aftermath.plans.ranking import with_position
from aftermath.plans.staging import materialize_with_size
from aftermath.queries.catalog import QUERIES
from aftermath.schemas import DIMENSIONS
from tests.support import assert_same_rows, get_physical_plan, records, settings

NUM_ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    return spark.range(0, NUM_ROWS, 1, 48).withColumn(
        "key", F.expr("IF(id % 2 = 0, 0, id % 100)")
    )


def get_max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_small_lookup_uses_broadcast_join(spark, skewed):
    lookup = materialize_with_size(
        spark.range(50).selectExpr("id AS key", "id + 1 AS found")
    )
    plan = get_physical_plan(lookup_join(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_large_lookup_distributes_skewed_key_across_partitions(
    spark, skewed, as_if_huge
):
    lookup = materialize_with_size(
        spark.range(50).selectExpr("id AS key", "id + 1 AS found")
    )
    joined_df = lookup_join(skewed, lookup, ["key"])
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        joined_df.filter("found <=> IF(key < 50, key + 1, NULL)").count()
        == joined_df.count()
        == NUM_ROWS
    )
    assert get_max_partition_size(joined_df) < NUM_ROWS / 3


def test_mixed_cardinality_lookup_broadcasts_small_dimensions_without_materializing_input(
    spark,
):
    country_expr = "IF(id % 5 = 0, 'note ' || id, 'Norland') AS country"
    other_exprs = [f"string(id % 3) AS {name}" for name in DIMENSIONS[1:]]
    features_df = spark.range(NUM_ROWS).selectExpr("id", country_expr, *other_exprs)
    vocabulary = materialize_with_size(learn_vocabulary(features_df))
    expected_df = look_up_values(features_df, vocabulary, "slot")
    with settings(spark, {staging.BROADCAST_LIMIT_SETTING: "10000"}):
        actual_df = look_up_values(features_df, vocabulary, "slot")
    plan = get_physical_plan(actual_df)
    assert (
        plan.count("BroadcastHashJoin") == 5
        and "SortMergeJoin" in plan
        and "Range (0" in plan
    )
    assert_same_rows(records(actual_df), records(expected_df))


def test_string_length_counts_toward_broadcast_limit(spark):
    with settings(spark, {staging.BROADCAST_LIMIT_SETTING: "10000"}):
        assert materialize_with_size(
            spark.range(10).withColumn("text", F.lit("x"))
        ).fits_broadcast
        for value in (F.lit("x" * 2000), F.array(F.lit("x" * 2000))):
            assert not materialize_with_size(
                spark.range(10).withColumn("text", value)
            ).fits_broadcast


def test_ranking_distributes_skewed_group_across_partitions(spark, skewed, as_if_huge):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        ranked_df = with_position(skewed, [F.desc("id")], within=["key"])
        hot_key_df = ranked_df.filter("key = 0")
        assert (
            hot_key_df.filter(f"position = ({NUM_ROWS} - id) / 2").count()
            == NUM_ROWS / 2
        )
        assert get_max_partition_size(ranked_df) < NUM_ROWS / 16


def test_cross_join_with_empty_options_returns_no_rows(spark):
    options_df = spark.range(3).toDF("option")
    assert (
        cross_join_options(spark.range(2), options_df, "option").distinct().count() == 6
    )
    assert (
        cross_join_options(spark.range(2), options_df.limit(0), "option").count() == 0
    )


def test_scratch_dir_is_under_shared_checkpoint_dir(spark, monkeypatch):
    staging.get_checkpoint_dir(spark)
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared"}.get
    )
    assert staging.get_scratch_dir(spark).startswith("hdfs:///shared/")
    assert staging.get_scratch_dir(spark) != staging.get_scratch_dir(spark)


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_dir(spark)


@pytest.mark.parametrize(
    "name",
    [
        "parse_requests",
        "request_outcomes_by_caller",
        "unseen_categories",
        "feature_drift",
    ],
)
def test_both_json_parsing_paths_are_planned_once_without_python_udfs(
    spark, small_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert (plan.count("from_json("), plan.count("regexp_replace(")) == (2, 3)
    assert "Python" not in plan and "Arrow" not in plan


def test_build_features_avoids_shuffle_and_pushes_down_filters(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_physical_plan(QUERIES["build_features"](spark, small_dir))
    assert "Exchange" not in plan
    assert "GreaterThanOrEqual(year,2015)" in plan
    assert "resolution_time_hours" not in plan


def test_costliest_incidents_applies_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(QUERIES["costliest_incidents"](spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_kpis",
        "dimension_breakdown",
        "frequent_attack_patterns",
        "fill_request_defaults",
        "compare_releases",
    ],
)
def test_totals_and_comparisons_avoid_cross_joins(spark, small_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
