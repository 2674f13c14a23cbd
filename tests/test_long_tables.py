"""Tests for the large-table training and scoring code paths, run on small datasets."""

from collections.abc import Iterator
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from aftermath.errors import MalformedModelError
from aftermath.jobs import training
from aftermath.jobs.training import train_model
from aftermath.model import crowns, evaluation, histogram_forest
from aftermath.model.artifact import load_model, save_artifact
from aftermath.model.forest import (
    MLLIB_LIMIT_SETTING,
    Encoding,
    ForestSettings,
    ResolutionModel,
    Trainer,
)
from aftermath.model.packed_forest import read_forest
from aftermath.model.splits import SEED
from aftermath.model.startup import load_release
from aftermath.model.trees import Node
from aftermath.operators.features import (
    build_scorable_features,
    select_usable_incidents,
)
from aftermath.operators.predictions import PREDICTED_HOURS
from aftermath.plans.staging import materialize
from aftermath.queries import intake, intake_sql, releases, scoring
from aftermath.queries.folder import DataFolder
from aftermath.schemas import DIMENSIONS, FEATURES, HOURS, NUMERIC_FEATURES
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    records,
    run_sql,
    settings,
)

SMALL_FOREST_SETTINGS = ForestSettings(5, 3, 100)


@pytest.fixture(scope="module", autouse=True)
def as_if_long(spark) -> Iterator[None]:
    with settings(spark, {MLLIB_LIMIT_SETTING: "0"}):
        yield


@pytest.fixture(scope="module")
def usable(spark, awkward_dir):
    return select_usable_incidents(DataFolder(spark, awkward_dir).read("incidents"))


@pytest.fixture(scope="module")
def model(usable):
    return Trainer(usable).fit(SMALL_FOREST_SETTINGS)


@pytest.fixture(scope="module")
def trained(spark, awkward_dir, tmp_path_factory):
    incidents = f"{awkward_dir}/incidents.parquet"
    output = str(tmp_path_factory.mktemp("trained"))
    return train_model(spark, incidents=incidents, output=output, trees=4, depth=2)


@pytest.fixture
def in_batches(monkeypatch, trained) -> None:
    """Patch queries to share a small saved model and fail on row-by-row scoring."""

    def fail_on_row_scoring(*_: object) -> None:
        raise AssertionError("The forest was scored one row at a time.")

    monkeypatch.setattr(RandomForestRegressionModel, "transform", fail_on_row_scoring)
    monkeypatch.setattr(DataFolder, "training_output", lambda _: trained)


def as_generic_transformer(model) -> SimpleNamespace:
    """Wrap the model as a generic transformer to bypass forest-specific optimizations."""
    return SimpleNamespace(transform=model.transform)


def predictions(model, df) -> dict[int, float]:
    return dict(model.transform(df).select("incident_id", "prediction").collect())


def test_candidates_with_same_features_reuse_binned_rows_per_fold(usable):
    candidates = [ForestSettings(2, 1), ForestSettings(3, 1)]
    with patch.object(
        histogram_forest, "_blocks", wraps=histogram_forest._blocks
    ) as blocks_spy:
        trials = records(evaluation.cross_validate(usable, candidates, folds=2))
    assert (len(trials), blocks_spy.call_count) == (4, 2)


def test_fit_each_matches_individual_fits(usable):
    candidates = [ForestSettings(3, 2), ForestSettings(2, 1, 100), ForestSettings(2, 1)]
    trainer = Trainer(usable)
    actual = [predictions(model, usable) for model in trainer.fit_each(candidates)]
    assert actual == [
        predictions(trainer.fit(candidate), usable) for candidate in candidates
    ]


def make_training_examples(spark, num_rows: int, num_partitions: int):
    return spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id AS incident_id",
        "array(double(id % 7), double(id % 11), -0.5D * (id % 13)) AS inputs",
        "id % 7 * (id % 11) + sqrt(id % 13) * 9 + sin(id) AS label",
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_blocks_preserve_rows_across_partition_and_batch_sizes(
    spark, monkeypatch, partitions
):
    def collect_blocks(df) -> list[dict]:
        thresholds = [[2.5], [0.5, 4.5], []]
        return records(histogram_forest._blocks(df, 45_000, thresholds).sort("block"))

    df = make_training_examples(spark, 45_000, partitions)
    expected_blocks = collect_blocks(make_training_examples(spark, 45_000, 1))
    monkeypatch.setattr(histogram_forest, "_ROWS_PER_SHIPMENT", 20_000)
    assert collect_blocks(df) == expected_blocks
    labels = np.frombuffer(b"".join(block["labels"] for block in expected_blocks))
    assert sorted(labels) == sorted(df.toArrow()["label"].to_pylist())


def test_tree_without_bootstrap_matches_mllib(spark):
    df = make_training_examples(spark, 9_000, 2).withColumn(
        "features", array_to_vector("inputs")
    )
    [forest] = histogram_forest.fit_forests(df, 9_000, 3, [(1, 4)], bootstrap=False)
    mllib_tree = DecisionTreeRegressor(maxDepth=4, predictionCol="expected").fit(df)
    scored = (
        mllib_tree.transform(forest.transform(df))
        .select("prediction", "expected")
        .toArrow()
    )
    assert scored["prediction"].to_pylist() == pytest.approx(
        scored["expected"].to_pylist()
    )


@pytest.mark.parametrize("row_limit", ["0", "1000"])
def test_batch_scoring_matches_mllib_for_both_training_backends(
    spark, usable, row_limit
):
    with settings(spark, {MLLIB_LIMIT_SETTING: row_limit}):
        model = Trainer(usable).fit(SMALL_FOREST_SETTINGS)
    feature_vector = array_to_vector(model.encoding.inputs())
    encoded_df = model.encoding.with_effects(usable).withColumn(
        "features", feature_vector
    )
    scored_df = evaluation.holdout_predictions(model, usable).select(
        "incident_id", "predicted_hours"
    )
    assert get_physical_plan(scored_df).count("ArrowEvalPython") == 1
    assert dict(scored_df.collect()) == predictions(model.forest, encoded_df)


@pytest.mark.parametrize("depth", [0, 12])
def test_packed_forest_matches_mllib_at_split_boundaries(spark, tmp_path, depth):
    def make_features_df(inputs: np.ndarray):
        table = pa.table(
            {"inputs": inputs.tolist(), "label": inputs[:, 0] * inputs[:, 1]}
        )
        return spark.createDataFrame(table).withColumn(
            "features", array_to_vector("inputs")
        )

    rng = np.random.default_rng(1)
    regressor = RandomForestRegressor(numTrees=7, maxDepth=depth, seed=1)
    forest = regressor.fit(make_features_df(rng.normal(size=(2_000, 3))))
    forest.save(f"{tmp_path}/forest")
    packed = read_forest(spark, f"{tmp_path}/forest", 3)

    edges = np.column_stack(
        [rng.choice([-9, *splits, 9], 500) for splits in packed.thresholds]
    )
    test_df = make_features_df(
        np.vstack([edges, np.nextafter(edges, -np.inf), np.nextafter(edges, np.inf)])
    )
    expected = forest.transform(test_df).select("inputs", "prediction").toArrow()
    predicted = packed.predict(expected["inputs"].combine_chunks())
    assert predicted.to_pylist() == expected["prediction"].to_pylist()


def test_permutation_importance_matches_for_encoded_and_raw_features(model, usable):
    expected = records(
        evaluation.permutation_importance(as_generic_transformer(model), usable)
    )
    with patch.object(model, "transform", wraps=model.transform) as transform_spy:
        assert_same_rows(
            records(evaluation.permutation_importance(model, usable)), expected
        )
    assert set(transform_spy.call_args.args[0].columns).isdisjoint(DIMENSIONS)


def test_full_refresh_scores_in_batches(spark, awkward_dir, in_batches):
    expected = run_sql(intake_sql.FULL_REFRESH, awkward_dir).to_pylist()
    assert_same_rows(records(intake.full_refresh(spark, awkward_dir)), expected)


def test_request_stream_is_scored_in_batches(spark, awkward_dir, in_batches):
    batch_df = scoring.score_requests(spark, awkward_dir)
    streamed_df = scoring.score_request_stream(spark, awkward_dir).select(
        *batch_df.columns
    )
    assert_same_rows(records(streamed_df), records(batch_df))


def predict_hours_with_mllib(model, df, key: str) -> dict[int, float]:
    encoded_df = model.encoding.with_effects(build_scorable_features(df, key))
    inputs = encoded_df.select(key, array_to_vector(model.encoding.inputs())).collect()
    return {row_id: round(model.forest.predict(vector), 2) for row_id, vector in inputs}


def test_open_incidents_are_scored_in_batches(spark, awkward_dir, trained, in_batches):
    incidents_df = DataFolder(spark, awkward_dir).read("incidents")
    open_df = incidents_df.filter(f"{HOURS} IS NULL OR isnan({HOURS})")
    expected = predict_hours_with_mllib(
        load_model(spark, trained.location), open_df, "incident_id"
    )
    scored_df = scoring.predict_open_incidents(spark, awkward_dir)
    assert (
        expected
        and dict(scored_df.select("incident_id", PREDICTED_HOURS).collect()) == expected
    )


def test_form_entries_are_scored_in_batches(spark, awkward_dir, trained, in_batches):
    entries_df = DataFolder(spark, awkward_dir).read("form_entries")
    expected = predict_hours_with_mllib(
        load_model(spark, trained.location), entries_df, "entry_id"
    )
    scored_df = scoring.score_form_entries(spark, awkward_dir).select(
        "entry_id", PREDICTED_HOURS
    )
    assert expected and expected.items() <= dict(scored_df.collect()).items()


def test_candidate_and_current_models_are_evaluated_in_batches(
    spark, awkward_dir, in_batches
):
    candidate, current = (
        releases.retrain_and_promote(spark, awkward_dir).sort("role").collect()
    )
    assert candidate.usable_rows == candidate.training_rows + current.testing_rows
    assert candidate.is_serving == (candidate.rmse < current.rmse) != current.is_serving


def test_loaded_release_scores_in_batches(spark, model, usable, tmp_path, in_batches):
    save_artifact(model, {}, f"{tmp_path}/1")
    release = load_release(spark, f"{tmp_path}/1")
    assert release.status == "ready"
    assert predictions(release.model, usable) == predictions(model, usable)


def test_defense_scenarios_are_scored_in_batches(
    spark, awkward_dir, trained, in_batches
):
    entries_df = DataFolder(spark, awkward_dir).read("form_entries")
    expected = predict_hours_with_mllib(
        load_model(spark, trained.location), entries_df, "entry_id"
    )
    ranked_df = scoring.defense_what_if(spark, awkward_dir)
    assert get_physical_plan(ranked_df).count("ArrowEvalPython") == 1
    current = dict(
        ranked_df.filter("is_current").select("entry_id", PREDICTED_HOURS).collect()
    )
    assert current and current.items() <= expected.items()


def test_histogram_forest_outperforms_baseline(spark, medium_dir, tmp_path, in_batches):
    out = train_model(
        spark, incidents=f"{medium_dir}/incidents.parquet", output=str(tmp_path)
    )
    metrics = out.read("evaluation").first()
    assert metrics.rmse < metrics.baseline_rmse and 0.55 < metrics.r2 < 0.8
    forest = load_model(spark, out.location).forest
    assert forest.getNumTrees == 80 and forest.trees[0].depth == 8


@pytest.mark.parametrize("depth", [0, 3, 8, 11])
def test_traversal_reaches_frontier_with_lookups_only_beyond_depth_eight(depth):
    rng = np.random.default_rng(depth)
    tree = [Node(depth=0)]
    for node in tree:
        if node.depth < depth and (node.depth < 2 or rng.random() < 0.9):
            node.feature, node.bin = rng.integers(12), rng.integers(crowns.BINS - 1)
            node.left, node.right = len(tree), len(tree) + 1
            tree += [Node(node.depth + 1), Node(node.depth + 1)]

    def find_leaf(row: np.ndarray, idx: int = 0) -> int:
        node = tree[idx]
        return (
            idx
            if node.left < 0
            else find_leaf(row, node.left + (row[node.feature] > node.bin))
        )

    bins = rng.integers(crowns.BINS, size=(1_001, 12))
    packed = (bins << np.arange(12) * crowns.BIN_BITS).sum(axis=1)
    crown = histogram_forest._build_frontier(
        tree, [len(tree) - 1], np.zeros((1, 1), int)
    ).crown
    with patch.object(crowns, "add_bins", wraps=crowns.add_bins) as lookup_spy:
        positions, nodes = crown.descend(
            crown.walk(crowns.to_bitmaps(packed, 12))[:1_001], packed
        )
    assert np.all(nodes[positions] == np.array([find_leaf(row) for row in bins]))
    assert lookup_spy.call_count == max(0, depth - 8)


def test_tree_exceeding_bitmap_depth_matches_mllib(spark):
    df = make_training_examples(spark, 7_000, 2).withColumn(
        "features", array_to_vector("inputs")
    )
    [forest] = histogram_forest.fit_forests(df, 7_000, 3, [(1, 11)], bootstrap=False)
    mllib_tree = DecisionTreeRegressor(maxDepth=11, predictionCol="expected").fit(df)
    scored = (
        mllib_tree.transform(forest.transform(df))
        .select("prediction", "expected")
        .toArrow()
    )
    assert scored["prediction"].to_pylist() == pytest.approx(
        scored["expected"].to_pylist()
    )


def test_default_depth_forest_is_scored_using_only_bitmaps(spark, tmp_path):
    df = make_training_examples(spark, 1_001, 2).withColumn(
        "features", array_to_vector("inputs")
    )
    forest = RandomForestRegressor(numTrees=3, maxDepth=8, seed=1).fit(df)
    forest.save(f"{tmp_path}/forest")
    packed = read_forest(spark, f"{tmp_path}/forest", 3)
    assert [(len(tree.crown.tests), tree.crown.steps) for tree in packed.trees] == [
        (8, 0)
    ] * 3

    expected = forest.transform(df).select("inputs", "prediction").toArrow()
    for batch_size in (0, 1, 64, 65, 1_001):
        predicted = packed.predict(expected["inputs"].combine_chunks()[:batch_size])
        assert predicted.to_pylist() == expected["prediction"].to_pylist()[:batch_size]


def track_column_reads(df, column: str):
    """Return an instrumented DataFrame and a function that counts Spark's scans of the column."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def record_read(value: object) -> object:
        read_count.add(1)
        return value

    tracking_udf = F.udf(
        record_read, df.schema[column].dataType, useArrow=False
    ).asNondeterministic()
    return (
        df.withColumn(column, tracking_udf(column)),
        lambda: read_count.value / row_count,
    )


def test_feature_ranking_and_encoding_share_one_dimension_scan(usable):
    tracked_df, get_scan_count = track_column_reads(usable, "attack_type")
    trainer = Trainer(tracked_df)
    assert (
        trainer._encoding(100).effects.count > trainer._encoding(60).effects.count > 0
    )
    assert get_scan_count() == 1


def test_fit_scans_dimension_only_for_aggregation_and_binning(usable):
    tracked_df, get_scan_count = track_column_reads(usable, "attack_type")
    Trainer(tracked_df).fit(ForestSettings(2, 1, 100))
    assert get_scan_count() == 2


@pytest.mark.parametrize("features", [FEATURES, DIMENSIONS[1:], NUMERIC_FEATURES[1:]])
def test_bin_thresholds_from_aggregates_match_row_level_thresholds(usable, features):
    trainer = Trainer(usable)
    encoding = Encoding(list(features), trainer._encoding(60).effects)
    exploded_df = encoding.with_fold_effects(usable).select(
        F.posexplode(encoding.inputs()).alias("input", "value"), F.lit(1).alias("rows")
    )
    expected = histogram_forest._compute_bin_thresholds(exploded_df, len(features))
    assert any(expected)
    assert (
        histogram_forest._compute_bin_thresholds(
            trainer._values(encoding), len(features)
        )
        == expected
    )


def test_multiple_models_are_evaluated_in_one_scan(spark, model, usable, trained):
    models = {"current": model, "candidate": load_model(spark, trained.location)}
    tracked_df, get_scan_count = track_column_reads(usable, "incident_id")
    metrics = records(evaluation.errors_on_test_rows(models, tracked_df))
    assert get_scan_count() == 1
    assert [row["role"] for row in metrics] == list(models)
    for row in metrics:
        expected = evaluation.holdout_metrics(models[row["role"]], usable).first()
        for name in ("testing_rows", "rmse", "mae", "r2"):
            assert row[name] == pytest.approx(expected[name], rel=1e-12)


def test_holdout_rows_are_scored_once_before_and_once_after_saving(
    spark, awkward_dir, tmp_path, monkeypatch
):
    scored_count = spark.sparkContext.accumulator(0)
    original_in_hours = ResolutionModel._in_hours

    def record_prediction(prediction: float) -> float:
        scored_count.add(1)
        return prediction

    tracking_udf = F.udf(
        record_prediction, "double", useArrow=False
    ).asNondeterministic()
    monkeypatch.setattr(
        ResolutionModel,
        "_in_hours",
        lambda self, raw: original_in_hours(self, tracking_udf(raw)),
    )
    incidents = f"{awkward_dir}/incidents.parquet"
    out = train_model(
        spark, incidents=incidents, output=str(tmp_path), trees=2, depth=1
    )
    assert scored_count.value == 2 * out.read("evaluation").first().testing_rows > 0


def test_training_rejects_model_when_reloaded_predictions_differ(
    spark, awkward_dir, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(training, "load_model", lambda *_: model)
    incidents = f"{awkward_dir}/incidents.parquet"
    with pytest.raises(MalformedModelError, match="does not predict"):
        train_model(spark, incidents=incidents, output=str(tmp_path), trees=2, depth=1)


@pytest.mark.parametrize("rows", [1, 6, 32_003])
def test_bootstrap_sample_from_raw_random_bits_matches_per_row_sampling(rows):
    quantiles = histogram_forest._poisson_quantiles()
    rng = np.random.default_rng([SEED, 5, 3])
    expected = quantiles[rng.integers(len(quantiles), size=rows, dtype=np.uint16)]
    sampled_indices, weights = histogram_forest._bootstrap_sample(quantiles, 5, 2, rows)
    assert np.bincount(sampled_indices, weights, rows).tolist() == expected.tolist()
    assert weights.all()


@pytest.mark.parametrize("outlier", [0.0, 1e12])
def test_sibling_histogram_subtraction_produces_same_forest(
    spark, monkeypatch, outlier
):
    label = F.col("label") + F.when(F.col("incident_id") == 7, outlier).otherwise(0.0)
    df = make_training_examples(spark, 40_000, 2).withColumn("label", label)
    thresholds = [np.arange(6) + 0.5, np.arange(10) + 0.5, np.arange(-12, 0) / 2 + 0.25]
    blocks = materialize(histogram_forest._blocks(df, 40_000, thresholds))
    row_count = spark.sparkContext.accumulator(0)
    original_add_rows = histogram_forest._add_rows

    def add_rows_spy(*args: np.ndarray) -> None:
        row_count.add(len(args[-1]))
        original_add_rows(*args)

    def grow_forest() -> tuple[list[Node], int]:
        initial_count = row_count.value
        trees = histogram_forest._grow_trees(
            blocks, histogram_forest._poisson_quantiles(), 3, 4, 4
        )
        return [
            node for tree in trees for node in tree
        ], row_count.value - initial_count

    monkeypatch.setattr(histogram_forest, "_add_rows", add_rows_spy)
    actual_nodes, optimized_row_count = grow_forest()
    monkeypatch.setattr(histogram_forest, "_LEAST_DERIVED_WEIGHT", np.inf)
    monkeypatch.setattr(histogram_forest, "_MOST_PAIRED_SLOTS", 0)
    expected_nodes, baseline_row_count = grow_forest()

    assert 0 < optimized_row_count < 0.7 * baseline_row_count
    for node, expected in zip(actual_nodes, expected_nodes, strict=True):
        assert (node.feature, node.bin, node.weight) == (
            expected.feature,
            expected.bin,
            expected.weight,
        )
        assert node.total == pytest.approx(expected.total, rel=1e-11)


def test_model_comparison_does_not_rescan_merged_table(
    spark, awkward_dir, in_batches, monkeypatch
):
    evaluation_calls = []

    def evaluation_spy(models, df):
        evaluation_calls.append((df.inputFiles(), df.count()))
        return evaluation.errors_on_test_rows(models, df)

    monkeypatch.setattr(releases.jobs, "errors_on_test_rows", evaluation_spy)
    comparison = releases.retrain_and_promote(spark, awkward_dir).first()
    assert evaluation_calls == [([], comparison.testing_rows)]


def test_training_caches_each_usable_row_once(spark, awkward_dir, tmp_path):
    incidents = f"{awkward_dir}/incidents.parquet"
    with patch.object(training, "cached", wraps=training.cached) as cache_spy:
        out = train_model(
            spark, incidents=incidents, output=str(tmp_path), trees=2, depth=1
        )
    metrics = out.read("evaluation").first()
    cached_row_counts = [call.args[0].count() for call in cache_spy.call_args_list]
    assert cached_row_counts == [metrics.training_rows, metrics.testing_rows]
