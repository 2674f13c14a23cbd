"""Tests for training, saving and evaluating the resolution-time model."""

import json
import math
import shutil
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from aftermath import errors, schemas
from aftermath.jobs.training import train_model
from aftermath.model import evaluation
from aftermath.model.artifact import load_model
from aftermath.model.forest import ForestSettings, Trainer
from aftermath.model.splits import TRAIN, filter_by_split, with_split
from aftermath.operators.features import select_usable_incidents
from aftermath.queries import training
from aftermath.queries.folder import DataFolder
from aftermath.queries.shared_sql import USABLE_INCIDENTS
from aftermath.schemas import FEATURES, HOURS, LOSS
from tests.made_up import make_incident
from tests.support import make_dataframe, index_by_key, records, run_sql, write_table

SMALL_FOREST_SETTINGS = ForestSettings(n_estimators=5, max_depth=4)


def load_usable_incidents(data_dir: str):
    return run_sql(f"WITH {USABLE_INCIDENTS} FROM usable", data_dir).to_pandas()


def usable_rows(spark, data_dir: str):
    return select_usable_incidents(DataFolder(spark, data_dir).read("incidents"))


def predictions(model, df) -> dict[int, float]:
    return dict(model.transform(df).select("incident_id", "prediction").collect())


def train_small_model(spark, incidents: str, output: Path):
    return train_model(spark, incidents=incidents, output=str(output), trees=5, depth=4)


@pytest.fixture(scope="module")
def artifact(spark, awkward_dir, tmp_path_factory) -> Path:
    out = train_small_model(
        spark, f"{awkward_dir}/incidents.parquet", tmp_path_factory.mktemp("out")
    )
    return Path(out.paths("model")[0])


def test_train_test_ratio_is_consistent_across_segments(spark, medium_dir):
    usable_pdf = load_usable_incidents(medium_dir)
    split_pdf = training.split_train_test(spark, medium_dir).toArrow().to_pandas()
    assert sorted(split_pdf.incident_id) == sorted(usable_pdf.incident_id)
    joined_pdf = usable_pdf.merge(split_pdf).assign(everything=1)
    for segment in ("everything", "years_since_2015", "attack_type"):
        for _, group in joined_pdf.groupby(segment):
            assert abs((group.split == "test").mean() - 0.2) <= 2 / math.sqrt(
                len(group)
            )


def test_reported_metrics_are_computed_on_holdout_set(spark, medium_dir):
    [metrics] = records(training.train_resolution_model(spark, medium_dir))
    predictions_pdf = (
        training.holdout_predictions(spark, medium_dir).toArrow().to_pandas()
    )
    joined_pdf = load_usable_incidents(medium_dir).merge(predictions_pdf)
    train = joined_pdf[joined_pdf.split == "train"]
    test = joined_pdf[joined_pdf.split == "test"]
    error = test.predicted_hours - test[HOURS]
    baseline = test.attack_type.map(train.groupby("attack_type")[HOURS].mean())
    baseline_error = baseline.fillna(train[HOURS].mean()) - test[HOURS]

    expected = {
        "usable_rows": len(joined_pdf),
        "training_rows": len(train),
        "testing_rows": len(test),
        "rmse": np.sqrt((error**2).mean()),
        "mae": error.abs().mean(),
        "r2": 1 - (error**2).mean() / test[HOURS].var(ddof=0),
        "baseline_rmse": np.sqrt((baseline_error**2).mean()),
        "n_estimators": 80,
        "max_depth": 8,
        "feature_selection_percentile": 60,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
    assert metrics["rmse"] < metrics["baseline_rmse"] and 0.45 < metrics["r2"] < 0.8
    assert joined_pdf.predicted_hours.between(
        train[HOURS].min(), train[HOURS].max()
    ).all()
    forest = load_model(spark, DataFolder(spark, medium_dir).model_path()).forest
    assert forest.getNumTrees == 80 and forest.trees[0].depth == 8


def test_model_is_independent_of_partitioning_and_holdout_labels(
    spark, awkward_dir, artifact, tmp_path
):
    split_df = with_split(DataFolder(spark, awkward_dir).read("incidents"))
    modified_df = split_df.withColumn(
        HOURS, F.expr(f"IF(split = 'test', {HOURS} * 3, {HOURS})")
    )
    modified_df.repartition(5).write.parquet(f"{tmp_path}/altered")
    train_small_model(spark, f"{tmp_path}/altered", tmp_path / "out")

    usable_df = usable_rows(spark, awkward_dir)
    actual = predictions(load_model(spark, f"{tmp_path}/out/model"), usable_df)
    assert actual == predictions(load_model(spark, str(artifact)), usable_df)


def test_vocabulary_over_broadcast_limit_produces_same_model(
    spark, request, awkward_dir
):
    usable_df = usable_rows(spark, awkward_dir)
    expected = predictions(Trainer(usable_df).fit(SMALL_FOREST_SETTINGS), usable_df)
    request.getfixturevalue("as_if_huge")
    assert (
        predictions(Trainer(usable_df).fit(SMALL_FOREST_SETTINGS), usable_df)
        == expected
    )


def test_high_cardinality_dimension_does_not_cause_overfitting(spark, medium_dir):
    usable_df = usable_rows(spark, medium_dir)
    unique_text_df = usable_df.withColumn(
        "attack_source", F.expr("'note ' || incident_id")
    )
    model = Trainer(filter_by_split(unique_text_df, TRAIN)).fit(
        ForestSettings(n_estimators=20)
    )
    metrics = evaluation.holdout_metrics(model, unique_text_df).first()
    assert metrics.rmse < metrics.baseline_rmse and metrics.r2 > 0.55


def test_model_learns_from_rare_categories(spark):
    rows = [
        make_incident(
            19 * category + i,
            attack_type=f"kind {category}",
            **{HOURS: 10.0001 + 20 * category},
        )
        for category in range(6)
        for i in range(19)
    ]
    usable_df = select_usable_incidents(make_dataframe(spark, rows, schemas.INCIDENTS))
    predicted = predictions(Trainer(usable_df).fit(), usable_df)
    category_predictions = [predicted[19 * category] for category in range(6)]
    assert all(
        current > previous + 1 for previous, current in pairwise(category_predictions)
    )


def test_small_labels_are_not_rounded_during_training(spark):
    rows = [
        make_incident(n, year=2020 + n % 2, **{HOURS: 1e-4 * (1 + n % 2)})
        for n in range(100)
    ]
    usable_df = select_usable_incidents(make_dataframe(spark, rows, schemas.INCIDENTS))
    predicted = predictions(Trainer(usable_df).fit(), usable_df)
    assert 1e-4 <= predicted[0] < predicted[1] <= 2e-4


def test_artifact_contains_model_metadata(artifact):
    metadata = json.loads((artifact / "metadata.json").read_text())
    assert list(metadata) == schemas.MODEL_METADATA.names
    assert json.loads((artifact / "manifest.json").read_text())["metrics"] == metadata


@pytest.mark.parametrize(
    ("manifest", "error"),
    [
        ('{"model": {"feat', errors.MalformedModelError),
        ("[]", errors.MalformedModelError),
        ('{"model": {}}', errors.MalformedModelError),
        (
            '{"model": {"features": ["country"], "hours_range": [0, 1]}}',
            errors.MalformedModelError,
        ),
        ('{"metrics": {}}', errors.EmptyArtifactError),
    ],
)
def test_corrupt_artifact_raises_specific_error(
    spark, artifact, tmp_path, manifest, error
):
    # The manifests are synthetic and intentionally corrupted.
    shutil.copytree(artifact, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc"))
    (tmp_path / "copy" / "manifest.json").write_text(manifest)
    with pytest.raises(error):
        load_model(spark, f"{tmp_path}/copy")


def test_missing_artifact_raises_model_not_found(spark, tmp_path):
    with pytest.raises(errors.ModelNotFoundError):
        load_model(spark, str(tmp_path))


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(errors.NoTrainingDataError):
        training.train_resolution_model(spark, empty_dir)


@pytest.mark.parametrize(
    "changes",
    [
        [{HOURS: 36.1}],
        [{HOURS: 1e306}, {HOURS: 1.0, LOSS: 1e290}, {HOURS: 2.0, "country": "B"}] * 9,
    ],
)
def test_training_handles_single_row_and_extreme_values(spark, tmp_path, changes):
    rows = [make_incident(i, **overrides) for i, overrides in enumerate(changes, 1)]
    source_path = write_table(tmp_path / "incidents.parquet", rows, schemas.INCIDENTS)
    train_small_model(spark, source_path, tmp_path / "out")
    model = load_model(spark, f"{tmp_path}/out/model")
    hours = [row[HOURS] for row in rows]
    predicted = predictions(model, usable_rows(spark, str(tmp_path))).values()
    assert all(min(hours) <= value <= max(hours) for value in predicted)


def test_cross_validation_selects_deep_forest(spark, medium_dir):
    trials_pdf = training.tune_forest(spark, medium_dir).toArrow().to_pandas()
    num_rows = len(load_usable_incidents(medium_dir))
    assert len(trials_pdf) == 9 and set(trials_pdf.usable_rows) == {num_rows}
    assert trials_pdf.groupby("fold").fold_rows.nunique().to_dict() == {
        1: 1,
        2: 1,
        3: 1,
    }
    assert trials_pdf.fold_rows.sum() == 3 * num_rows
    assert (
        (trials_pdf.fold_rows / num_rows - 1 / 3).abs() <= 3 / math.sqrt(num_rows)
    ).all()
    assert (trials_pdf.rmse / trials_pdf.baseline_rmse).between(0.45, 0.8).all()
    best_pdf = trials_pdf[trials_pdf.is_best]
    assert len(best_pdf) == 3 and set(best_pdf.max_depth) == {8}
    min_mean_rmse = trials_pdf.groupby(["n_estimators", "max_depth"]).rmse.mean().min()
    assert best_pdf.rmse.mean() == pytest.approx(min_mean_rmse)


def test_backtest_trains_on_prior_years_only(spark, medium_dir):
    usable_pdf = load_usable_incidents(medium_dir)
    years = usable_pdf.years_since_2015 + 2015
    results = index_by_key(training.yearly_backtest(spark, medium_dir), "test_year")
    assert sorted(results) == sorted(set(years))[-3:]
    for year, row in results.items():
        y_train = usable_pdf[HOURS][years < year]
        y_test = usable_pdf[HOURS][years == year]
        assert (row["training_rows"], row["testing_rows"]) == (
            len(y_train),
            len(y_test),
        )
        assert row["baseline_rmse"] ** 2 == pytest.approx(
            ((y_test - y_train.mean()) ** 2).mean()
        )
        assert (
            row["mae"] <= row["rmse"]
            and 0.45 < row["rmse"] / row["baseline_rmse"] < 0.8
        )


@pytest.mark.parametrize(
    ("years", "tested"), [([], []), ([2020], []), ([2016, 2020], [2020])]
)
def test_backtest_skips_years_without_prior_data(spark, years, tested):
    df = make_dataframe(
        spark, [make_incident(year, year=year) for year in years], schemas.INCIDENTS
    )
    results_df = evaluation.yearly_backtest(
        select_usable_incidents(df), SMALL_FOREST_SETTINGS
    )
    assert list(index_by_key(results_df, "test_year")) == tested


def test_attack_type_and_loss_have_highest_feature_importance(spark, medium_dir):
    ranking = index_by_key(training.feature_importance(spark, medium_dir), "position")
    assert {row["feature"] for row in ranking.values()} == set(FEATURES)
    assert {ranking[1]["feature"], ranking[2]["feature"]} == {
        "attack_type",
        "log_financial_loss",
    }
    assert ranking[2]["importance"] > 1
    [metrics] = records(
        DataFolder(spark, medium_dir).training_output().read("evaluation")
    )
    assert ranking[1]["base_rmse"] == pytest.approx(metrics["rmse"])


def test_permutation_preserves_feature_distribution(spark, medium_dir):
    model = SQLTransformer(
        statement="SELECT *, log_financial_loss AS prediction FROM __THIS__"
    )
    usable_df = usable_rows(spark, medium_dir)

    def compute_importance(label_col) -> dict[str, float]:
        result_df = evaluation.permutation_importance(
            model, usable_df.withColumn(HOURS, label_col)
        )
        return dict(result_df.select("feature", "importance").collect())

    zero_importances = dict.fromkeys(FEATURES, 0.0)
    assert compute_importance(F.lit(0.0)) == pytest.approx(zero_importances, abs=1e-12)
    expected_rmse = (
        math.sqrt(2) * load_usable_incidents(medium_dir).log_financial_loss.std()
    )
    assert compute_importance(F.col("log_financial_loss")) == pytest.approx(
        zero_importances | {"log_financial_loss": expected_rmse}, rel=0.03
    )
