"""Evaluate the random forest on held-out data. All functions expect usable incidents."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftermath.errors import NoTrainingDataError
from aftermath.functions.aggregates import mae, r2, rmse, stable_variance
from aftermath.model.forest import (
    STANDARD_SETTINGS,
    ForestSettings,
    ResolutionModel,
    Trainer,
)
from aftermath.model.splits import (
    TEST,
    TRAIN,
    filter_by_split,
    seeded_id_hash,
    with_fold,
    with_split,
)
from aftermath.plans.joins import lookup_join, salt_by
from aftermath.plans.ranking import with_position
from aftermath.plans.staging import (
    cached,
    materialize,
    materialize_with_size,
    get_partition_count,
)
from aftermath.schemas import FEATURES, FIRST_YEAR, HOURS

CANDIDATES = (STANDARD_SETTINGS, ForestSettings(20, 8, 100), ForestSettings(20, 4, 60))

_BACKTEST_SCHEMA = (
    "test_year int, training_rows long, testing_rows long,"
    " baseline_rmse double, rmse double, mae double"
)

# Feature values are permuted within random groups of about this many test rows.
_PERMUTATION_GROUP_ROWS = 2_000


def holdout_predictions(model: Transformer, incidents_df: DataFrame) -> DataFrame:
    """Return each incident's split, actual hours and unrounded prediction."""
    return model.transform(with_split(incidents_df)).select(
        "incident_id", "split", HOURS, F.col("prediction").alias("predicted_hours")
    )


def holdout_metrics(
    model: Transformer, incidents_df: DataFrame, predictions_df: DataFrame | None = None
) -> DataFrame:
    """Return one row of test metrics. The baseline predicts each attack type's training mean.

    Pass `predictions_df` to reuse existing model output for the test set.
    """
    test_df = filter_by_split(incidents_df, TEST)
    attack_totals = materialize_with_size(
        filter_by_split(incidents_df, TRAIN)
        .groupBy("attack_type")
        .agg(F.count("*").alias("attack_rows"), F.sum(HOURS).alias("attack_hours"))
    )
    overall_mean = attack_totals.rows.agg(
        F.sum("attack_hours") / F.sum("attack_rows")
    ).scalar()
    baseline = F.coalesce(F.col("attack_hours") / F.col("attack_rows"), overall_mean)
    error = F.col("prediction") - F.col(HOURS)
    salt = salt_by(incidents_df, "incident_id")
    return (
        lookup_join(
            predictions_df or model.transform(test_df),
            attack_totals,
            ["attack_type"],
            salt,
            keys_from=test_df,
        )
        .withColumn("baseline_error", baseline - F.col(HOURS))
        .agg(
            rmse(F.col("baseline_error")).alias("baseline_rmse"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            r2(error, HOURS).alias("r2"),
            F.count("*").alias("testing_rows"),
        )
        .withColumn(
            "training_rows", attack_totals.rows.agg(F.sum("attack_rows")).scalar()
        )
    )


def errors_on_test_rows(
    models: Mapping[str, Transformer], incidents_df: DataFrame
) -> DataFrame:
    """Return each model's test metrics and the baseline RMSE of predicting the test set mean.

    `role` is the model's key in `models`. All models are scored in a single pass over the data.
    """
    scored_df = filter_by_split(incidents_df, TEST)
    metric_structs = []
    for index, (role, model) in enumerate(models.items()):
        scored_df = model.transform(scored_df).withColumnRenamed(
            "prediction", f"prediction_{index}"
        )
        error = F.col(f"prediction_{index}") - F.col(HOURS)
        metrics = F.struct(
            F.lit(role).alias("role"),
            F.count("*").alias("testing_rows"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            r2(error, HOURS).alias("r2"),
            F.sqrt(stable_variance(HOURS)).alias("baseline_rmse"),
        )
        metric_structs.append(metrics)
    return scored_df.agg(F.array(*metric_structs).alias("records")).select(
        F.inline("records")
    )


def cross_validate(
    incidents_df: DataFrame,
    candidates: Sequence[ForestSettings] = CANDIDATES,
    folds: int = 3,
) -> DataFrame:
    """Return the validation RMSE per candidate and fold. `is_best` flags the best candidate."""
    with cached(with_fold(incidents_df, folds)) as folds_df:

        def evaluate_fold(fold: int) -> DataFrame:
            is_held_out = F.col("fold") == fold
            metrics_df = _evaluate_candidates(
                folds_df.filter(~is_held_out), folds_df.filter(is_held_out), candidates
            )
            return metrics_df.withColumn("fold", F.lit(fold))

        # Fit sequentially, since MLlib holds a bagged copy of the training data for each fit.
        results_df = reduce(DataFrame.union, map(evaluate_fold, range(1, folds + 1)))

    mean_rmse_df = results_df.groupBy("candidate").agg(F.avg("rmse").alias("rmse"))
    best_candidate = mean_rmse_df.agg(
        F.min_by("candidate", F.struct("rmse", "candidate"))
    ).scalar()
    return results_df.select(
        *asdict(STANDARD_SETTINGS),
        "fold",
        (F.col("training_rows") + F.col("testing_rows")).alias("usable_rows"),
        F.col("testing_rows").alias("fold_rows"),
        "rmse",
        "baseline_rmse",
        (F.col("candidate") == best_candidate).alias("is_best"),
    )


def yearly_backtest(
    incidents_df: DataFrame,
    settings: ForestSettings = STANDARD_SETTINGS,
    num_years: int = 3,
) -> DataFrame:
    """Backtest each of the latest `num_years` years with a forest trained on all earlier years."""
    year = F.col("years_since_2015") + FIRST_YEAR
    with cached(incidents_df):

        def evaluate_year(test_year: int) -> DataFrame:
            train_df = incidents_df.filter(year < test_year)
            test_df = incidents_df.filter(year == test_year)
            metrics_df = _evaluate_candidates(train_df, test_df, [settings]).drop(
                "candidate", *asdict(settings)
            )
            return metrics_df.select(F.lit(test_year).alias("test_year"), "*")

        # Request validation allows only sixteen distinct years, so this is safe to collect.
        distinct_years = sorted(incidents_df.agg(F.collect_set(year)).first()[0])
        results = [
            evaluate_year(test_year) for test_year in distinct_years[1:][-num_years:]
        ]
    if not results:
        return incidents_df.sparkSession.createDataFrame([], _BACKTEST_SCHEMA)
    return reduce(DataFrame.union, results)


def permutation_importance(model: Transformer, test_df: DataFrame) -> DataFrame:
    """Compute the increase in test RMSE when each feature's values are permuted.

    Rows are randomly grouped and ordered, and values are cyclically shifted by one row within each
    group. This permutes all rows with a single shuffle and no global sort. Each row is then scored
    once unchanged, and once per feature with that feature permuted. A `ResolutionModel` uses only
    a dimension's target encoding, so its effects are looked up once and permuted instead.
    """
    num_groups = max(1, math.ceil(test_df.count() / _PERMUTATION_GROUP_ROWS))
    window = Window.partitionBy("group").orderBy(seeded_id_hash("seat"), "incident_id")
    feature_cols = {name: name for name in FEATURES}
    if isinstance(model, ResolutionModel):
        test_df = model.encoding.with_effects(test_df)
        feature_cols |= {name: f"{name}_effect" for name in model.encoding.dimensions}
    feature_struct = F.struct(*feature_cols.values())

    def permute_if_selected(name: str) -> Column:
        permuted = F.col("lender")[feature_cols[name]]
        return F.when(F.col("feature") == name, permuted).otherwise(
            F.col(feature_cols[name])
        )

    permuted_df = (
        test_df.withColumn("group", F.pmod(seeded_id_hash("group"), num_groups))
        .repartition(
            min(num_groups, get_partition_count(test_df.sparkSession)), "group"
        )
        .withColumn(
            "lender",
            F.coalesce(
                F.lead(feature_struct).over(window),
                F.first(feature_struct).over(window),
            ),
        )
        .withColumn("feature", F.explode(F.lit([None, *FEATURES])))
        .withColumns(
            {feature_cols[name]: permute_if_selected(name) for name in FEATURES}
        )
    )
    rmse_df = materialize(
        model.transform(permuted_df.select("feature", HOURS, *feature_cols.values()))
        .groupBy("feature")
        .agg(rmse(F.col("prediction") - F.col(HOURS)).alias("shuffled_rmse"))
    )
    base_rmse = rmse_df.filter("feature IS NULL").select("shuffled_rmse").scalar()
    importance_df = (
        test_df.sparkSession.tvf.explode(F.lit(list(FEATURES)))
        .toDF("feature")
        .join(rmse_df, "feature", "left")
        .select("feature", base_rmse.alias("base_rmse"), "shuffled_rmse")
        .withColumn("importance", F.col("shuffled_rmse") - F.col("base_rmse"))
    )
    return with_position(importance_df, [F.desc("importance"), "feature"])


def _evaluate_candidates(
    train_df: DataFrame, test_df: DataFrame, candidates: Sequence[ForestSettings]
) -> DataFrame:
    """Fit each candidate and return one row of test errors for each, null without training data."""
    try:
        trainer = Trainer(train_df)
    except NoTrainingDataError:
        training_rows, mean_hours = 0, None
        predictions = [test_df.withColumn("prediction", F.lit(None))] * len(candidates)
    else:
        training_rows, mean_hours = trainer.hours.rows, trainer.hours.mean
        predictions = [
            model.transform(test_df) for model in trainer.fit_each(candidates)
        ]

    error = F.col("prediction") - F.col(HOURS)
    results = [
        scored_df.agg(
            F.lit(index).alias("candidate"),
            *[
                F.lit(value).alias(name)
                for name, value in asdict(candidates[index]).items()
            ],
            F.lit(training_rows).cast("long").alias("training_rows"),
            F.count("*").alias("testing_rows"),
            rmse(F.lit(mean_hours) - F.col(HOURS)).alias("baseline_rmse"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
        )
        for index, scored_df in enumerate(predictions)
    ]
    return materialize(reduce(DataFrame.union, results))
