"""Random forest regression model for incident resolution hours.

Features are selected as one-hot indicators, but the forest does not get one column per indicator.
A dimension's indicators are mutually exclusive, so the selected ones are target-encoded into a
single column that holds the value's effect on hours; unselected and unseen values have effect 0.
The forest thus has at most ten inputs regardless of cardinality, and one split can separate many
values at once.

An effect is based on the target mean, so a rare value's effect would leak the labels of its own
rows and the forest would overfit. Training rows therefore use out-of-fold effects. Scoring uses
effects computed from the full training set.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftermath.errors import NoTrainingDataError
from aftermath.model.histogram_forest import fit_forests
from aftermath.model.packed_forest import read_forest
from aftermath.model.selection import (
    rank_features,
    select_top_features,
    summarize_hours,
    aggregate_dimension_values,
)
from aftermath.model.splits import SEED, seeded_id_hash
from aftermath.model.vocabulary import look_up_values
from aftermath.plans.staging import (
    Sized,
    materialize,
    get_scratch_dir,
    materialize_with_size,
)
from aftermath.schemas import DIMENSIONS, FEATURES, HOURS

# Smooth each value's effect as if every fold had this many extra rows at the global mean hours.
_PRIOR_ROWS_PER_FOLD = 4
_FOLDS = 5

# Keeping labels below 2 to this power prevents their squared sum from overflowing.
_LARGEST_LABEL_EXPONENT = 440

# Maximum row count for training with MLlib, which holds about 1 KB per training row.
MLLIB_LIMIT_SETTING = "spark.aftermath.mllibRowLimit"
_DEFAULT_MLLIB_LIMIT = 250_000


@dataclass(frozen=True)
class ForestSettings:
    n_estimators: int = 80
    max_depth: int = 8
    feature_selection_percentile: int = 60


STANDARD_SETTINGS = ForestSettings()


@dataclass(frozen=True)
class Encoding:
    """The selected features and the target encoding (`effect`) of each selected dimension value."""

    features: list[str]
    effects: Sized

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add `<dimension>_effect` for each selected dimension in `df` that is not yet encoded."""
        unencoded_dimensions = [
            name
            for name in self.dimensions
            if name in df.columns and f"{name}_effect" not in df.columns
        ]
        return look_up_values(df, self.effects, "effect", unencoded_dimensions)

    def with_fold_effects(self, training: DataFrame) -> DataFrame:
        """Add an out-of-fold `<dimension>_effect` for each selected dimension."""
        encoded_df = look_up_values(
            training, self.effects, "fold_effects", self.dimensions
        )
        return encoded_df.withColumns(
            {
                f"{name}_effect": F.get(f"{name}_fold_effects", _fold_index())
                for name in self.dimensions
            }
        )

    def inputs(self) -> Column:
        """Assemble the forest's feature array. The effect columns must already be present."""
        feature_cols = [
            (
                F.zeroifnull(f"{name}_effect")
                if name in DIMENSIONS
                else F.col(name).cast("double")
            )
            for name in self.features
        ]
        return F.array(*feature_cols)

    @property
    def dimensions(self) -> list[str]:
        return [name for name in self.features if name in DIMENSIONS]


class ResolutionModel(Transformer):
    """Transformer that adds a `prediction` column in hours. Feature values must be finite.

    MLlib exposes its trees only as files, so the forest is saved to a scratch directory unless
    `loaded_from` points to an existing copy.
    """

    def __init__(
        self,
        encoding: Encoding,
        forest: RandomForestRegressionModel,
        hours_range: tuple[float, float],
        loaded_from: str | None = None,
    ) -> None:
        super().__init__()
        self.encoding = encoding
        self.forest = forest
        self.hours_range = hours_range
        spark = encoding.effects.rows.sparkSession
        folder = loaded_from or get_scratch_dir(spark)
        if not loaded_from:
            forest.save(folder)
        self._packed = read_forest(spark, folder, len(encoding.features))
        self._predict = F.arrow_udf(self._packed.predict, "double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self._in_hours(self._predict(self.encoding.inputs())).alias(
            "prediction"
        )
        return self.encoding.with_effects(dataset).select(*dataset.columns, prediction)

    def _in_hours(self, label: Column) -> Column:
        min_hours, max_hours = map(F.lit, self.hours_range)
        return F.least(
            F.greatest(label * _label_unit(self.hours_range[1]), min_hours), max_hours
        )


class Trainer:
    """Fits models on one set of usable incidents, computing the feature statistics only once."""

    def __init__(self, training: DataFrame) -> None:
        self.training = training
        self.hours = summarize_hours(training)
        if not self.hours.rows:
            raise NoTrainingDataError("There is no usable incident to train on.")
        folds_df = training.withColumn("fold", _fold_index())
        self.tallies = materialize(
            aggregate_dimension_values(folds_df, self.hours, "fold")
        )
        self.ranked = rank_features(training, self.hours, self.tallies)

    def fit(self, settings: ForestSettings = STANDARD_SETTINGS) -> ResolutionModel:
        """Select and encode the features, then fit the forest on the full training set."""
        return self.fit_each([settings])[0]

    def fit_each(self, candidates: Sequence[ForestSettings]) -> list[ResolutionModel]:
        """Fit one model per candidate, sharing encoded data across equal selection percentiles."""
        by_percentile: dict[int, list[ForestSettings]] = {}
        for settings in candidates:
            by_percentile.setdefault(settings.feature_selection_percentile, []).append(
                settings
            )
        models = {}
        for percentile, group in by_percentile.items():
            models.update(
                zip(group, self._fit_encoded(self._encoding(percentile), group))
            )
        return [models[settings] for settings in candidates]

    def _fit_encoded(
        self, encoding: Encoding, candidates: Sequence[ForestSettings]
    ) -> list[ResolutionModel]:
        """Fit the candidates with MLlib, or with `fit_forests` above the MLlib row limit.

        `fit_forests` uses the same algorithm as MLlib but does its own random sampling.
        """
        label = F.col(HOURS) / _label_unit(self.hours.highest)
        examples_df = encoding.with_fold_effects(self.training).select(
            "incident_id", encoding.inputs().alias("inputs"), label.alias("label")
        )
        num_rows = self.hours.rows
        num_features = len(encoding.features)
        row_limit = examples_df.sparkSession.conf.get(MLLIB_LIMIT_SETTING, None)
        if num_rows <= int(row_limit or _DEFAULT_MLLIB_LIMIT):
            forests = [
                _fit_with_mllib(examples_df, num_rows, settings)
                for settings in candidates
            ]
        else:
            forest_params = [
                (settings.n_estimators, settings.max_depth) for settings in candidates
            ]
            forests = fit_forests(
                examples_df,
                num_rows,
                num_features,
                forest_params,
                values=self._values(encoding),
            )
        hours_range = (self.hours.lowest, self.hours.highest)
        return [ResolutionModel(encoding, forest, hours_range) for forest in forests]

    def _values(self, encoding: Encoding) -> DataFrame:
        """Return partial training row counts (`rows`), to be summed by `input` and `value`.

        Rows with the same dimension value and fold share an effect, so dimension counts come from
        the existing aggregates and only the numeric features are rescanned.
        """
        effects_df = encoding.effects.part(
            "dimension", "value", "fold_effects"
        ).for_join()
        counts_df = (
            self.tallies.filter(F.col("dimension").isin(encoding.dimensions))
            .join(effects_df, ["dimension", "value"], "left")
            .select(
                F.array_position(F.lit(encoding.features), F.col("dimension")).cast(
                    "int"
                )
                - 1,
                F.zeroifnull(F.get("fold_effects", "fold")),
                "rows",
            )
            .toDF("input", "value", "rows")
        )
        numeric_exprs = [
            f"{index}, double({name}), 1L"
            for index, name in enumerate(encoding.features)
            if name not in DIMENSIONS
        ]
        if not numeric_exprs:
            return counts_df
        return counts_df.union(
            self.training.selectExpr(
                f"stack({len(numeric_exprs)}, {','.join(numeric_exprs)})"
            )
        )

    def _encoding(self, percentile: int) -> Encoding:
        """Compute the overall `effect` and out-of-fold `fold_effects` of each selected value."""
        selected_df = select_top_features(self.ranked, percentile).filter("selected")
        selected_features = selected_df.agg(F.collect_set("source")).first()[0]
        indicators_df = selected_df.select(F.col("source").alias("dimension"), "value")

        def compute_effect(condition: Column, num_folds: int) -> Column:
            residual_sum = F.sum(F.when(condition, F.col("excess")).otherwise(0.0))
            num_rows = F.sum(F.when(condition, F.col("rows")).otherwise(0))
            smoothed = residual_sum / (num_rows + num_folds * _PRIOR_ROWS_PER_FOLD)
            # Round to single precision so that summation order cannot reorder equal effects.
            return smoothed.cast("float").cast("double")

        out_of_fold_effects = [
            compute_effect(F.col("fold") != fold, _FOLDS - 1) for fold in range(_FOLDS)
        ]
        effects_df = (
            self.tallies.groupBy("dimension", "value")
            .agg(
                compute_effect(F.lit(True), _FOLDS).alias("effect"),
                F.array(*out_of_fold_effects).alias("fold_effects"),
            )
            .join(indicators_df, indicators_df.columns, "left_semi")
        )
        return Encoding(
            [name for name in FEATURES if name in selected_features],
            materialize_with_size(effects_df),
        )


def _fit_with_mllib(
    examples_df: DataFrame, num_rows: int, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Fit a random forest with MLlib, using deterministic bootstrap samples.

    MLlib's sampling depends on partitioning and row order. Repartitioning and sorting by incident
    ID gives the same samples for the same rows on any cluster and file layout.
    """
    regressor = RandomForestRegressor(
        numTrees=settings.n_estimators,
        maxDepth=settings.max_depth,
        # Avoids re-traversing each tree at every level. Costs an int per row and tree; may spill.
        cacheNodeIds=True,
        seed=SEED,
    )
    return regressor.fit(
        examples_df.select(
            "incident_id", array_to_vector("inputs").alias("features"), "label"
        )
        .repartition(_partition_count(num_rows), "incident_id")
        .sortWithinPartitions("incident_id")
        .drop("incident_id")
    )


def _fold_index() -> Column:
    return F.pmod(seeded_id_hash("effect"), _FOLDS).cast("int")


def _label_unit(max_hours: float) -> float:
    """Return a power-of-two divisor for lossless label scaling; 1 unless hours are extreme."""
    return 2.0 ** max(0, math.frexp(max_hours)[1] - _LARGEST_LABEL_EXPONENT)


def _partition_count(num_rows: int) -> int:
    """Scale the partition count sublinearly, as each partition shuffles stats for every node."""
    return math.ceil((num_rows / 5_000) ** 0.6)
