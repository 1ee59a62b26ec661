"""Model training: linear models as plain coefficients, and tree ensembles via MLlib or, on large data, histograms."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.ml import PredictionModel, Predictor
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.binning import compute_bin_starts
from wardlens.operators.logistic import fit_logistic_regression
from wardlens.operators.sampling import SEED, seeded_hash
from wardlens.operators.tree_growth import (
    MAX_DEPTH,
    Packing,
    Tree,
    fit_random_forest,
    fit_boosted_trees,
    select_boosting_packing,
    sum_leaf_values,
)
from wardlens.sources.scratch import materialize, output_folder

BIN_STEPS = 32
# MLlib samples maxBins squared rows to find split candidates, so this limit covers about a billion rows.
MLLIB_BIN_LIMIT = 2**15
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 1_000_000
# A pass over packed rows has more startup overhead than an MLlib pass, but a much lower cost per row.
MIN_ROWS_TO_PACK = 250_000
MAX_PACKED_ROWS_PER_TASK = 4_000_000

# Random forest training is fastest when the split statistics of one pass fit in the CPU cache.
FOREST_PASS_MB = 2


@dataclass(frozen=True)
class TreeSettings:
    """Tree ensemble hyperparameters, independent of the dataset size."""

    trees: int = 200
    boosting_depth: int = 4
    learning_rate: float = 0.1
    forest_depth: int = 6
    seed: int = SEED

    def boosting(self) -> dict[str, float]:
        """Return the settings as MLlib gradient boosting parameters."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.boosting_depth,
            "stepSize": self.learning_rate,
            "seed": self.seed,
        }


STANDARD_TREES = TreeSettings()


@dataclass(frozen=True)
class Term:
    """A feature of a linear model. The coefficient applies to the standardised value."""

    feature: str
    mean: float
    std: float
    coefficient: float = 1.0

    def contribution(self) -> str:
        """Return SQL for the feature's contribution to a prediction, relative to the training mean."""
        weight = self.coefficient / self.std if self.std else 0.0
        return f"((`{self.feature}` - {self.mean!r}D) * {weight!r}D)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and standardised terms, scored as a single column expression in batch or streaming queries."""

    intercept: float
    terms: tuple[Term, ...]

    def value(self) -> Column:
        """Return the linear prediction (the log-odds for a logistic model), or null if any feature is null."""
        return F.expr(
            " + ".join(
                [f"{self.intercept!r}D", *(term.contribution() for term in self.terms)]
            )
        )

    def probability(self) -> Column:
        """Return the positive class probability of a logistic model."""
        return 1 / (1 + F.exp(-self.value()))


@dataclass(frozen=True)
class FeatureBins:
    """Per-feature bins. Trees only split between bins, with categorical splits for the ``unordered`` features."""

    bucketizer: Bucketizer
    unordered: frozenset[str]

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], categories: Sequence[str] = ()
    ) -> FeatureBins:
        """Compute bin edges from exact value counts.

        Bins start at each of the ``BIN_STEPS`` quantiles of the rows and of the distinct values, and at every
        category code. Low-cardinality features therefore get one bin per value, even for rare values.
        """
        bin_starts = compute_bin_starts(rows, features, categories, BIN_STEPS)
        # The first bin needs no lower edge, but a constant feature must still have two bins.
        splits = [[-math.inf, *(edges[1:] or edges), math.inf] for edges in bin_starts]
        output_cols = [f"_bin_{name}" for name in features]
        # Synthetic rows interpolate between category codes, so features with fractional edges are treated as ordered.
        integer_features = (
            name
            for name, edges in zip(features, bin_starts)
            if edges[1:] and all(map(float.is_integer, edges))
        )
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(features), outputCols=output_cols
        )
        return cls(bucketizer, frozenset(categories).intersection(integer_features))

    @property
    def sizes(self) -> list[int]:
        """The number of bins of each feature."""
        return [len(splits) - 1 for splits in self.bucketizer.getSplitsArray()]

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from each feature to the bin column added by :meth:`assign`."""
        return dict(
            zip(self.bucketizer.getInputCols(), self.bucketizer.getOutputCols())
        )

    @property
    def packing(self) -> Packing:
        """The layout for packing the bin indices of several features into one code."""
        return Packing(self.sizes, [name in self.unordered for name in self.columns])

    def codes(self) -> list[Column]:
        """Return the packed code expressions over the bin columns added by :meth:`assign`."""
        return self.packing.codes(list(self.columns.values()))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add a bin index column for each feature."""
        return self.bucketizer.transform(rows)

    def assemble(self, rows: DataFrame) -> DataFrame:
        """Add a ``features`` vector of bin indices, keeping MLlib's categorical metadata only on unordered features."""
        ordered_cols = [
            column
            for name, column in self.columns.items()
            if name not in self.unordered
        ]
        binned_df = self.assign(rows).withColumns(
            {column: F.col(column) + 0.0 for column in ordered_cols}
        )
        return VectorAssembler(
            inputCols=list(self.columns.values()), outputCol="features"
        ).transform(binned_df)


@dataclass(frozen=True)
class TreeModel:
    """An MLlib tree ensemble fitted on binned features."""

    fitted: PredictionModel
    bins: FeatureBins

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a classifier's positive class probability, or a regressor's prediction, as column ``name``."""
        result = (
            vector_to_array("probability")[1]
            if self.fitted.hasParam("probabilityCol")
            else F.col("prediction")
        )
        return self.fitted.transform(self.bins.assemble(rows)).select(
            *rows.columns, result.alias(name)
        )


@dataclass(frozen=True)
class PackedTreeModel:
    """A tree ensemble fitted on packed bins.

    Leaf values sum to the prediction, or to half the log-odds if ``half_log_odds`` is set.
    """

    trees: list[Tree]
    bins: FeatureBins
    half_log_odds: bool = False

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a classifier's positive class probability, or a regressor's prediction, as column ``name``."""
        packing, trees = self.bins.packing, self.trees

        def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            codes = (
                np.ascontiguousarray(batch.to_numpy(np.intp).T) for batch in batches
            )
            return map(pd.Series, sum_leaf_values(packing, trees, codes))

        raw_score = F.pandas_udf(score_batches, "double")(F.struct(*self.bins.codes()))
        result = 1 / (1 + F.exp(-2 * raw_score)) if self.half_log_odds else raw_score
        return self.bins.assign(rows).select(*rows.columns, result.alias(name))


Ensemble = TreeModel | PackedTreeModel


def _vector(values: Iterable[str]) -> Column:
    return array_to_vector(
        F.expr(f"array({', '.join(f'double({value})' for value in values)})")
    )


class TrainingSet:
    """Numeric training data without nulls. ``key`` is a unique row key. Materialize ``rows`` if costly to recompute."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        categories: Sequence[str] = (),
    ):
        """``categories`` are the features that hold category codes."""
        self.rows = rows
        self.features = features
        self.label = label
        self.key = key
        self.categories = categories
        self.size, self.positives = rows.selectExpr(
            "count(*)", f"count_if(`{label}` = 1)"
        ).first()
        self._bins: FeatureBins | None = None
        self._binning = threading.Lock()

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a classifier."""
        return 0 < self.positives < self.size

    def fit_logistic(self) -> LinearModel:
        """Fit a class-balanced logistic regression, adding half the squared coefficients (L2) to the summed loss."""
        if self.size >= MIN_ROWS_TO_PACK:
            means, stds, model = fit_logistic_regression(
                self.rows, self.features, self.label, self._balancing_weights()
            )
            return LinearModel(
                model[0], tuple(map(Term, self.features, means, stds, model[1:]))
            )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / self.size,
            standardization=False,
            maxIter=1000,
            tol=1e-7,
        )
        return self._fit_linear(estimator, self._balancing_weight())

    def fit_least_squares(self) -> LinearModel:
        """Fit ordinary least squares, using normal equations computed in one pass."""
        return self._fit_linear(
            LinearRegression(solver="normal", maxIter=1000, tol=1e-14), F.lit(1.0)
        )

    def fit_boosted_classifier(
        self, settings: TreeSettings, weighted: bool = True
    ) -> Ensemble:
        """Fit gradient-boosted trees with log loss. If ``weighted``, both classes get the same total weight."""
        weights = 1.0, (
            (self.size - self.positives) / self.positives if weighted else 1.0
        )
        if self._is_worth_packing(settings.boosting_depth):
            return self._boost_packed(settings, weights)
        return self._fit_trees(
            GBTClassifier(**settings.boosting()), self._class_weight(*weights)
        )

    def fit_boosted_regressor(self, settings: TreeSettings) -> Ensemble:
        """Fit gradient-boosted trees with squared error loss."""
        if self._is_worth_packing(settings.boosting_depth):
            return self._boost_packed(settings, [1.0])
        return self._fit_trees(GBTRegressor(**settings.boosting()), F.lit(1.0))

    def fit_forest(self, settings: TreeSettings) -> Ensemble:
        """Fit a class-balanced random forest."""
        if self._is_worth_packing(settings.forest_depth):
            bins = self._shared_bins()
            packed_df = self._packed(bins.packing, settings.seed)
            tree_params = (settings.trees, settings.forest_depth)
            return PackedTreeModel(
                fit_random_forest(
                    packed_df,
                    bins.packing,
                    self._balancing_weights(),
                    *tree_params,
                    settings.seed,
                ),
                bins,
            )
        estimator = RandomForestClassifier(
            numTrees=settings.trees,
            maxDepth=settings.forest_depth,
            seed=settings.seed,
            maxMemoryInMB=FOREST_PASS_MB,
        )
        model = self._fit_trees(estimator, self._balancing_weight())
        # A newly fitted forest has a training summary that references the SparkSession, which cannot always be
        # serialized to executors. Saving and reloading the model drops the summary.
        model_path = output_folder(self.rows.sparkSession, None)
        model.fitted.save(model_path)
        return replace(model, fitted=RandomForestClassificationModel.load(model_path))

    def _class_weight(self, negative_weight: float, positive_weight: float) -> Column:
        return F.when(F.col("label") == 1, positive_weight).otherwise(negative_weight)

    def _balancing_weights(self) -> tuple[float, float]:
        return self.size / (2 * (self.size - self.positives)), self.size / (
            2 * self.positives
        )

    def _balancing_weight(self) -> Column:
        return self._class_weight(*self._balancing_weights())

    @cached_property
    def _standardised(self) -> list[Term]:
        stat_exprs = (
            f"struct(avg(double(`{name}`)), stddev_pop(`{name}`))"
            for name in self.features
        )
        stats = self.rows.selectExpr(*stat_exprs).first()
        return [
            Term(name, mean, std) for name, (mean, std) in zip(self.features, stats)
        ]

    def _fit_linear(self, estimator: Predictor, weight: Column) -> LinearModel:
        vector = _vector(term.contribution() for term in self._standardised)
        train_df = self.rows.select(
            vector.alias("features"), F.col(self.label).cast("double").alias("label")
        )
        model = estimator.fit(train_df.withColumn("weight", weight))
        term_coefs = zip(self._standardised, model.coefficients.toArray().tolist())
        return LinearModel(
            model.intercept,
            tuple(replace(term, coefficient=coef) for term, coef in term_coefs),
        )

    def _shared_bins(self) -> FeatureBins:
        """Return the bins, computed once per training set even when models are fitted concurrently."""
        with self._binning:
            if self._bins is None:
                self._bins = FeatureBins.fit(self.rows, self.features, self.categories)
        return self._bins

    def _is_worth_packing(self, depth: int) -> bool:
        return self.size >= MIN_ROWS_TO_PACK and 0 < depth <= MAX_DEPTH

    def _packed(self, packing: Packing, seed: int) -> DataFrame:
        """Return each row's packed codes, label and bootstrap hash.

        Partitioning and sort order are deterministic so that floating-point sums are reproducible.
        """
        bins = self._shared_bins()
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        task_waves = math.ceil(self.size / (cores * MAX_PACKED_ROWS_PER_TASK))
        num_partitions = min(
            math.ceil(self.size / MIN_ROWS_PER_TASK), cores * task_waves
        )
        codes = packing.codes(list(bins.columns.values()))
        packed_df = bins.assign(self.rows).select(
            self.key, *codes, F.col(self.label).cast("double").alias("_label")
        )
        partitioned_df = packed_df.repartition(
            num_partitions, self.key
        ).sortWithinPartitions(self.key)
        return partitioned_df.withColumn(
            "_draw", seeded_hash(self.key, "bootstrap", seed)
        ).drop(self.key)

    def _boost_packed(
        self, settings: TreeSettings, class_weights: Sequence[float]
    ) -> PackedTreeModel:
        bins = self._shared_bins()
        packing = select_boosting_packing(bins.packing, len(class_weights))
        tree_params = (settings.trees, settings.boosting_depth)
        trees = fit_boosted_trees(
            self._packed(packing, settings.seed),
            packing,
            class_weights,
            *tree_params,
            settings.learning_rate,
        )
        return PackedTreeModel(trees, bins, half_log_odds=len(class_weights) > 1)

    def _fit_trees(self, estimator: Predictor, weight: Column) -> TreeModel:
        """Fit on all rows. MLlib samples by position, so partitioning and sort order are fixed for reproducibility."""
        bins = self._shared_bins()
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(
            min(math.ceil(self.size / MIN_ROWS_PER_TASK), cores),
            math.ceil(self.size / MAX_ROWS_PER_TASK),
        )
        assembled_df = bins.assemble(
            self.rows.repartition(num_partitions, self.key).sortWithinPartitions(
                self.key
            )
        )
        train_df = assembled_df.select(
            "features", F.col(self.label).cast("double").alias("label")
        )
        estimator.setWeightCol("weight").setMaxBins(max(MLLIB_BIN_LIMIT, *bins.sizes))
        return TreeModel(
            estimator.fit(materialize(train_df.withColumn("weight", weight))), bins
        )
