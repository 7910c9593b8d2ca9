"""Binary classification learners.

Every learner returns a ``PipelineModel`` that includes its feature encoding stages, so a saved
model can score feature rows without separate preprocessing.
"""

import math
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, SQLTransformer, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.models import draws
from cartwise.models.encoding import (
    FEATURES_COL,
    Encoding,
    get_feature_names,
    input_column,
)
from cartwise.models.training import TrainingSet
from cartwise.operators.splits import SEED
from cartwise.sources.tables import require_columns

_FORMULA_OUTPUT_COL = "probability_of_1"
_NUMERIC_TOLERANCE = 1e-12
_MAX_SCALED_PENALTY = 10
_MIN_BINS = 32


class Learner(ABC):
    """Base class for a training algorithm and its hyperparameters."""

    def fit(self, data: TrainingSet) -> PipelineModel:
        """Fit a model. Single-class training data produces a constant model that predicts that class."""
        if data.positives and data.negatives:
            return self._fit(data)
        return _build_formula_model(
            data.encoding.standardised(data.rows), f"{min(data.positives, 1)}D"
        )

    @abstractmethod
    def _fit(self, data: TrainingSet) -> PipelineModel:
        """Fit a model on data that contains both classes."""


@dataclass(frozen=True)
class Logistic(Learner):
    """Class-balanced logistic regression on standardised inputs, saved as a SQL formula.

    Minimises half the squared L2 norm of the coefficients plus ``loss_weight`` times the summed log loss.
    """

    loss_weight: float = 0.05
    max_iterations: int = 2_000
    tolerance: float = 1e-12

    def _fit(self, data: TrainingSet) -> PipelineModel:
        encoding = data.encoding.standardised(data.rows)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.loss_weight * data.size),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        examples = data.examples(encoding.stages(), data.balanced_weights(), fold=True)
        intercept, coefficients = _fit_coefficients(estimator, examples)
        coefficients = np.where(
            np.abs(coefficients) < _NUMERIC_TOLERANCE, 0.0, coefficients
        )
        terms = [
            f"{coefficient!r}D * `{input_column(feature)}`"
            for feature, coefficient in zip(
                encoding.features, coefficients.tolist(), strict=True
            )
        ]
        return _build_formula_model(
            encoding, f"1 / (1 + exp(-({intercept!r}D + {' + '.join(terms)})))"
        )


def _fit_coefficients(
    estimator: LogisticRegression, examples: DataFrame
) -> tuple[float, np.ndarray]:
    """Fit the intercept and coefficients, using PCA where possible to speed up convergence.

    Several features are nearly or exactly collinear, so the solver needs about 100 passes on the
    original features but only about 15 on their principal components. The rotation changes neither
    the penalty nor the optimum. However, Spark scales every input to unit variance, which on a small
    table can inflate the penalty on a low-variance component and stall the solver. In that case,
    the original features are used.
    """
    num_features = len(examples.first()[FEATURES_COL])
    pca_model = PCA(k=num_features, inputCol=FEATURES_COL, outputCol="components").fit(
        examples
    )
    variances = [
        num_features * ratio
        for ratio in pca_model.explainedVariance
        if ratio > _NUMERIC_TOLERANCE
    ]
    if estimator.getRegParam() > _MAX_SCALED_PENALTY * min(variances, default=0):
        model = estimator.fit(examples)
        return model.intercept, model.coefficients.toArray()

    component_indices = list(range(len(variances)))
    slicer = VectorSlicer(
        inputCol="components", outputCol=FEATURES_COL, indices=component_indices
    )
    model = estimator.fit(
        slicer.transform(pca_model.transform(examples).drop(FEATURES_COL))
    )
    return (
        model.intercept,
        pca_model.pc.toArray()[:, component_indices] @ model.coefficients.toArray(),
    )


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with log loss and early stopping.

    A trial fit selects the number of trees, holding out the latest ``validation_share`` of rows. It stops
    when the relative improvement in validation loss averages less than ``min_improvement`` per tree over
    ``patience`` consecutive trees. The model is then refitted on all rows with the best tree count.
    ``first_trial`` is the number of trees in the initial trial and only affects runtime.

    Spark gives the first tree full weight regardless of the learning rate, so noise in its small
    leaves would never be averaged out. To limit this, the minimum leaf weight is ``leaf_size * sqrt(n)``,
    where n is the total training weight and both weights are in units of one positive row.
    """

    max_trees: int
    unordered_categories: bool = False
    subsample: float = 1.0
    weigh_positives: bool = True
    leaf_size: float = 0.7
    depth: int = 6
    learning_rate: float = 0.05
    validation_share: float = 0.15
    min_improvement: float = 1e-3
    patience: int = 5
    first_trial: int = 30
    seed: int = SEED

    def _fit(self, data: TrainingSet) -> PipelineModel:
        positive_weight = (
            data.negatives / data.positives if self.weigh_positives else 1.0
        )
        min_leaf_fraction = self.leaf_size / math.sqrt(
            data.positives + data.negatives / positive_weight
        )
        gbt = GBTClassifier(
            weightCol="weight",
            maxDepth=self.depth,
            maxBins=_get_max_bins(data.encoding),
            stepSize=self.learning_rate,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(float(self.subsample)),
            minWeightFractionPerNode=min(
                min_leaf_fraction, draws.MAX_LEAF_WEIGHT_FRACTION
            ),
            seed=self.seed,
        )
        stages = data.encoding.stages(unordered=self.unordered_categories)
        is_validation = data.is_latest(self.validation_share)
        deduplicate = self.subsample == 1 or data.folds_well(is_validation)
        examples = data.examples(
            stages, (1.0, positive_weight), deduplicate, validation=is_validation
        )
        if deduplicate and self.subsample < 1:
            return PipelineModel(
                [*stages, draws.fit_boosted_trees(gbt, examples, self.best_count)]
            )
        return PipelineModel(
            [*stages, gbt.fit(examples, {gbt.maxIter: self._tree_count(gbt, examples)})]
        )

    def _tree_count(self, gbt: GBTClassifier, examples: DataFrame) -> int:
        """Select the tree count by refitting with twice as many trees until the stopping rule is met.

        Spark's built-in early stopping has no patience setting, and its models cannot be warm-started.
        """
        num_trees = self.first_trial
        while True:
            model = gbt.fit(
                examples.filter("NOT validation"),
                {gbt.maxIter: min(num_trees, self.max_trees)},
            )
            if best_num_trees := self.best_count(
                model.evaluateEachIteration(examples.filter("validation"))
            ):
                return best_num_trees
            num_trees *= 2

    def best_count(self, losses: list[float]) -> int | None:
        """Return the best tree count from per-iteration validation losses, or None to try more trees."""
        running_min = np.minimum.accumulate(losses)
        earlier = running_min[: -self.patience]
        later = running_min[self.patience :]
        plateau_starts = np.flatnonzero(
            earlier - later < self.patience * self.min_improvement * earlier
        )
        if len(plateau_starts):
            return int(np.argmin(losses[: plateau_starts[0] + self.patience + 1])) + 1
        return int(np.argmin(losses)) + 1 if len(losses) >= self.max_trees else None


@dataclass(frozen=True)
class Forest(Learner):
    """A class-balanced random forest, used to cross-check feature importances."""

    trees: int = 100
    depth: int = 6
    seed: int = SEED

    def _fit(self, data: TrainingSet) -> PipelineModel:
        rf = RandomForestClassifier(
            weightCol="weight",
            numTrees=self.trees,
            maxDepth=self.depth,
            maxBins=_get_max_bins(data.encoding),
            seed=self.seed,
        )
        stages = data.encoding.stages(unordered=True)
        deduplicate = data.folds_well()
        examples = data.examples(stages, data.balanced_weights(), deduplicate)
        return PipelineModel(
            [
                *stages,
                (
                    draws.fit_random_forest(rf, examples)
                    if deduplicate
                    else rf.fit(examples)
                ),
            ]
        )


def _get_max_bins(encoding: Encoding) -> int:
    """Return a ``maxBins`` large enough for every category of each feature, plus one for unseen values."""
    return max(
        [_MIN_BINS, *(len(labels) + 1 for labels in encoding.categories.values())]
    )


def _build_formula_sql(probability_expr: str) -> str:
    return f"SELECT *, {probability_expr} AS {_FORMULA_OUTPUT_COL} FROM __THIS__"


def _build_formula_model(encoding: Encoding, probability_expr: str) -> PipelineModel:
    return PipelineModel(
        [
            *encoding.stages(),
            SQLTransformer(statement=_build_formula_sql(probability_expr)),
        ]
    )


def is_tree_ensemble(model: PipelineModel) -> bool:
    """Return whether the model is a tree ensemble rather than a logistic or constant model."""
    return not isinstance(model.stages[-1], SQLTransformer)


def get_constant_class(model: PipelineModel) -> int | None:
    """Return the class predicted by a model trained on a single class, or None for any other model."""
    if is_tree_ensemble(model):
        return None
    return {_build_formula_sql("0D"): 0, _build_formula_sql("1D"): 1}.get(
        model.stages[-1].getStatement()
    )


def get_linear_terms(model: PipelineModel) -> tuple[float, list[float]]:
    """Parse the intercept and coefficients from a logistic model's SQL formula."""
    if is_tree_ensemble(model) or get_constant_class(model) is not None:
        raise ValueError("Only a logistic model has coefficients")
    intercept, *coefficients = re.findall(
        r"(?:\(|\+ )(-?[\d.]+(?:e[+-]\d+)?)D ", model.stages[-1].getStatement()
    )
    return float(intercept), list(map(float, coefficients))


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of class 1 to a batch or streaming DataFrame of features."""
    scored = model.transform(
        require_columns(df, get_feature_names(model), "The table to score")
    )
    probability = (
        vector_to_array("probability")[1]
        if is_tree_ensemble(model)
        else F.col(_FORMULA_OUTPUT_COL)
    )
    return scored.select(*df.columns, probability.alias(output_col))
