"""Train tree ensembles with row-level sampling on deduplicated, weighted data.

A tree depends only on how many copies of each row were sampled. That count is binomial for subsampling and
Poisson for Spark's bootstrap, so it is sampled directly and each tree scans only the distinct rows. Spark's
built-in ensembles would sample all copies of a deduplicated row as a unit, so each tree is instead fitted
separately with its own sample weights.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.concurrency import run_concurrently
from cartwise.models.encoding import FEATURES_COL
from cartwise.operators.groups import derive
from cartwise.sources.scratch import checkpoint

# Spark requires minWeightFractionPerNode to be below 0.5, where splitting is no longer possible.
MAX_LEAF_WEIGHT_FRACTION = 0.4999999

_TREE_BATCH_SIZE = 10
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_VALIDATION_LOSS_EXPR = "sum(weight * 2 * log1p(exp(-2 * sign * trial))) / sum(weight)"


def sample_weight(seed: int, tree_idx: int, fraction: float | None = None) -> Column:
    """Return the total weight of each row's ``copies`` sampled for one tree.

    Each copy is sampled with probability ``fraction``, or by Poisson bootstrap if ``fraction`` is None.
    """

    @F.arrow_udf("long")
    def sample_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rng = np.random.default_rng(
            [seed % 2**64, tree_idx, TaskContext.get().partitionId()]
        )
        for copies in map(np.asarray, batches):
            yield pa.array(
                rng.poisson(copies)
                if fraction is None
                else rng.binomial(copies, fraction)
            )

    return (
        F.col("weight") / F.col("copies") * sample_counts.asNondeterministic()("copies")
    )


def fit_boosted_trees(
    estimator: GBTClassifier,
    train_df: DataFrame,
    select_num_trees: Callable[[list[float]], int | None],
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with log loss and early stopping.

    Boosting stops when ``select_num_trees``, given the validation losses, returns the number of trees to keep.
    A trial model, which excludes the ``validation`` rows, is trained concurrently with the final model.
    """
    subsampling_rate = estimator.getSubsamplingRate()
    seed = estimator.getSeed()
    trees, weights, losses = [], [], []

    def fit_tree(df: DataFrame, margin_col: str) -> Model:
        residual = f"4 * sign / (1 + exp(2 * sign * {margin_col}))" if trees else "sign"
        tree_estimator = RandomForestRegressor(
            weightCol="drawn",
            numTrees=1,
            bootstrap=False,
            maxDepth=estimator.getMaxDepth(),
            maxBins=estimator.getMaxBins(),
            featureSubsetStrategy=estimator.getFeatureSubsetStrategy(),
            minWeightFractionPerNode=min(
                estimator.getMinWeightFractionPerNode() / subsampling_rate,
                MAX_LEAF_WEIGHT_FRACTION,
            ),
            seed=seed + len(trees),
        )
        return tree_estimator.fit(derive(df.filter("drawn > 0"), label=residual)).trees[
            0
        ]

    df = derive(train_df, sign="2D * label - 1", trial="0D", final="0D")
    df = checkpoint(df.withColumn("drawn", sample_weight(seed, 0, subsampling_rate)))
    while not (losses and (num_trees := select_num_trees(losses))):
        trial_tree, final_tree = run_concurrently(
            df.sparkSession,
            partial(fit_tree, df.filter("NOT validation"), "trial"),
            partial(fit_tree, df, "final"),
        )
        weights.append(estimator.getStepSize() if trees else 1.0)
        trees.append(final_tree)
        for margin_col, tree in {"trial": trial_tree, "final": final_tree}.items():
            updated_margin = F.col(margin_col) + weights[-1] * F.col("prediction")
            df = (
                tree.transform(df)
                .withColumn(margin_col, updated_margin)
                .drop("prediction")
            )
        df = checkpoint(
            df.withColumn("drawn", sample_weight(seed, len(trees), subsampling_rate))
        )
        losses.append(
            df.filter("validation").selectExpr(_VALIDATION_LOSS_EXPR).first()[0]
        )
    return _build_ensemble_model(
        GBTClassificationModel,
        estimator,
        train_df,
        trees[:num_trees],
        weights[:num_trees],
    )


def fit_random_forest(
    estimator: RandomForestClassifier, train_df: DataFrame
) -> RandomForestClassificationModel:
    """Fit a random forest, training each tree on its own bootstrap sample."""
    seed = estimator.getSeed()
    num_trees = estimator.getNumTrees()
    trees = []

    def fit_tree(df: DataFrame, tree_idx: int) -> Model:
        tree_estimator = RandomForestClassifier(
            weightCol=f"drawn_{tree_idx}",
            numTrees=1,
            bootstrap=False,
            maxDepth=estimator.getMaxDepth(),
            maxBins=estimator.getMaxBins(),
            featureSubsetStrategy="sqrt" if num_trees > 1 else "all",
            seed=seed + tree_idx,
        )
        return tree_estimator.fit(
            df.filter(f"drawn_{tree_idx} > 0").withMetadata(
                "label", _BINARY_LABEL_METADATA
            )
        ).trees[0]

    while tree_indices := range(
        len(trees), min(len(trees) + _TREE_BATCH_SIZE, num_trees)
    ):
        df = checkpoint(
            train_df.withColumns(
                {f"drawn_{idx}": sample_weight(seed, idx) for idx in tree_indices}
            )
        )
        trees += run_concurrently(
            df.sparkSession, *[partial(fit_tree, df, idx) for idx in tree_indices]
        )
    return _build_ensemble_model(
        RandomForestClassificationModel, estimator, train_df, trees
    )


def _build_ensemble_model(
    model_cls: type,
    estimator: Estimator,
    train_df: DataFrame,
    trees: list[Model],
    weights: Sequence[float] = (),
) -> Model:
    """Assemble the trees into a native Spark ML model that can be saved and applied as usual.

    The required constructor is only available on the JVM.
    """
    jvm = train_df.sparkSession._jvm
    java_trees = [tree._java_obj for tree in trees]
    java_arrays = [
        model_cls._new_java_array(
            java_trees, getattr(jvm, java_trees[0].getClass().getName())
        )
    ]
    if weights:
        java_arrays.append(model_cls._new_java_array(weights, jvm.double))
    java_cls = getattr(jvm.org.apache.spark.ml.classification, model_cls.__name__)
    model = model_cls(java_cls(estimator.uid, *java_arrays, trees[0].numFeatures, 2))
    for param, value in estimator.extractParamMap().items():
        model.set(
            model.getParam(param.name), len(trees) if param.name == "maxIter" else value
        )
    return model
