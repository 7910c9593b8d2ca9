"""Global feature importance and per-session feature attributions."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.expressions import named
from cartwise.models.encoding import FEATURES_COL, get_feature_names, input_column
from cartwise.models.learners import (
    is_tree_ensemble,
    get_linear_terms,
    get_constant_class,
)
from cartwise.models.shapley import Condition, Leaf, expected_margin, shapley_values
from cartwise.operators.evaluation import PROBABILITY_FLOOR
from cartwise.operators.groups import join_group_summary, derive, summarise
from cartwise.sources.scratch import checkpoint, staging_folder


def _get_importances(model: PipelineModel) -> list[float]:
    if get_constant_class(model) is not None:
        return [0.0] * len(get_feature_names(model))
    if not is_tree_ensemble(model):
        raise ValueError("Importances need a tree model")
    return model.stages[-1].featureImportances.toArray().tolist()


def feature_importance(
    spark: SparkSession, models: Mapping[str, PipelineModel], top: int = 20
) -> DataFrame:
    """Return the normalised, impurity-based importance and rank of each feature per model."""
    records = [
        {"model_name": name, "feature": feature, "importance": importance}
        for name, model in models.items()
        for feature, importance in zip(
            get_feature_names(model), _get_importances(model), strict=True
        )
    ]
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("importance"), "feature"
    )
    return (
        spark.createDataFrame(pa.Table.from_pylist(records))
        .withColumn("importance_rank", F.row_number().over(rank_window))
        .withColumn("is_top", F.col("importance_rank") <= top)
    )


def _iter_tree_leaves(
    nodes: Mapping[int, Row], node_id: int, path: dict[int, Condition]
) -> Iterator[Leaf]:
    """Yield the leaves under a node, accumulating split conditions along ``path``."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield Leaf(node.prediction, path)
        return
    if node.split.numCategories >= 0:
        raise ValueError(
            "Attributions need a model that treats category codes as numbers"
        )
    feature, (threshold,) = (
        node.split.featureIndex,
        node.split.leftCategoriesOrThreshold,
    )
    path_condition = path.get(feature, Condition())
    child_conditions = {
        node.leftChild: path_condition._replace(
            at_most=min(path_condition.at_most, threshold)
        ),
        node.rightChild: path_condition._replace(
            above=max(path_condition.above, threshold)
        ),
    }
    for child, condition in child_conditions.items():
        weight_fraction = path_condition.share * nodes[child].weight / node.weight
        yield from _iter_tree_leaves(
            nodes, child, {**path, feature: condition._replace(share=weight_fraction)}
        )


def extract_gbt_leaves(
    spark: SparkSession, ensemble: GBTClassificationModel
) -> list[Leaf]:
    """Collect the leaves of a GBT model. Their count is bounded by its depth and tree limit.

    The model is saved and read back because Spark only exposes node training weights in the saved format.
    """
    trees = defaultdict(dict)
    with staging_folder(spark) as folder:
        ensemble.save(folder.path("model"))
        nodes = spark.read.parquet(folder.path("model/data"))
        for node in nodes.selectExpr(
            "treeID", "nodeData.*", "nodeData.impurityStats[0] AS weight"
        ).collect():
            trees[node.treeID][node.id] = node
    # Spark's weighted tree predictions sum to half the log-odds.
    return [
        Leaf(2 * weight * leaf.value, leaf.conditions)
        for tree_id, weight in enumerate(ensemble.treeWeights)
        for leaf in _iter_tree_leaves(trees[tree_id], 0, {})
    ]


def feature_attributions(
    model: PipelineModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Decompose each row's GBT log-odds (``margin``) into a ``base_value`` and per-feature SHAP values.

    Attributions are computed once per distinct feature combination and joined back to the input.
    """
    features = get_feature_names(model)
    attributions = checkpoint(
        _compute_attributions(model, summarise(df, features, copies="count(*)"))
    )
    agg_exprs = [
        f"sum(copies * abs(contributions[{index}])) / sum(copies)"
        for index in range(len(features))
    ]
    mean_abs_contributions = summarise(
        attributions, typical=f"array({', '.join(agg_exprs)})"
    )
    return (
        join_group_summary(
            join_group_summary(df, attributions, features), mean_abs_contributions
        )
        .select("*", F.posexplode("contributions").alias("index", "contribution"))
        .select(
            *keep,
            F.get(F.lit(features), "index").alias("feature"),
            "contribution",
            "base_value",
            "margin",
            F.get("typical", "index").alias("mean_abs_contribution"),
        )
    )


def _compute_attributions(model: PipelineModel, df: DataFrame) -> DataFrame:
    if (constant_class := get_constant_class(model)) is not None:
        leaves = [Leaf((1 - 2 * constant_class) * math.log(PROBABILITY_FLOOR), {})]
        margin = F.lit(leaves[0].value)
    elif isinstance(model.stages[-1], GBTClassificationModel):
        leaves = extract_gbt_leaves(df.sparkSession, model.stages[-1])
        margin = 2 * vector_to_array("rawPrediction")[1]
    else:
        raise ValueError("Attributions need a boosted model")

    @F.pandas_udf("array<double>")
    def compute_contributions(inputs: pd.Series) -> pd.Series:
        return pd.Series(list(shapley_values(leaves, np.stack(inputs))))

    output_cols = {
        "margin": margin,
        "base_value": expected_margin(leaves),
        "contributions": compute_contributions(vector_to_array(FEATURES_COL)),
    }
    return model.transform(df).select(*df.columns, *named(output_cols))


def linear_attributions(
    model: PipelineModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Decompose each row's logistic log-odds into the intercept and ``coefficient * value`` per feature."""
    features = get_feature_names(model)
    if (constant_class := get_constant_class(model)) is not None:
        intercept, coefficients = (1 - 2 * constant_class) * math.log(
            PROBABILITY_FLOOR
        ), [0.0] * len(features)
    else:
        intercept, coefficients = get_linear_terms(model)
    input_cols = [F.col(input_column(feature)) for feature in features]
    terms = [
        coefficient * value
        for coefficient, value in zip(coefficients, input_cols, strict=True)
    ]
    encoded = model.transform(df)
    mean_abs_contributions = summarise(
        encoded, typical=F.array(*[F.avg(F.abs(term)) for term in terms])
    )
    with_margin = derive(
        encoded, inputs=F.array(*input_cols), margin=sum(terms, intercept)
    )
    joined = join_group_summary(
        with_margin.select(*keep, "inputs", "margin"), mean_abs_contributions
    )
    coefficient = F.get(F.lit(coefficients), "index")
    return joined.select(
        "*", F.posexplode("inputs").alias("index", "feature_value")
    ).select(
        *keep,
        F.get(F.lit(features), "index").alias("feature"),
        "feature_value",
        coefficient.alias("coefficient"),
        (coefficient * F.col("feature_value")).alias("contribution"),
        F.lit(intercept).alias("base_value"),
        "margin",
        F.get("typical", "index").alias("mean_abs_contribution"),
    )
