"""Numeric feature encoding, fitted on the training data only."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame

from cartwise.operators.features import validate_features
from cartwise.operators.groups import derive, summarise
from cartwise.sources.tables import require_columns

FEATURES_COL = "features"
MAX_CATEGORIES = 1_000

_CODE_SUFFIX, _INPUT_SUFFIX = "__code", "__input"


def input_column(feature: str) -> str:
    """Return the name of a feature's encoded model input column."""
    return feature + _INPUT_SUFFIX


def get_feature_names(pipeline: PipelineModel) -> list[str]:
    """Return the feature names of a pipeline built from :meth:`Encoding.stages`, in vector order."""
    assembler = next(
        stage for stage in pipeline.stages if isinstance(stage, VectorAssembler)
    )
    return [column.removesuffix(_INPUT_SUFFIX) for column in assembler.getInputCols()]


@dataclass(frozen=True)
class Encoding:
    """Fitted categories for each string feature and, once standardised, every feature's mean and scale.

    Categories are indexed alphabetically; unseen or null categories map to the next index.
    Null numeric values are imputed with 0.
    """

    features: tuple[str, ...]
    categories: Mapping[str, Sequence[str]]
    scaling: Mapping[str, tuple[float, float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Encoding":
        """Fit an encoding by collecting the categories of each string feature."""
        validate_features(features)
        dtypes = dict(require_columns(train_df, features, "The training table").dtypes)
        string_features = [name for name in features if dtypes[name] == "string"]
        return cls(tuple(features), _collect_categories(train_df, string_features))

    def standardised(self, train_df: DataFrame) -> "Encoding":
        """Return a copy that standardises each feature by its mean and population standard deviation.

        Constant features use a scale of 1.
        """
        numeric_exprs = ", ".join(map(self._number, self.features))
        values_df = self._coded(train_df).selectExpr(
            f"posexplode(array({numeric_exprs})) AS (index, value)"
        )
        feature_stats = summarise(
            values_df,
            ["index"],
            mean="avg(value)",
            scale="if(min(value) < max(value), stddev_pop(value), 1)",
        ).collect()
        scaling = {
            self.features[index]: (mean, scale) for index, mean, scale in feature_stats
        }
        return replace(self, scaling=scaling)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its encoded value."""
        encoded_exprs = {name: self._encoded(name) for name in self.features}
        return derive(self._coded(df), **encoded_exprs).select(*df.columns)

    def stages(self, unordered: bool = False) -> list[Transformer]:
        """Return the pipeline stages that build the feature vector and are saved with the model.

        With ``unordered``, trees treat category indices as nominal and may split them into any two subsets.
        """
        input_exprs = {name: self._encoded(name) for name in self.features}
        if unordered:
            input_exprs |= {name: f"`{name}{_CODE_SUFFIX}`" for name in self.categories}
        columns = ", ".join(
            f"{expr} AS `{input_column(name)}`" for name, expr in input_exprs.items()
        )
        return [
            *self._indexers(),
            SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
            VectorAssembler(
                inputCols=list(map(input_column, self.features)), outputCol=FEATURES_COL
            ),
        ]

    def _number(self, name: str) -> str:
        return f"coalesce(double(`{name}{_CODE_SUFFIX if name in self.categories else ''}`), 0D)"

    def _encoded(self, name: str) -> str:
        if name not in self.scaling:
            return self._number(name)
        mean, scale = self.scaling[name]
        return f"({self._number(name)} - {mean!r}D) / {scale!r}D"

    def _coded(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self._indexers()).transform(df)

    def _indexers(self) -> list[Transformer]:
        if not self.categories:
            return []
        indexer = StringIndexerModel.from_arrays_of_labels(
            [list(labels) for labels in self.categories.values()],
            inputCols=list(self.categories),
            outputCols=[name + _CODE_SUFFIX for name in self.categories],
            handleInvalid="keep",
        )
        return [indexer]


def _collect_categories(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    if not columns:
        return {}
    categories_df = (
        train_df.unpivot([], list(columns), "feature", "category").dropna().distinct()
    )
    category_rows = categories_df.take(MAX_CATEGORIES + 1)
    if len(category_rows) > MAX_CATEGORIES:
        raise ValueError(
            f"{', '.join(columns)} have over {MAX_CATEGORIES} values, too many to encode"
        )
    return {
        name: sorted(row.category for row in category_rows if row.feature == name)
        for name in columns
    }
