"""Feature-to-label correlation and multicollinearity diagnostics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.tails import is_significant, student_both_tails
from cartwise.operators.groups import summarise
from cartwise.operators.profiling import unpivot_features
from cartwise.sources.scratch import checkpoint

# A feature whose unexplained variance (1 - R^2) is below this is a linear combination of the others.
COLLINEARITY_TOLERANCE = 1e-8

_NUMERIC_TOLERANCE = 1e-10


def target_correlations(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute each non-constant feature's Pearson correlation with the label, with a two-sided t-test."""
    long_df = unpivot_features(df, features, keep=[label]).dropna()
    pearson = f"try_divide(covar_pop(value, {label}), stddev_pop(value) * stddev_pop({label}))"
    correlations = summarise(
        long_df,
        ["feature"],
        n="count(*)",
        varies="min(value) < max(value)",
        r=f"if(count(*) > 2 AND min({label}) < max({label}), {pearson}, NULL)",
    ).where("varies")
    is_perfect = F.expr(f"1 - abs(r) < {_NUMERIC_TOLERANCE}")
    t_stat = F.expr("r * sqrt(try_divide(n - 2, abs(1 - r * r)))")
    return correlations.select(
        "feature",
        "n",
        F.when(is_perfect, F.signum("r")).otherwise(F.col("r")).alias("correlation"),
        F.when(is_perfect, 0.0)
        .otherwise(student_both_tails(t_stat, F.col("n") - 2))
        .alias("p_value"),
    ).withColumn("significant", is_significant("p_value"))


def collinearity(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the correlation of every ordered feature pair, with the first feature's VIF.

    Spark computes the correlation matrix from rows without missing values, and the variance inflation
    factors (VIFs) are derived from that small matrix on the driver. Both metrics are null for constant
    features, and the VIF is null for perfectly collinear ones.
    """
    df = checkpoint(df.select(*features).dropna())
    has_variance = df.selectExpr(
        *[f"min(`{name}`) < max(`{name}`)" for name in features]
    ).first()
    varying_indices = [index for index, flag in enumerate(has_variance) if flag]

    n_features = len(features)
    corr_matrix = np.full((n_features, n_features), np.nan)
    vifs = np.full(n_features, np.nan)
    if varying_indices:
        assembler = VectorAssembler(
            inputCols=[features[i] for i in varying_indices], outputCol="_vector"
        )
        submatrix = (
            Correlation.corr(assembler.transform(df), "_vector").first()[0].toArray()
        )
        corr_matrix[np.ix_(varying_indices, varying_indices)] = submatrix.clip(-1, 1)
        vifs[varying_indices] = [
            _compute_vif(submatrix, index) for index in range(len(varying_indices))
        ]

    pairs = {
        "feature_a": np.repeat(features, n_features),
        "feature_b": np.tile(features, n_features),
        "correlation": corr_matrix.ravel(),
        "vif_a": np.repeat(vifs, n_features),
    }
    columns = {
        name: pa.array(values, from_pandas=True) for name, values in pairs.items()
    }
    return df.sparkSession.createDataFrame(pa.table(columns))


def _compute_vif(corr_matrix: np.ndarray, index: int) -> float:
    """Compute a feature's VIF by regressing it on the rest; the pseudo-inverse handles collinear predictors."""
    others = np.arange(len(corr_matrix)) != index
    cross_corr = corr_matrix[others, index]
    coefficients = np.linalg.lstsq(
        corr_matrix[np.ix_(others, others)], cross_corr, _NUMERIC_TOLERANCE
    )[0]
    residual_variance = 1 - cross_corr @ coefficients
    return (
        1 / residual_variance if residual_variance >= COLLINEARITY_TOLERANCE else np.nan
    )
