"""Calibrate a class-weighted model's scores into purchase probabilities using Platt scaling."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from cartwise.models.encoding import FEATURES_COL
from cartwise.models.learners import get_constant_class, predict
from cartwise.operators.evaluation import PROBABILITY_FLOOR
from cartwise.operators.features import LABEL
from cartwise.operators.groups import summarise
from cartwise.sources.scratch import checkpoint

RAW, CALIBRATED = "raw_prob", "calibrated_prob"

_LOG_ODDS_SQL = f"ln(greatest({RAW}, {PROBABILITY_FLOOR}) / greatest(1 - {RAW}, {PROBABILITY_FLOOR}))"


def calibrate(model: PipelineModel, train_df: DataFrame) -> PipelineModel:
    """Fit a non-decreasing logistic calibrator on the model's log-odds, without class weights.

    Return the model and calibrator as one pipeline so they are saved and loaded together.
    Scores from a single-class model pass through unchanged.
    """
    formula = RAW
    if get_constant_class(model) is None:
        counts_df = summarise(
            predict(model, train_df, RAW), [RAW, LABEL], weight="count(*)"
        )
        log_odds_df = counts_df.selectExpr("*", f"{_LOG_ODDS_SQL} AS log_odds")
        assembled_df = VectorAssembler(
            inputCols=["log_odds"], outputCol=FEATURES_COL
        ).transform(log_odds_df)
        estimator = LogisticRegression(
            labelCol=LABEL,
            weightCol="weight",
            lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0]),
            tol=1e-9,
        )
        calibrator = estimator.fit(checkpoint(assembled_df))
        formula = f"1 / (1 + exp(-({calibrator.intercept!r}D + {float(calibrator.coefficients[0])!r}D * {_LOG_ODDS_SQL})))"
    return PipelineModel(
        [
            model,
            SQLTransformer(
                statement=f"SELECT *, {formula} AS {CALIBRATED} FROM __THIS__"
            ),
        ]
    )


def with_calibrated_scores(calibrated_model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``raw_prob`` and ``calibrated_prob`` to a batch or streaming DataFrame of features."""
    model, calibrator = calibrated_model.stages
    return calibrator.transform(predict(model, df, RAW))
