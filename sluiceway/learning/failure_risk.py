"""Predict the probability that a transaction fails from its category, currency, hour and amount."""

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.text import normalize_category, normalize_currency
from sluiceway.runtime import checkpoint, materialize

# Feature hashing fixes the number of model weights regardless of the cardinality of the categorical columns.
NUM_HASHED_FEATURES = 4096
BINS_PER_LOG_UNIT = 4

_CATEGORICAL_FEATURES = ["product_category", "currency", "hour", "is_positive"]
_FEATURES = [*_CATEGORICAL_FEATURES, "log_amount"]


class RiskModelMetrics(NamedTuple):
    """Evaluation metrics on labelled rows. The metrics are None if there are no labelled rows."""

    rows: int
    area_under_roc: float | None
    mean_risk: float | None
    failed_share: float | None


def train(staged_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression on failed and completed transactions.

    Rows with identical features and label are first aggregated into one weighted row, so the input is
    scanned once and the cost of each optimiser iteration does not depend on the row count.
    """
    weighted_df = (
        _with_features(staged_df)
        .groupBy(*_FEATURES, _failure_label())
        .count()
        .dropna(subset="failed")
    )
    # One pseudo-observation per class keeps the fit well defined if the training data is single-class or empty.
    prior_df = staged_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS failed", "1L AS count"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        numFeatures=NUM_HASHED_FEATURES,
        outputCol="features",
    )
    regression = LogisticRegression(
        labelCol="failed", weightCol="count", regParam=0.002, maxIter=40, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(weighted_df.unionByName(prior_df, allowMissingColumns=True))
    )


def score(staged_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each row's ``src_seq``, ``status`` and predicted ``failure_risk``."""
    risk = vector_to_array(F.col("probability"))[1]
    return model.transform(_with_features(staged_df)).select(
        "src_seq", "status", risk.alias("failure_risk")
    )


def quality(scored: DataFrame) -> RiskModelMetrics:
    """Evaluate predicted risks against actual statuses. Use held-out data."""
    risk = F.bround("failure_risk", 4).alias("risk")
    weighted_df = checkpoint(
        scored.groupBy(risk, _failure_label()).count().dropna(subset="failed")
    )
    num_rows, risk_sum, num_failures = weighted_df.selectExpr(
        "sum(count)", "sum(risk * count)", "sum(failed * count)"
    ).first()
    if not num_rows:
        return RiskModelMetrics(0, None, None, None)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="failed", weightCol="count", numBins=0
    )
    return RiskModelMetrics(
        num_rows,
        evaluator.evaluate(weighted_df),
        risk_sum / num_rows,
        num_failures / num_rows,
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "product_category": normalize_category(),
            "currency": normalize_currency(),
            "hour": F.hour("transaction_date"),
            "is_positive": (F.col("amount") > 0).eqNullSafe(True),
            "log_amount": or_zero(
                F.floor(F.log("amount") * BINS_PER_LOG_UNIT) / BINS_PER_LOG_UNIT
            ),
        }
    )


def _failure_label() -> Column:
    return F.expr(
        "CASE status WHEN 'FAILED' THEN 1D WHEN 'COMPLETED' THEN 0D END AS failed"
    )
