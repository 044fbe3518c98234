"""Train models on historical transactions and score incoming ones. Models are saved in the warehouse."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.times import timestamp_ntz_literal
from sluiceway.learning import amounts, failure_risk
from sluiceway.learning.categories import CategoryModel
from sluiceway.learning.segments import SEGMENTS_SCHEMA, Segments, build_user_features
from sluiceway.learning.volume import forecast_volume
from sluiceway.plans.common import open_warehouse, read_production, read_staged
from sluiceway.runtime import materialize, run_concurrently

log = logging.getLogger(__name__)

SAMPLE_SCORING_START = datetime(2026, 3, 24)


def learn_check_bounds(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fit amount bounds on production data, save them, and check every staged batch against them."""
    table = open_warehouse(spark, target).table(
        "learned/amount_bounds", amounts.BOUNDS_SCHEMA
    )
    bounds = table.replace(amounts.fit_bounds(read_production(spark, source)))
    return amounts.check_bounds(read_staged(spark, source), bounds)


def learn_amount_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for each staged amount based on the user's history."""
    return amounts.score_amounts(
        read_staged(spark, source), amounts.fit_profiles(read_production(spark, source))
    )


def learn_failure_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = SAMPLE_SCORING_START,
) -> DataFrame:
    """Train on rows staged before ``since`` and predict the failure risk of the remaining rows.

    Saves the model and logs its evaluation metrics on the held-out rows.
    """
    staged = read_staged(spark, source)
    is_training_row = F.col("ingested_at") < timestamp_ntz_literal(since)
    model = failure_risk.train(staged.filter(is_training_row))
    scored = materialize(failure_risk.score(staged.filter(~is_training_row), model))
    path = open_warehouse(spark, target).new_model_path("learned/failure_risk")
    metrics, _ = run_concurrently(
        spark, partial(failure_risk.quality, scored), partial(model.save, path)
    )
    log.info(
        "saved the failure model to %s; on rows since %s it has %s",
        path,
        since,
        metrics,
    )
    return scored.drop("status")


def learn_missing_category(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a category model on production data, save it, and impute missing categories in staged rows."""
    model = CategoryModel(
        spark, open_warehouse(spark, target).path("learned/categories")
    )
    return model.train(read_production(spark, source)).fill(read_staged(spark, source))


def learn_user_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster users into five segments by purchase behaviour, and save the scaling parameters and centroids."""
    user_features = materialize(build_user_features(read_production(spark, source)))
    segments = Segments.fit(user_features)
    segments.save(
        open_warehouse(spark, target).table("learned/segments", SEGMENTS_SCHEMA)
    )
    return segments.assign(user_features)


def learn_volume_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast daily published row counts per category for the next 14 days."""
    return forecast_volume(read_production(spark, source))
