from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sluiceway.functions.text import normalize_category
from sluiceway.learning import failure_risk
from sluiceway.learning.categories import CategoryModel
from sluiceway.learning.segments import (
    FEATURES,
    SEGMENTS_SCHEMA,
    Segments,
    build_user_features,
)
from sluiceway.plans import learning
from sluiceway.plans.common import read_production, read_staged
from tests.support import (
    assert_matches_sql,
    assert_rows,
    production_rows,
    sample_folder,
    make_staged_df,
)


@pytest.fixture
def sample():
    return sample_folder("sf0.01")


def test_failure_risk_meets_auc_and_calibration_thresholds_on_holdout(
    spark, sample, warehouse
):
    risks_df = learning.learn_failure_risk(spark, sample, warehouse.root)
    holdout_df = read_staged(spark, sample).where(
        "ingested_at >= TIMESTAMP_NTZ '2026-03-24'"
    )
    saved_model = PipelineModel.load(warehouse.path("learned/failure_risk/version=1"))
    assert_rows(
        risks_df,
        failure_risk.score(
            holdout_df.withColumn("status", F.lit("")), saved_model
        ).drop("status"),
    )

    labeled_rows = (
        risks_df.join(holdout_df, "src_seq")
        .where("status IN ('FAILED', 'COMPLETED')")
        .collect()
    )
    failed_scores, completed_scores = (
        np.array([r.failure_risk for r in labeled_rows if r.status == s])
        for s in ("FAILED", "COMPLETED")
    )
    auc = (np.sign(failed_scores[:, None] - completed_scores).mean() + 1) / 2
    assert auc >= 0.62
    assert (
        abs(
            np.mean([*failed_scores, *completed_scores])
            - len(failed_scores) / len(labeled_rows)
        )
        <= 0.03
    )
    assert failure_risk.quality(
        failure_risk.score(holdout_df, saved_model)
    ).area_under_roc == pytest.approx(auc, abs=0.001)


@pytest.mark.parametrize(
    "history", [[], [{}], [{"status": "FAILED"}, {"status": None}]]
)
def test_failure_risk_is_valid_probability_with_empty_or_single_class_training_data(
    spark, history
):
    null_features = dict.fromkeys(
        ["product_category", "amount", "currency", "transaction_date"]
    )
    df = make_staged_df(
        spark,
        null_features,
        {"amount": "-5"},
        {"amount": "9999999999999999.99", "currency": "new"},
    )
    scored_rows = failure_risk.score(
        df, failure_risk.train(make_staged_df(spark, *history))
    ).collect()
    assert [0 <= row.failure_risk <= 1 for row in scored_rows] == [True] * 3


def test_category_model_outperforms_majority_class_baseline(spark, sample):
    categories = read_production(spark, sample).select(normalize_category()).collect()
    class_counts = Counter(category for (category,) in categories if category)
    rows = learning.learn_missing_category(spark, sample).collect()
    assert sorted(row.src_seq for row in rows) == sorted(
        row.src_seq for row in read_staged(spark, sample).collect()
    )
    assert {row.predicted_category for row in rows} <= class_counts.keys()
    assert all(
        row.filled_category == row.predicted_category for row in rows if row.was_missing
    )

    holdout_rows = [row for row in rows if not row.was_missing]
    accuracy = np.mean(
        [row.predicted_category == row.filled_category for row in holdout_rows]
    )
    assert (
        accuracy
        >= np.mean(
            [
                row.filled_category == class_counts.most_common(1)[0][0]
                for row in holdout_rows
            ]
        )
        + 0.2
    )


@pytest.mark.usefixtures("as_if_large")
def test_category_prediction_has_no_label_leakage(spark, odd_source, tmp_path):
    CategoryModel(spark, str(tmp_path)).train(read_production(spark, odd_source))
    saved_model = CategoryModel(spark, str(tmp_path))
    staged_df = read_staged(spark, odd_source)
    imputed_df = saved_model.fill(
        staged_df.withColumn("product_category", F.lit(" "))
    ).select("src_seq", "filled_category")
    assert_rows(
        saved_model.fill(staged_df).select("src_seq", "predicted_category"),
        imputed_df.dropna(),
    )
    assert imputed_df.count() == staged_df.count()


@pytest.mark.parametrize(
    ("history", "guess"), [([{"product_category": " "}], None), ([{}, {}], "books")]
)
def test_category_model_handles_minimal_training_data(spark, tmp_path, history, guess):
    model = CategoryModel(spark, str(tmp_path)).train(production_rows(spark, *history))
    null_fields = dict.fromkeys(["user_id", "amount", "currency", "product_category"])
    df = make_staged_df(spark, null_fields, {"product_category": " Fuel"})
    assert_rows(model.fill(df), [(1, True, guess, guess), (2, False, guess, "fuel")])


def test_segments_are_compact_and_can_be_reloaded(spark, sample, warehouse):
    users_df = learning.learn_user_segments(spark, sample, warehouse.root)
    features_sql = """SELECT user_id, ln(count(*)) AS log_count, avg(ln(amount)) AS mean_log_amount,
                         count(DISTINCT lower(trim(product_category, ' '))) AS n_categories
                  FROM prod_transactions WHERE amount > 0 GROUP BY user_id"""
    assert_matches_sql(users_df.drop("segment"), features_sql, sample)
    assert_rows(
        Segments.load(warehouse.table("learned/segments", SEGMENTS_SCHEMA)).assign(
            users_df
        ),
        users_df,
    )

    users_pdf = users_df.toPandas()
    points, labels = (
        users_pdf[list(FEATURES)].to_numpy(float),
        users_pdf.segment.to_numpy(),
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3, 4}
    squared_distances = np.stack(
        [
            ((points - points[labels == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (
        squared_distances[labels, np.arange(len(points))].sum()
        <= 0.35 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("amounts", "segments"),
    [([], []), (["1.10"] * 7, [0] * 7), (["1", "1", "500"], [0, 0, 1])],
)
def test_segmentation_handles_few_or_identical_users(spark, amounts, segments):
    users_df = build_user_features(
        production_rows(
            spark, *[{"user_id": n, "amount": a} for n, a in enumerate(amounts)]
        )
    )
    assert_rows(
        Segments.fit(users_df).assign(users_df).select("user_id", "segment"),
        enumerate(segments),
    )


def test_forecast_matches_least_squares_fit(spark, odd_source):
    rows = (
        read_production(spark, odd_source)
        .select(normalize_category(), F.to_date("processed_at"))
        .collect()
    )
    start_date = min(day for _, day in rows)
    end_date = max(day for _, day in rows)
    num_days = (end_date - start_date).days + 1
    daily_counts = [
        rows.count(("books", start_date + timedelta(days=offset)))
        for offset in range(num_days)
    ]
    design_matrix = np.array(
        [
            [offset % 7 == weekday for weekday in range(7)] + [offset]
            for offset in range(num_days + 14)
        ]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix[:num_days], daily_counts)[0]
    assert_rows(
        learning.learn_volume_forecast(spark, odd_source).where(
            "product_category = 'books'"
        ),
        [
            ("books", start_date + timedelta(days=offset), float(fitted[offset]))
            for offset in range(num_days, num_days + 14)
        ],
    )
