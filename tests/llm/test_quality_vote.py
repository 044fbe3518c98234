import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluiceway.llm import reports
from sluiceway.llm.examples import is_held_out, sample_labelled_documents
from sluiceway.llm.quality_vote import (
    SHARPNESS,
    fit_quality_model,
    score_quality,
    build_term_matrix,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    held_out_labels,
    make_labels_df,
    generate_prose,
)
from tests.support import physical_plan, sample_folder


def make_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return generate_prose(seed, 90).upper().replace(" ", "!! ")


def test_scores_match_brute_force_knn_vote(spark):
    texts = [
        make_corrupted_text(seed) if seed % 4 == 0 else generate_prose(seed, 20 + seed)
        for seed in range(200)
    ]
    labels = [int((seed % 4 != 0) != (seed % 7 == 0)) for seed in range(120)]
    docs = make_documents_df(spark, texts)
    model = fit_quality_model(docs, make_labels_df(spark, labels))

    latent = (build_term_matrix(pa.array(texts)) - model.centre) @ model.axes
    latent /= np.linalg.norm(latent, axis=1, keepdims=True)
    expected = []
    for vector in latent:
        nearest = sorted(zip(latent[:120] @ vector, labels, strict=True), reverse=True)[
            :5
        ]
        expected.append(
            np.average(
                [label for _, label in nearest],
                weights=[cos**SHARPNESS for cos, _ in nearest],
            )
        )
    scored = score_quality(docs, model, neighbours=5)
    assert collect_by_doc_id(scored, "score") == pytest.approx(expected)
    assert "Exchange" not in physical_plan(scored)


def test_tied_neighbours_all_vote_and_empty_texts_get_class_prior(spark):
    docs = make_documents_df(
        spark,
        [generate_prose(0, 50)] * 4
        + [make_corrupted_text(1), None, " \n", generate_prose(0, 50) * 3_000],
    )
    model = fit_quality_model(docs, make_labels_df(spark, [1, 1, 1, 0, 0]))
    assert collect_by_doc_id(score_quality(docs, model, neighbours=1), "score")[
        :7
    ] == pytest.approx([0.75] * 4 + [0, 0.6, 0.6])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([None, 5], 0.5), ([1], 1.0), ([0, 0], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs = make_documents_df(
        spark, [generate_prose(0, 50), make_corrupted_text(1), None]
    )
    assert (
        collect_by_doc_id(
            score_quality(docs, fit_quality_model(docs, make_labels_df(spark, labels))),
            "score",
        )
        == [score] * 3
    )


def test_sample_respects_limit_and_excludes_unmatched_labels(spark):
    docs = make_documents_df(
        spark, [(i % 30, generate_prose(i % 30, 5)) for i in range(60)]
    )
    assert (
        sample_labelled_documents(docs, make_labels_df(spark, [1] * 500), 20).count()
        == 20
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_report_meets_held_out_accuracy_target(spark, scale):
    rows = {
        row.doc_id: row
        for row in reports.quality_scores(spark, sample_folder(scale)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    labels = held_out_labels(scale)
    assert sum(
        rows[doc_id].predicted == label for doc_id, label in labels.items()
    ) >= 0.98 * len(labels)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    source = sample_folder("sf0.001")
    spark.read.parquet(f"{source}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = F.when(is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    labels = spark.read.parquet(f"{source}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_by_doc_id(reports.quality_scores(spark, folder), "score")
        for folder in (source, str(tmp_path))
    )
    assert after == pytest.approx(before)
