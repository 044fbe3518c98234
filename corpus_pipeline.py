"""Corpus preprocessing pipeline: quality filtering, near-deduplication, secret redaction, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``documents`` and ``labels``.
All but the last return exactly the columns of ``documents``; any other input column is dropped. Null text is
treated as empty, nulls in other columns are preserved, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.bpe import Tokenizer, Vocabulary
from sluiceway.llm.curriculum import (
    schedule_round_robin,
    plan_mix,
    build_training_order,
)
from sluiceway.llm.quality_vote import fit_quality_model, score_quality
from sluiceway.llm.reports import MIN_QUALITY_SCORE, SCHEDULES
from sluiceway.llm.secret_scan import find_secrets, redact
from sluiceway.llm.simhash import drop_near_duplicates
from sluiceway.llm.stored_order import with_sequence
from sluiceway.llm.tables import DOCUMENT_COLUMNS, read_documents, read_quality_labels
from sluiceway.runtime import dropping_shuffles, materialize, release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    If there are no labels, all rows are kept. Empty texts are kept unless nearly all labelled documents are bad.
    """
    model = fit_quality_model(
        read_documents(spark, sf_dir), read_quality_labels(spark, sf_dir)
    )
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= MIN_QUALITY_SCORE)
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest id per group. Texts without words form one group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), radius=2, shingle_words=3
    )


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars``. Rows without secrets pass through unchanged."""
    redacted_df = find_secrets(docs).withColumn(
        "text", redact(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled zero to three times according to the curriculum."""
    return build_training_order(
        plan_mix(docs, schedule_round_robin(*SCHEDULES))
    ).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``token_ids`` and ``n_tokens``; ``round_trips`` is true if decoding restores the text.

    ``sequence`` is the row's position in the stored input, which after mixing is the training order.
    """
    tokenizer = Tokenizer(spark, Vocabulary.from_file())
    return (
        with_sequence(docs)
        .withColumn("trip", tokenizer.round_trip("text"))
        .selectExpr(
            "doc_id",
            "lang",
            "source",
            "bigint(size(trip.token_ids)) AS n_tokens",
            "trip.token_ids",
            "trip.decoded = coalesce(text, '') AS round_trips",
            "sequence",
        )
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("secret_scans", blank_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    with dropping_shuffles(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs
