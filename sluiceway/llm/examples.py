"""Sampling and holdout splitting of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.expressions import text_or_empty

HOLDOUT_MODULUS = 5


def is_held_out() -> Column:
    """Return whether the document is in the 20% evaluation holdout. False for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning (``doc_id``, ``text``, ``label``).

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1, and labels with no
    matching document, are ignored. Rows are deduplicated by id, keeping the minimum label and minimum text.
    """
    sampled_df = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id").agg(
        F.min("text").alias("text"), F.min("label").alias("label")
    )
