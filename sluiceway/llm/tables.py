"""Readers for the corpus tables in a source folder, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.llm.examples import is_held_out
from sluiceway.runtime import repartition_small_input
from sluiceway.sources.inputs import read_as_stored

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the documents table, which has the ``DOCUMENT_COLUMNS``."""
    return repartition_small_input(read_as_stored(spark, source, "documents"), "doc_id")


def read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding`` from the embeddings table."""
    return read_as_stored(spark, source, "embeddings").select("vec_id", "embedding")


def read_quality_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (1 means good) for labelled documents, excluding the held-out set."""
    labels = read_as_stored(spark, source, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
