"""Score document quality by weighted k-nearest-neighbour voting in a latent semantic space.

Each text is a bag of four kinds of terms: words, byte-class trigrams, gaps between repeated words, and gaps
between repeated word trigrams. A truncated singular value decomposition of the labelled examples' term
matrix defines the latent space. The bounded set of example vectors is broadcast, so every document gets an
exact nearest-neighbour search without a shuffle.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.llm.batches import (
    lists_to_matrix,
    matrix_to_lists,
    iter_batch_slices,
    encode_utf8,
)
from sluiceway.llm.examples import sample_labelled_documents
from sluiceway.llm.shipping import broadcast_model

# Byte classes for shape features: lowercase, uppercase, digits, spaces and tabs, line breaks, punctuation and
# non-ASCII bytes. All remaining bytes share one additional class.
_BYTE_CLASSES = (
    range(97, 123),
    range(65, 91),
    range(48, 58),
    b" \t",
    b"\n\r",
    b".,;:?'\"",
    range(128, 256),
)
_CLASS_OF_BYTE = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_TERMS = 480
_SHAPE_TERMS = 8**3
_GAP_TERMS = 16
NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + 2 * _GAP_TERMS

# Votes are weighted by cosine similarity to this power, so two close examples outweigh many distant ones.
SHARPNESS = 8
_BLOCK_ROWS = 64
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """Labelled unit vectors, with the mean and principal axes that project term vectors into their latent space."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, term_matrix: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the weighted fraction of label 1 among each row's nearest neighbours, including ties at the cutoff."""
        if not len(self.labels):
            return np.full(len(term_matrix), 0.5)
        scores = np.full(len(term_matrix), self.labels.mean())
        embeddings = _normalize_rows(
            (term_matrix - self.centre) @ self.axes
        ) * term_matrix.any(axis=1, keepdims=True)
        cutoff_index = max(0, len(self.labels) - neighbours)
        for start in range(0, len(embeddings), _BLOCK_ROWS):
            similarities = embeddings[start : start + _BLOCK_ROWS] @ self.vectors.T
            thresholds = np.maximum(
                np.partition(similarities, cutoff_index, axis=1)[:, cutoff_index]
                - _EPSILON,
                _EPSILON,
            )
            rows, examples = np.nonzero(similarities >= thresholds[:, None])
            weights = similarities[rows, examples] ** SHARPNESS
            total_weight, positive_weight = (
                np.bincount(rows, w, len(similarities))
                for w in (weights, weights * self.labels[examples])
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + _BLOCK_ROWS],
                where=total_weight > 0,
            )
        return scores


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents with a ``label`` (1 for good, 0 for bad).

    Only their term vectors (4 KB each), not their texts, are collected to the driver for the decomposition.
    """
    sample_df = sample_labelled_documents(docs, labels, max_examples)
    terms_udf = F.arrow_udf(_build_term_lists, "array<float>")
    examples = (
        sample_df.select("doc_id", "label", terms_udf("text").alias("terms"))
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return QualityModel(
            np.zeros(NUM_TERMS), np.zeros((NUM_TERMS, 0)), np.zeros((0, 0)), np.zeros(0)
        )
    term_matrix = lists_to_matrix(examples["terms"]).astype(np.float64)
    mean = term_matrix.mean(axis=0)
    term_matrix -= mean
    eigenvalues, eigenvectors = np.linalg.eigh(term_matrix.T @ term_matrix)
    axes = eigenvectors[:, eigenvalues > _EPSILON][:, -dimensions:].copy()
    return QualityModel(
        mean,
        axes,
        _normalize_rows(term_matrix @ axes),
        examples["label"].to_numpy().astype(np.float64),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a quality ``score`` from 0 (bad) to 1 (good) that depends only on the text.

    A text with no words or no similar example falls back to the fraction of good examples. A model with no
    examples scores every text 0.5.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = [
            model_broadcast.value.vote(build_term_matrix(texts[row_slice]), neighbours)
            for row_slice in iter_batch_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return docs.withColumn("score", score_texts("text"))


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build one row per text, weighting each term by the square root of its relative frequency within its kind."""
    return np.array(
        [_build_term_vector(text) for text in encode_utf8(texts)], np.float32
    )


def _build_term_lists(texts: pa.Array) -> pa.Array:
    return matrix_to_lists(
        np.vstack(
            [
                build_term_matrix(texts[row_slice])
                for row_slice in iter_batch_slices(texts)
            ]
        )
    )


def _build_term_vector(text: bytes) -> np.ndarray:
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.int64)
    if not len(word_hashes):
        return np.zeros(NUM_TERMS)
    byte_classes = np.frombuffer(
        (b" " + text + b" ").translate(_CLASS_OF_BYTE), np.uint8
    ).astype(np.int16)
    trigram_hashes = (
        (word_hashes[:-2] << 30) ^ (word_hashes[1:-1] << 15) ^ word_hashes[2:]
    )
    histograms = (
        np.bincount(word_hashes % _WORD_TERMS, minlength=_WORD_TERMS),
        np.bincount(
            byte_classes[:-2] * 64 + byte_classes[1:-1] * 8 + byte_classes[2:],
            minlength=_SHAPE_TERMS,
        ),
        _gap_histogram(word_hashes),
        _gap_histogram(trigram_hashes),
    )
    return np.sqrt(
        np.concatenate([counts / max(1, counts.sum()) for counts in histograms])
    )


def _gap_histogram(items: np.ndarray) -> np.ndarray:
    """Count items by distance to their previous occurrence, in log2 bins: first occurrence, 1, 2-3, 4-7, ..."""
    order = np.argsort(items, kind="stable")
    gaps = np.diff(order)[np.diff(items[order]) == 0]
    counts = np.bincount(
        np.minimum(np.frexp(gaps)[1], _GAP_TERMS - 1), minlength=_GAP_TERMS
    )
    counts[0] = len(items) - len(gaps)
    return counts


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _EPSILON)
