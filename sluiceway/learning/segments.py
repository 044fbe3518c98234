"""Segment users with k-means on purchase frequency, amount and category diversity."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluiceway.functions.text import normalize_category
from sluiceway.runtime import create_literal_df
from sluiceway.schemas import DOUBLE, INT, columns
from sluiceway.sources.tables import Table

FEATURES = ("log_count", "mean_log_amount", "n_categories")
NUM_SEGMENTS = 5
SEGMENTS_SCHEMA = columns(
    means=ArrayType(DOUBLE),
    factors=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def build_user_features(production_df: DataFrame) -> DataFrame:
    """Compute each user's clustering features from their transactions with a positive amount."""
    return (
        production_df.filter("amount > 0")
        .groupBy("user_id")
        .agg(
            F.log(F.count("*")).alias("log_count"),
            F.avg(F.log("amount")).alias("mean_log_amount"),
            F.count_distinct(normalize_category()).alias("n_categories"),
        )
    )


@dataclass(frozen=True)
class Segments:
    """A fitted segmentation model: feature standardisation parameters and cluster centres in the scaled space."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, users_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> "Segments":
        """Fit on the output of ``build_user_features``. Finds fewer segments if there are too few distinct users."""
        moments = users_df.agg(
            F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
        ).first()
        means, stddevs = ([value or 0.0 for value in values] for values in moments)
        factors = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
        single_segment_model = cls(means, factors, [[0.0] * len(FEATURES)])
        if not any(factors):
            return single_segment_model
        features_df = users_df.select(
            array_to_vector(F.array(*single_segment_model._scaled())).alias("features")
        )
        model = KMeans(k=num_segments, seed=0, maxIter=50, tol=0.01).fit(features_df)
        return cls(
            means, factors, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, table: Table) -> "Segments":
        """Load a model written by ``save``."""
        return cls(*table.read().first())

    def save(self, table: Table) -> None:
        """Save the model as the only row of a table with ``SEGMENTS_SCHEMA``."""
        table.replace(
            create_literal_df(
                table.spark, [(self.means, self.factors, self.centres)], SEGMENTS_SCHEMA
            )
        )

    def assign(self, users_df: DataFrame) -> DataFrame:
        """Add each user's nearest ``segment``. Segments are numbered from least to most active."""
        scaled_features = self._scaled()

        def squared_distance(centre: list[float]) -> Column:
            return reduce(
                operator.add,
                [(x - c) ** 2 for x, c in zip(scaled_features, centre, strict=True)],
            )

        distances = F.array(*map(squared_distance, self.centres))
        return users_df.withColumn(
            "segment",
            (F.array_position(distances, F.array_min(distances)) - 1).cast(INT),
        )

    def _scaled(self) -> list[Column]:
        scaling_params = zip(FEATURES, self.means, self.factors, strict=True)
        return [(F.col(name) - mean) * factor for name, mean, factor in scaling_params]
