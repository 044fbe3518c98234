"""Predict a transaction's category from its amount and the user's purchase history.

The model is naive Bayes with one favourite category per user. Category counts per price band give
the base weights, and the favourite's weight is multiplied by a per-user lift. Only the band's most
frequent category or the user's favourite can score highest, so scoring takes a few lookup joins
instead of a cross join with all categories. The model is stored as tables and can be of any size.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.text import normalize_category, normalize_currency
from sluiceway.operators.keyed import first_per_key
from sluiceway.operators.skew import lookup
from sluiceway.runtime import materialize, run_concurrently
from sluiceway.schemas import DOUBLE, LONG, STRING, columns
from sluiceway.sources.tables import Table

BINS_PER_LOG_UNIT = 2
# Pseudocount added to every band and user, split according to the overall category distribution.
SMOOTHING = 5


class CategoryModel:
    """A category classifier stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._shares = Table(
            spark, f"{path}/shares", columns(category=STRING, share=DOUBLE)
        )
        self._bands = Table(
            spark, f"{path}/bands", columns(band=LONG, category=STRING, weight=DOUBLE)
        )
        self._users = Table(
            spark,
            f"{path}/users",
            columns(user_id=LONG, category=STRING, share=DOUBLE, lift=DOUBLE),
        )

    def train(self, production_df: DataFrame) -> "CategoryModel":
        """Train on the rows that have a category, and save the model."""
        labelled_df = _with_features(production_df).dropna(subset="category")
        band_counts_df = materialize(labelled_df.groupBy("band", "category").count())
        total_rows = band_counts_df.agg(F.sum("count")).first()[0]
        shares_df = self._shares.replace(
            band_counts_df.groupBy("category").agg(
                (F.sum("count") / total_rows).alias("share")
            )
        )
        bands_df = lookup(band_counts_df, shares_df, ["category"], "inner", ["band"])
        bands_df = bands_df.withColumn(
            "weight", F.col("count") + SMOOTHING * F.col("share")
        )

        ranking_key = F.struct(F.expr("count / sqrt(share)"), "category")
        favourite_affinity = F.expr("count / share")
        other_affinity = F.expr("try_divide(rows - count, 1 - share)")
        users_df = (
            lookup(
                labelled_df.groupBy("user_id", "category").count(),
                shares_df,
                ["category"],
                "inner",
                ["user_id"],
                labelled_df,
            )
            .groupBy("user_id")
            .agg(
                F.sum("count").alias("rows"),
                F.max_by(F.struct("category", "count", "share"), ranking_key).alias(
                    "top"
                ),
            )
            .select("user_id", "rows", "top.*")
            .withColumn(
                "lift", (favourite_affinity + SMOOTHING) / (other_affinity + SMOOTHING)
            )
        )
        run_concurrently(
            self.spark,
            partial(self._bands.replace, bands_df),
            partial(self._users.replace, users_df),
        )
        return self

    def fill(self, staged_df: DataFrame) -> DataFrame:
        """Predict a category for every row and use the prediction to impute missing categories."""
        global_mode = self._shares.read().orderBy(F.desc("share"), "category").first()
        bands_df = self._bands.read()
        band_modes_df = first_per_key(
            bands_df, ["band"], [-F.col("weight"), "category"]
        ).toDF("band", "usual", "usual_weight")
        favourites_df = self._users.read().withColumnRenamed("category", "favourite")
        weights_df = bands_df.withColumnRenamed("category", "favourite")

        df = features_df = _with_features(staged_df)
        df = lookup(df, favourites_df, ["user_id"], "left", ["src_seq"], features_df)
        df = lookup(df, band_modes_df, ["band"], "left", ["src_seq"], features_df)
        df = lookup(df, weights_df, ["band", "favourite"], "left", ["src_seq"])

        favourite_weight = F.coalesce("weight", SMOOTHING * F.col("share")) * F.col(
            "lift"
        )
        prediction = F.coalesce(
            F.when(favourite_weight > or_zero("usual_weight"), F.col("favourite")),
            "usual",
            F.lit(global_mode.category if global_mode else None),
        )
        return df.select(
            "src_seq",
            F.isnull("category").alias("was_missing"),
            prediction.alias("predicted_category"),
            F.coalesce("category", prediction).alias("filled_category"),
        )


def _with_features(df: DataFrame) -> DataFrame:
    amount_bin = F.floor(F.log(F.abs("amount")) * BINS_PER_LOG_UNIT)
    return df.withColumns(
        {
            "category": F.nullif(normalize_category(), F.lit("")),
            "band": F.xxhash64(normalize_currency(), amount_bin),
        }
    )
