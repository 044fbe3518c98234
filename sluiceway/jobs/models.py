"""Model phase: fully rebuild all models, or update the per-user models incrementally."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway import schemas
from sluiceway.jobs.warehouse import Warehouse
from sluiceway.operators import models
from sluiceway.operators.keyed import join_null_safe, last_per_key
from sluiceway.operators.skew import lookup
from sluiceway.runtime import materialize, run_concurrently
from sluiceway.schemas import (
    DATE,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    MONEY_TOTAL,
    columns,
)
from sluiceway.sources.tables import KeyedTable

_CATEGORY_TOTALS_SCHEMA = columns(
    user_id=LONG,
    product_category=STRING,
    txn_count=LONG,
    total_amount=MONEY_TOTAL,
    first_day=DATE,
    last_day=DATE,
    since=LONG,
)
_HISTORY_INPUT_SCHEMA = columns(
    transaction_id=STRING, user_id=LONG, transaction_date=TIMESTAMP_NTZ, amount=MONEY
)


def rebuild_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Rebuild all four models from the current production table, and return the written tables by name.

    If a model fails to build, the error propagates and that model keeps its previous contents.
    """

    def overwrite_models(**model_dfs: DataFrame) -> dict[str, DataFrame]:
        writes = [
            partial(warehouse.models[name].replace, df)
            for name, df in model_dfs.items()
        ]
        return dict(
            zip(model_dfs, run_concurrently(warehouse.spark, *writes), strict=True)
        )

    standardized_df = models.standardize(warehouse.production.read())
    base_models = overwrite_models(
        stg_raw_transactions=standardized_df,
        int_transactions_enriched=models.with_user_history(standardized_df),
    )
    enriched_df = base_models["int_transactions_enriched"]
    return base_models | overwrite_models(
        fct_transactions=models.build_fact_table(enriched_df),
        dim_users=models.dim_users(enriched_df),
    )


class IncrementalUserDimension:
    """Incrementally maintained user dimension that matches a full rebuild without rescanning production.

    Distinct category counts are not additive, so totals per user and category are stored separately.
    Each increment reads only the totals buckets for its users, and never the dimension itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._totals = KeyedTable(
            spark,
            f"{path}/category_totals",
            _CATEGORY_TOTALS_SCHEMA,
            ["user_id", "product_category"],
        )
        self._users = KeyedTable(
            spark,
            f"{path}/users",
            columns(schemas.USERS, merge_action=STRING),
            ["user_id"],
        )

    def merge(self, increment_df: DataFrame, revision: int) -> None:
        """Merge newly published rows. Revisions must increase; an already applied revision is skipped."""
        if revision > self._totals.last_revision():
            new_totals = models.aggregate_user_category_totals(increment_df).withColumn(
                "since", F.lit(revision).cast(LONG)
            )
            existing_totals = join_null_safe(
                self._totals.read_near(increment_df),
                new_totals,
                self._totals.keys,
                "left_semi",
            )
            combined_totals = new_totals.unionByName(
                existing_totals.select(new_totals.columns)
            )
            self._totals.upsert(
                models.merge_category_totals(
                    combined_totals, F.min("since").alias("since")
                ),
                revision,
            )
        if revision > self._users.last_revision():
            changed_users = self._totals.changes(revision).select("user_id").distinct()
            totals = lookup(
                self._totals.read_near(changed_users),
                changed_users,
                ["user_id"],
                "left_semi",
                ["product_category"],
            )
            action = F.when(F.min("since") < revision, "updated").otherwise("inserted")
            self._users.upsert(
                models.build_user_dimension_from_totals(totals, merge_action=action),
                revision,
            )

    def read(self) -> DataFrame:
        """Read the dimension, with each user's ``merge_action`` from the latest increment."""
        return _read_with_merge_action(self._users)


class IncrementalUserHistory:
    """Incrementally maintained user history, recomputed from each affected user's earliest new row onward."""

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(
            _HISTORY_INPUT_SCHEMA, schemas.HISTORY_VALUES, merge_action=STRING
        )
        self._history = KeyedTable(
            spark, path, schema, ["transaction_id"], clustered_by="user_id"
        )

    def merge(self, increment_df: DataFrame, revision: int) -> None:
        """Merge newly published rows, including late-arriving ones, and update the existing rows they affect.

        Revisions must increase; an already applied revision is skipped.
        """
        last_revision = self._history.last_revision()
        if revision <= last_revision:
            return
        history_values = F.struct(*schemas.HISTORY_VALUES.names)
        null_struct = F.lit(None).cast(schemas.HISTORY_VALUES)
        input_df = increment_df.select(_HISTORY_INPUT_SCHEMA.names).withColumns(
            {"stored": null_struct, "seed": null_struct}
        )
        if last_revision >= 0:
            input_df = materialize(
                input_df.unionByName(self._displaced_by(increment_df))
            )
        action = F.when(F.isnull("stored"), "inserted").when(
            F.isnull("seed") & (F.col("stored") != history_values), "updated"
        )
        recomputed_df = models.with_user_history(input_df, seed="seed").withColumn(
            "merge_action", action
        )
        self._history.upsert(
            recomputed_df.filter(F.col("merge_action").isNotNull()), revision
        )

    def read(self) -> DataFrame:
        """Read the history, with each row's ``merge_action`` from the latest increment."""
        return _read_with_merge_action(self._history)

    def _displaced_by(self, increment_df: DataFrame) -> DataFrame:
        """Return ``stored`` rows from each user's earliest new row onward, plus the preceding row as a ``seed``."""
        sort_key = F.struct(*models.history_order())
        earliest_df = increment_df.groupBy("user_id").agg(
            F.min(sort_key).alias("earliest")
        )
        history_df = lookup(
            self._history.read_near(increment_df),
            earliest_df,
            ["user_id"],
            "inner",
            ["transaction_id"],
        )
        history_df = history_df.withColumn(
            "stored", F.struct(*schemas.HISTORY_VALUES.names)
        )
        seed_df = last_per_key(
            history_df.filter(sort_key < F.col("earliest")),
            ["user_id"],
            ["user_txn_seq"],
        )
        affected_df = history_df.filter(sort_key >= F.col("earliest")).withColumn(
            "seed", F.lit(None).cast(schemas.HISTORY_VALUES)
        )
        combined_df = affected_df.unionByName(
            seed_df.withColumn("seed", F.col("stored"))
        )
        return combined_df.select(*_HISTORY_INPUT_SCHEMA.names, "stored", "seed")


def _read_with_merge_action(table: KeyedTable) -> DataFrame:
    action = F.when(
        F.col("changed_in") == table.last_revision(), F.col("merge_action")
    ).otherwise("kept")
    return table.read().withColumn("merge_action", action).drop("changed_in")
