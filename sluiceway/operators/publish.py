"""Prepare staged rows for production: filter, enrich, mask, deduplicate and drop already published ids."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.masks import hash_from_bytes, hash_to_bytes, looks_hashed
from sluiceway.functions.numbers import or_zero, rounded_percent
from sluiceway.operators.bloom import prefilter
from sluiceway.operators.keyed import first_per_key, last_per_key
from sluiceway.operators.masking import Masker
from sluiceway.operators.skew import find_hot_keys
from sluiceway.runtime import input_bytes
from sluiceway.schemas import PRODUCTION, PROVENANCE

KEY = "transaction_id"
PAYLOAD = ("user_id", "product_category", "amount", "currency", "transaction_date")
# At or above this size, detecting a batch's hot keys is cheaper than sorting it before the shuffle.
LARGE_BATCH_BYTES = 16 * 2**20


def is_eligible() -> Column:
    """Return whether a row is a completed payment with a positive amount, a user id and a transaction id."""
    return F.expr(
        "status = 'COMPLETED' AND amount > 0 AND user_id IS NOT NULL AND transaction_id IS NOT NULL"
    )


def filter_eligible(df: DataFrame) -> DataFrame:
    """Return the rows that are eligible for publishing."""
    return df.filter(is_eligible())


def enrich(df: DataFrame, processed_at: Column) -> DataFrame:
    """Add the publish timestamp, and default ``data_quality_score`` to 1 if the column is missing."""
    score = (
        F.col("data_quality_score")
        if "data_quality_score" in df.columns
        else F.lit(1.0)
    )
    return df.withColumns({"data_quality_score": score, "processed_at": processed_at})


def filter_unpublished(masked_df: DataFrame, production_df: DataFrame) -> DataFrame:
    """Return the masked rows whose id is not in production. Only production's id column is read.

    That read must not be pruned by date, because an id can reappear with a different date.
    """
    return masked_df.join(production_df.select(KEY), KEY, "left_anti")


def get_rows_to_append(
    batch: DataFrame,
    production_df: DataFrame,
    masker: Masker,
    processed_at: Column,
    order_by: Sequence[str] = ("src_seq",),
) -> DataFrame:
    """Return the first eligible row, ordered by ``order_by``, for each id not yet in production.

    Deduplication and the anti join share one shuffle on the binary masked id. When production is much
    larger than the batch, it is prefiltered so that only ids that may be in the batch are shuffled.
    """
    candidates_df = _prepare_candidates(batch, masker, processed_at)
    deduplicated_df = _deduplicate_by_id(
        _encode_ids(candidates_df), first_per_key, order_by
    )
    return _conform_to_production_schema(
        _decode_ids(
            filter_unpublished(
                deduplicated_df,
                _get_encoded_possible_matches(production_df.select(KEY), candidates_df),
            )
        )
    )


def get_first_eligible_rows(
    batch: DataFrame, masker: Masker, processed_at: Column, order_by: Sequence[str]
) -> DataFrame:
    """Return the first eligible row per id, ordered by ``order_by``, masked and in the production schema."""
    return _conform_to_production_schema(
        first_per_key(_prepare_candidates(batch, masker, processed_at), [KEY], order_by)
    )


def get_eligible_ids(batch: DataFrame, masker: Masker) -> DataFrame:
    """Return the masked id of every eligible row."""
    return filter_eligible(batch).select(masker.masked_id(batch).alias(KEY))


def get_rows_to_upsert(
    batch: DataFrame, production_df: DataFrame, masker: Masker, processed_at: Column
) -> DataFrame:
    """Return the rows to insert or update, using the latest eligible row for each id.

    ``merge_action`` is ``inserted`` for a new id, or ``updated`` if the payload differs from production.
    Updates preserve the existing status, ingestion time and quality score.
    """
    candidates_df = _prepare_candidates(batch, masker, processed_at)
    latest_df = _conform_to_production_schema(
        _deduplicate_by_id(_encode_ids(candidates_df), last_per_key, ["src_seq"])
    )
    existing_df = _get_encoded_possible_matches(production_df, candidates_df)
    joined_df = latest_df.alias("new").join(
        existing_df.alias("old"), F.expr(f"new.{KEY} = old.{KEY}"), "left"
    )
    is_unchanged = " AND ".join(f"old.{name} <=> new.{name}" for name in PAYLOAD)
    action_expr = f"CASE WHEN old.{KEY} IS NULL THEN 'inserted' WHEN NOT ({is_unchanged}) THEN 'updated' END"

    def build_merge_expr(name: str) -> str:
        if name in (KEY, *PAYLOAD, "processed_at", *PROVENANCE.names):
            return f"new.{name}"
        return f"IF(old.{KEY} IS NULL, new.{name}, old.{name}) AS {name}"

    merged_df = joined_df.selectExpr(
        *map(build_merge_expr, PRODUCTION.names), f"{action_expr} AS merge_action"
    )
    return _decode_ids(merged_df.filter("merge_action IS NOT NULL"))


def compute_publish_counts(
    batch: DataFrame, appended_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``records_staged``, ``eligible_ids`` and ``records_published``, overall or per group."""
    id_counts_df = batch.groupBy(
        *group_by, F.when(is_eligible(), F.col(KEY)).alias("_id")
    ).agg(F.count("*").alias("_staged"))
    published_df = appended_df.select(*group_by, F.lit(1).alias("_published"))
    return (
        id_counts_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*group_by)
        .agg(
            or_zero(F.sum("_staged")).alias("records_staged"),
            F.count("_id").alias("eligible_ids"),
            F.count("_published").alias("records_published"),
        )
    )


def compute_publish_metrics(
    counts_df: DataFrame, reason: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute publish metrics from the output of ``compute_publish_counts``.

    ``duplicate_records`` counts eligible ids already in production; ``records_filtered`` counts all
    unpublished staged rows. Both, along with ``approval_rate``, are null if a ``reason`` blocked the publish.
    """
    staged_count, eligible_count, published_count = (
        or_zero(name)
        for name in ("records_staged", "eligible_ids", "records_published")
    )
    is_allowed = reason.isNull()
    return counts_df.select(
        *group_by,
        reason.cast("string").alias("reason"),
        staged_count.alias("records_staged"),
        published_count.alias("records_published"),
        F.when(is_allowed, staged_count - published_count).alias("records_filtered"),
        F.when(is_allowed, eligible_count - published_count).alias("duplicate_records"),
        F.when(is_allowed, rounded_percent(published_count, staged_count)).alias(
            "approval_rate"
        ),
    )


def publish_block_reason(audit_passed: Column) -> Column:
    """Return the reason an audit result blocks publishing, or null if the audit passed."""
    return F.when(audit_passed.isNull(), "audit_result_missing").when(
        ~audit_passed, "audit_failed"
    )


def _prepare_candidates(
    batch: DataFrame, masker: Masker, processed_at: Column
) -> DataFrame:
    enriched_df = enrich(filter_eligible(batch), processed_at)
    return enriched_df.withColumns(
        {**masker.masks(enriched_df.schema), KEY: masker.masked_id(enriched_df)}
    )


def _deduplicate_by_id(
    df: DataFrame, dedup_fn: Callable[..., DataFrame], order_by: Sequence[str]
) -> DataFrame:
    """Keep one row per id using ``dedup_fn``, either ``first_per_key`` or ``last_per_key``.

    Map-side deduplication makes each task sort and spill its entire input. In large batches it is
    therefore applied only to hot keys, which have too many duplicates for a single task.
    """
    if input_bytes(df) >= LARGE_BATCH_BYTES:
        if (hot_keys_df := find_hot_keys(df, [KEY])) is not None:
            deduplicated_hot_df = dedup_fn(
                df.join(F.broadcast(hot_keys_df), KEY, "left_semi"), [KEY], order_by
            )
            df = df.join(F.broadcast(hot_keys_df), KEY, "left_anti").unionByName(
                deduplicated_hot_df
            )
        df = df.repartition(KEY)
    return dedup_fn(df, [KEY], order_by)


def _get_encoded_possible_matches(
    production_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return production rows that may match a candidate id, with ids as bytes. Unhashed ids cannot match."""
    return _encode_ids(
        prefilter(production_df, candidates_df, KEY).filter(looks_hashed(F.col(KEY)))
    )


def _encode_ids(masked_df: DataFrame) -> DataFrame:
    return masked_df.withColumn(KEY, hash_to_bytes(KEY))


def _decode_ids(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(KEY, hash_from_bytes(KEY))


def _conform_to_production_schema(df: DataFrame) -> DataFrame:
    missing_cols = {
        f.name: F.lit(None).cast(f.dataType)
        for f in PROVENANCE
        if f.name not in df.columns
    }
    return df.withColumns(missing_cols).select(PRODUCTION.names)
