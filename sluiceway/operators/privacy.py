"""Report privacy leaks and re-identification risk in production, and repair rows published unmasked."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.masks import DATE_UNITS, date_mask, hash_mask, looks_hashed
from sluiceway.functions.text import normalize_category, normalize_currency
from sluiceway.functions.times import day_of
from sluiceway.operators.keyed import first_per_key
from sluiceway.operators.publish import KEY
from sluiceway.runtime import materialize

K_ANONYMITY_THRESHOLD = 5


def build_leak_report(production_df: DataFrame) -> DataFrame:
    """Count rows, unmasked ids, untruncated dates and the users exposed by either, per publish date."""
    leak_flags_df = production_df.select(
        day_of("processed_at").alias("processed_day"),
        "user_id",
        (~looks_hashed(F.col(KEY))).alias("id_leaks"),
        (F.col("transaction_date") != date_mask("transaction_date")).alias(
            "date_leaks"
        ),
    )
    return leak_flags_df.groupBy("processed_day").agg(
        F.count("*").alias("row_count"),
        F.count_if("id_leaks").alias("unmasked_ids"),
        F.count_if("date_leaks").alias("unmasked_dates"),
        F.count_distinct(F.expr("IF(id_leaks OR date_leaks, user_id, NULL)")).alias(
            "exposed_users"
        ),
    )


def compute_reidentification_risk(
    production_df: DataFrame, min_group_size: int = K_ANONYMITY_THRESHOLD
) -> DataFrame:
    """Count the rows at risk of re-identification for each date truncation unit.

    Date, amount, currency and category are quasi-identifiers that can reveal a payment's row without
    its id. A row is ``unique`` if no other row shares these values, and ``exposed`` if its group has
    fewer than ``min_group_size`` rows (the k in k-anonymity).
    """
    truncated_dates = [
        date_mask("transaction_date", unit).alias(unit) for unit in DATE_UNITS
    ]
    quasi_ids_df = production_df.select(
        "amount", normalize_currency(), normalize_category(), *truncated_dates
    ).unpivot(
        ["amount", "currency", "product_category"],
        list(DATE_UNITS),
        "date_unit",
        "date",
    )
    group_size = F.col("count")
    return (
        quasi_ids_df.groupBy(quasi_ids_df.columns)
        .count()
        .groupBy("date_unit")
        .agg(
            F.sum(group_size).alias("row_count"),
            F.count_if(group_size == 1).alias("unique_rows"),
            F.sum(F.when(group_size < min_group_size, group_size).otherwise(0)).alias(
                "exposed_rows"
            ),
        )
    )


def mask_leaks(production_df: DataFrame, salt: str) -> DataFrame:
    """Return the production rows with every id hashed and every transaction date truncated to midnight.

    If hashing reveals a duplicate transaction, keep the earliest published row, preferring the
    previously unmasked one on a tie. Only rows with a repaired id are deduplicated; the rest pass through.
    """
    df = production_df.withColumn("transaction_date", date_mask("transaction_date"))
    df = df.withColumn("_was_masked", looks_hashed(F.col(KEY)))
    repaired_df = materialize(
        df.filter("NOT _was_masked").withColumn(KEY, hash_mask(KEY, salt))
    )
    duplicates_df = df.join(repaired_df, KEY, "left_semi")
    deduplicated_df = first_per_key(
        repaired_df.unionByName(duplicates_df), [KEY], ["processed_at", "_was_masked"]
    )
    unaffected_df = df.filter("_was_masked").join(repaired_df, KEY, "left_anti")
    return unaffected_df.unionByName(deduplicated_df).select(production_df.columns)
