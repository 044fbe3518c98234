"""Plans for masking staged rows and for detecting and repairing unmasked production data."""

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions.masks import DATE_UNITS, date_mask, hash_mask
from sluiceway.jobs.maintenance import repair_masking
from sluiceway.operators.masking import mask_by_rule_sets
from sluiceway.operators.privacy import build_leak_report, compute_reidentification_risk
from sluiceway.plans.common import (
    SAMPLE_SALT,
    create_masker,
    read_production,
    read_staged,
    open_warehouse_with_production,
)
from sluiceway.runtime import collect_configuration
from sluiceway.schemas import TRANSACTION_FIELDS, PUBLISHED
from sluiceway.sources.inputs import read_input


def mask_identifier(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Return the salted hash of each staged row's transaction ID."""
    return read_staged(spark, source).select(
        "src_seq", hash_mask("transaction_id", salt).alias("masked_id")
    )


def mask_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each staged row's transaction date truncated to day, month and year."""
    truncated_dates = [
        date_mask("transaction_date", unit).alias(f"masked_to_{unit}")
        for unit in DATE_UNITS
    ]
    return read_staged(spark, source).select("src_seq", *truncated_dates)


def mask_by_rules(
    spark: SparkSession, source: str, salt: str = SAMPLE_SALT
) -> DataFrame:
    """Return a masked copy of the staged rows per valid rule file. Files with any error are rejected and logged."""
    rule_files = dict(
        collect_configuration(read_input(spark, source, "masking_rules"), "rule files")
    )
    masked, _ = mask_by_rule_sets(read_staged(spark, source), rule_files, salt)
    return masked.select("rule_set", "src_seq", *TRANSACTION_FIELDS)


def mask_leak_scan(spark: SparkSession, source: str) -> DataFrame:
    """Count unmasked IDs and dates in production by publish date."""
    return build_leak_report(read_production(spark, source))


def mask_reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    """Count production rows re-identifiable from their quasi-identifiers at day, month and year granularity."""
    return compute_reidentification_risk(read_production(spark, source))


def mask_legacy_rows(
    spark: SparkSession, source: str, target: str | None = None, salt: str | None = None
) -> DataFrame:
    """Repair production by masking its unmasked rows, and return the repaired table."""
    salt = create_masker(target, salt).salt
    production = open_warehouse_with_production(spark, source, target).production
    return repair_masking(production, salt).select(PUBLISHED.names)
