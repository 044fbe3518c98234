"""Detect amount outliers per category and per user. Baselines are never fitted on the incoming rows being scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.text import normalize_category, normalize_currency
from sluiceway.operators.ordered import compute_exact_percentiles
from sluiceway.operators.skew import lookup
from sluiceway.schemas import MONEY, STRING, columns

BOUNDS_SCHEMA = columns(
    product_category=STRING, currency=STRING, min_amount=MONEY, max_amount=MONEY
)
BOUND_PERCENTILES = {"min_amount": 1, "max_amount": 99}
MIN_ROWS_FOR_BOUNDS = 30

MIN_ROWS_FOR_PROFILE = 10
ANOMALY_Z_THRESHOLD = 3

_BOUNDS_KEYS = ["product_category", "currency"]
_PROFILE_KEYS = ["user_id", "currency"]


def fit_bounds(production_df: DataFrame) -> DataFrame:
    """Compute the exact 1st and 99th percentile amounts for each category and currency with enough rows."""
    amounts_df = production_df.select(
        normalize_category(), normalize_currency(), "amount"
    ).dropna()
    percentiles_df = compute_exact_percentiles(
        amounts_df, _BOUNDS_KEYS, "amount", BOUND_PERCENTILES
    )
    return percentiles_df.filter(F.col("value_count") >= MIN_ROWS_FOR_BOUNDS).select(
        BOUNDS_SCHEMA.names
    )


def check_bounds(staged_df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Count the rows checked and those below and above the fitted bounds, per run, category and currency."""
    amounts_df = staged_df.select(
        "src_seq", "run_id", normalize_category(), normalize_currency(), "amount"
    ).dropna()
    return (
        lookup(amounts_df, bounds_df, _BOUNDS_KEYS, "inner", spread_by=["src_seq"])
        .groupBy("run_id", *BOUNDS_SCHEMA.names)
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(F.col("amount") < F.col("min_amount")).alias("below_rows"),
            F.count_if(F.col("amount") > F.col("max_amount")).alias("above_rows"),
        )
    )


def fit_profiles(production_df: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of the log amount per user and currency.

    Groups with too few rows or a constant amount are excluded.
    """
    return (
        _prepare_payments(production_df)
        .groupBy(_PROFILE_KEYS)
        .agg(
            F.count("*").alias("history_rows"),
            F.avg("log_amount").alias("mean"),
            F.stddev_samp("log_amount").alias("deviation"),
            (F.min("amount") < F.max("amount")).alias("varies"),
        )
        .filter(F.col("varies") & (F.col("history_rows") >= MIN_ROWS_FOR_PROFILE))
        .drop("varies")
    )


def score_amounts(staged_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Compute the z-score of each log amount and flag anomalies. Rows without a matching user profile are dropped."""
    z_score = F.try_divide(F.col("log_amount") - F.col("mean"), F.col("deviation"))
    return lookup(
        _prepare_payments(staged_df),
        profiles_df,
        _PROFILE_KEYS,
        "inner",
        spread_by=["src_seq"],
    ).select(
        "src_seq",
        "user_id",
        "history_rows",
        z_score.alias("score"),
        (F.abs(z_score) > ANOMALY_Z_THRESHOLD).alias("is_anomaly"),
    )


def _prepare_payments(df: DataFrame) -> DataFrame:
    payments_df = df.filter(
        "amount > 0 AND user_id IS NOT NULL AND currency IS NOT NULL"
    )
    return payments_df.withColumns(
        {"currency": normalize_currency(), "log_amount": F.log("amount")}
    )
