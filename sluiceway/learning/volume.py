"""Forecast daily published row counts per category, for use as expected values in row-count checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.functions.text import normalize_category
from sluiceway.functions.times import day_of
from sluiceway.runtime import create_literal_df
from sluiceway.schemas import DATE, DOUBLE, STRING, columns

FORECAST_SCHEMA = columns(
    product_category=STRING, forecast_day=DATE, expected_rows=DOUBLE
)
HORIZON_DAYS = 14
MIN_HISTORY_DAYS = 14
MIN_ROWS = 30


def forecast_volume(
    production_df: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast each category's daily volume from a least-squares fit with weekday intercepts and a linear trend.

    All categories share the same date range, so the fit has a closed form using sums to which empty
    days contribute zero. No time series needs to be gap-filled or collected.
    """
    processed_day = day_of("processed_at")
    first_day, last_day = production_df.agg(
        F.min(processed_day), F.max(processed_day)
    ).first()
    num_days = 0 if first_day is None else (last_day - first_day).days + 1
    if num_days < MIN_HISTORY_DAYS:
        return create_literal_df(production_df.sparkSession, [], FORECAST_SCHEMA)

    days_by_weekday = [range(weekday, num_days, 7) for weekday in range(7)]
    mean_day_by_weekday = [sum(days) / len(days) for days in days_by_weekday]
    sum_of_squares = sum(
        (day - mean_day_by_weekday[day % 7]) ** 2 for day in range(num_days)
    )

    day_number = F.col("day_number")
    weekday = day_number % 7
    centred_day = day_number - F.get(F.lit(mean_day_by_weekday), weekday)
    levels = [
        or_zero(F.sum(F.when(weekday == w, F.col("count")))) / len(days_by_weekday[w])
        for w in range(7)
    ]
    coefficients_df = (
        production_df.groupBy(
            normalize_category(),
            F.datediff(processed_day, F.lit(first_day)).alias("day_number"),
        )
        .count()
        .groupBy("product_category")
        .agg(
            F.sum("count").alias("rows"),
            F.array(*levels).alias("levels"),
            (F.sum(centred_day * F.col("count")) / sum_of_squares).alias("slope"),
        )
        .filter(F.col("product_category").isNotNull() & (F.col("rows") >= MIN_ROWS))
    )
    return coefficients_df.withColumn(
        "day_number",
        F.explode(F.sequence(F.lit(num_days), F.lit(num_days + horizon_days - 1))),
    ).select(
        "product_category",
        F.date_add(F.lit(first_day), day_number).alias("forecast_day"),
        (F.get("levels", weekday) + F.col("slope") * centred_day).alias(
            "expected_rows"
        ),
    )
