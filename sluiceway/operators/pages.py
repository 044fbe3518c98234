"""Determine which pages a feed scan visits and which response to use for each.

A scan starts at page 1 with a page limit of 1. Each fetched page resets the limit to the total page
count it reports; failed pages are skipped. Pagination is sequential, but its outcome can be derived
from each fetched page and its predecessor, so all pages are evaluated in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import or_zero
from sluiceway.operators.ordered import OrderedRows
from sluiceway.operators.records import parse_envelopes
from sluiceway.operators.skew import lookup
from sluiceway.runtime import materialize
from sluiceway.schemas import INT, LONG
from sluiceway.sources.http import RetryPolicy

SCAN_KEYS = ("run_id", "feed_id")
PAGE_KEYS = (*SCAN_KEYS, "page")

_END_PAGE_SENTINEL = 2**63 - 1
_PAGES_PER_CHUNK = 100_000


def is_usable() -> Column:
    """Return whether a parsed response succeeded within the allowed number of attempts."""
    return F.col("is_ok") & F.col("attempt").between(1, RetryPolicy().attempts)


def select_page_responses(
    envelopes_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per recorded page, with a ``fetched`` flag and its earliest usable response, if any.

    ``most_promised`` is the maximum ``total_pages`` across the page's usable responses.
    """
    earliest_response = F.min(
        F.when(is_usable(), F.struct("attempt", "response_id", "total_pages", *keep))
    )
    max_total_pages = F.max(F.when(is_usable(), F.col("total_pages")))
    return (
        envelopes_df.groupBy(*PAGE_KEYS)
        .agg(earliest_response.alias("chosen"), max_total_pages.alias("most_promised"))
        .select(
            *PAGE_KEYS,
            F.isnotnull("chosen").alias("fetched"),
            "chosen.*",
            "most_promised",
        )
    )


class PageScans:
    """Pagination scans reconstructed from parsed responses, one per run and feed.

    ``keep`` lists columns of the selected responses to include in the output of ``steps``.
    """

    def __init__(self, envelopes_df: DataFrame, keep: Sequence[str] = ()):
        self._pages = materialize(select_page_responses(envelopes_df, keep))

    def steps(self) -> DataFrame:
        """Return each scan in compact form: one row per loaded page, plus a terminal row.

        ``failed_from`` to ``failed_to`` is the range of pages that failed just before the row's page,
        under the page limit ``limit_before``; it is usually empty. ``is_loaded`` is false on the terminal row.
        """
        # A scan stops at the first page beyond its limit, so keep only rows with no earlier stop.
        stop_flag = (F.col("page") > F.col("limit_before")).cast(LONG)
        stop_counts_df = self._links().add(totals={"_stops": stop_flag}).rows
        return stop_counts_df.filter(F.col("_stops") == stop_flag).selectExpr(
            "* EXCEPT (_stops, page_before)",
            "_stops = 0 AS is_loaded",
            "page_before + 1 AS failed_from",
            "greatest(page_before, least(page - 1, limit_before)) AS failed_to",
        )

    def missing_ranges(self) -> DataFrame:
        """Return the page ranges with no usable response, up to each scan's highest reported page count."""
        expected_df = self._pages.groupBy(*SCAN_KEYS).agg(
            F.greatest(F.max("most_promised"), F.lit(1)).alias("expected_pages")
        )
        return (
            lookup(
                self._links().rows,
                expected_df,
                SCAN_KEYS,
                "inner",
                spread_by=["page"],
                sized_like=self._pages,
            )
            .select(
                *SCAN_KEYS,
                (F.col("page_before") + 1).alias("first_page"),
                F.least(F.col("page") - 1, "expected_pages").alias("last_page"),
                "expected_pages",
            )
            .filter("first_page <= last_page")
        )

    def _links(self) -> OrderedRows:
        """Return each scan's fetched pages and sentinel rows, with the preceding page and page limit."""
        fetched_df = self._pages.filter("fetched AND page >= 1").drop(
            "fetched", "attempt", "most_promised"
        )
        fetched_df = fetched_df.withColumn("page", F.col("page").cast(LONG))
        # Sentinel page 0 sets each scan's initial limit to 1. It has no predecessor, so all results filter it out.
        sentinel_expr = (
            f"stack(2, 0L, 1L, {_END_PAGE_SENTINEL}, NULL) AS (page, total_pages)"
        )
        sentinels_df = (
            self._pages.select(*SCAN_KEYS)
            .distinct()
            .selectExpr(*SCAN_KEYS, sentinel_expr)
        )
        ordered_rows = OrderedRows(
            fetched_df.unionByName(sentinels_df, allowMissingColumns=True),
            SCAN_KEYS,
            ["page"],
            fetched_df,
        )
        return ordered_rows.add(
            previous={
                "page_before": F.col("page"),
                "limit_before": F.col("total_pages"),
            }
        )


def get_loaded_pages(steps_df: DataFrame) -> DataFrame:
    """Return the visited pages that have a usable response."""
    return steps_df.filter("is_loaded").select(
        *SCAN_KEYS,
        F.col("page").cast(INT),
        "response_id",
        F.col("total_pages").alias("page_limit"),
        "record_count",
    )


def get_failed_page_ranges(steps_df: DataFrame) -> DataFrame:
    """Return the ranges of visited pages that have no usable response."""
    return steps_df.filter("failed_from <= failed_to").select(
        *SCAN_KEYS,
        F.col("failed_from").alias("first_page"),
        F.col("failed_to").alias("last_page"),
        F.col("limit_before").alias("page_limit"),
    )


def expand_ranges(ranges_df: DataFrame) -> DataFrame:
    """Explode ``first_page`` to ``last_page`` into one row per ``page``, splitting long ranges across tasks."""
    chunk_starts = F.sequence("first_page", "last_page", F.lit(_PAGES_PER_CHUNK))
    chunk_end = F.least(F.col("_chunk") + (_PAGES_PER_CHUNK - 1), "last_page")
    return (
        ranges_df.withColumn("_chunk", F.explode(chunk_starts))
        .repartition(
            ranges_df.sparkSession.sparkContext.defaultParallelism, *SCAN_KEYS, "_chunk"
        )
        .withColumn(
            "page", F.explode(F.sequence("_chunk", chunk_end).cast("array<int>"))
        )
        .drop("_chunk", "first_page", "last_page")
    )


def get_visited_pages(steps_df: DataFrame) -> DataFrame:
    """Return one row per visited page, fetched or not, with the page limit in effect after it."""
    loaded_df = get_loaded_pages(steps_df).withColumn("fetched", F.lit(True))
    failed_df = expand_ranges(get_failed_page_ranges(steps_df)).withColumns(
        {"fetched": F.lit(False), "record_count": F.lit(0)}
    )
    return loaded_df.unionByName(failed_df, allowMissingColumns=True).select(
        *PAGE_KEYS, "fetched", "response_id", "page_limit", "record_count"
    )


def count_records(validated_df: DataFrame) -> DataFrame:
    """Count total and accepted records per response. The input must include a row for each empty response."""
    return validated_df.groupBy(
        *PAGE_KEYS, "response_id", "attempt", "is_ok", "total_pages"
    ).agg(
        F.count("record_index").alias("record_count"),
        F.count_if(F.isnull("reason")).alias("accepted_count"),
    )


def build_steps_with_counts(validated_df: DataFrame) -> DataFrame:
    """Return the steps of all scans, with each loaded page's ``record_count`` and ``accepted_count``."""
    return PageScans(
        count_records(validated_df), keep=["record_count", "accepted_count"]
    ).steps()


def compute_load_metrics(steps_df: DataFrame) -> DataFrame:
    """Compute record, page and error counts per run from the output of ``build_steps_with_counts``."""
    is_loaded = F.col("is_loaded")
    failed_pages = F.sum(F.col("failed_to") - F.col("failed_from") + 1)
    inserted_records = or_zero(F.sum(F.when(is_loaded, F.col("accepted_count"))))
    rejected_records = (
        or_zero(F.sum(F.when(is_loaded, F.col("record_count")))) - inserted_records
    )
    return steps_df.groupBy("run_id").agg(
        inserted_records.alias("records_inserted"),
        (failed_pages + rejected_records).alias("errors"),
        (failed_pages + F.count_if(is_loaded)).alias("pages_processed"),
        failed_pages.alias("failed_pages"),
        rejected_records.alias("rejected_records"),
    )


def build_retry_report(
    responses_df: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report the response count, affected pages and total backoff seconds per run and response outcome."""
    status = F.col("http_status")
    outcome = (
        F.when(F.col("is_ok"), "ok")
        .when(status == 200, "bad_body")
        .when(status == 429, "throttled")
        .when(status == 500, "server_error")
        .when(status == 401, "unauthorized")
        .when(status.isNull(), "no_answer")
        .otherwise("other")
    )
    is_retried = ~F.col("outcome").isin("ok", "unauthorized") & F.col(
        "attempt"
    ).between(1, len(policy.waits))
    backoff_seconds = F.when(
        is_retried, F.get(F.lit(list(policy.waits)), F.col("attempt") - 1)
    ).otherwise(0)
    return (
        parse_envelopes(responses_df)
        .withColumn("outcome", outcome)
        .groupBy("run_id", "outcome")
        .agg(
            F.count("*").alias("response_count"),
            F.count_distinct("feed_id", "page").alias("page_count"),
            F.sum(backoff_seconds).alias("wait_seconds"),
        )
    )
