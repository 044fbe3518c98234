"""Fetch from the paginated API on the executors and persist every response."""

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from sluiceway.operators.pages import (
    PAGE_KEYS,
    SCAN_KEYS,
    select_page_responses,
    expand_ranges,
)
from sluiceway.operators.records import parse_envelopes
from sluiceway.runtime import checkpoint, materialize
from sluiceway.schemas import LONG, RESPONSES, STRING, columns
from sluiceway.sources import http
from sluiceway.sources.tables import Table

# Pickle the client module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(http)

FEEDS = columns(run_id=LONG, feed_id=LONG, url=STRING)


class FeedScanner:
    """Fetches all pages of multiple feeds into a response table.

    ``connections`` caps the number of concurrent requests; set it according to the API's rate limit.
    """

    def __init__(self, client: http.ApiClient, responses: Table, connections: int = 8):
        self.client = client
        self.responses = responses
        self.connections = connections

    def scan(self, feeds_df: DataFrame, afresh: bool = False) -> DataFrame:
        """Scan each feed in ``feeds_df`` (``FEEDS`` schema) and return all responses for those scans.

        Pages are fetched in batches: the first page of every feed, then all pages reported so far, until
        no response reports more. Each batch is persisted before it is read, so downstream actions never
        call the API again. A repeated scan fetches only missing pages. If ``afresh`` is true, all pages
        are refetched; earlier responses remain in the table but are neither used nor returned.
        """
        response_filter = (
            F.col("response_id") > self._last_id() if afresh else F.lit(True)
        )
        existing_pages_df = materialize(
            _usable_pages(self._responses_of(feeds_df).where(response_filter))
        )
        ranges_df = checkpoint(
            _get_next_page_ranges(
                feeds_df.withColumn("last_page", F.lit(0)), existing_pages_df
            )
        )
        while not ranges_df.isEmpty():
            requests_df = expand_ranges(ranges_df).join(
                existing_pages_df, list(PAGE_KEYS), "left_anti"
            )
            new_responses_df = self.responses.append(self.fetch(requests_df))
            ranges_df = checkpoint(
                _get_next_page_ranges(ranges_df, _usable_pages(new_responses_df))
            )
        return self._responses_of(feeds_df).where(response_filter)

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the requested pages, returning one response row per attempt. Timestamps are UTC."""
        client, schema = self.client, RESPONSES[1:]
        arrow_schema = to_arrow_schema(schema)

        def call_api(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for request in (
                request for batch in batches for request in batch.to_pylist()
            ):
                attempt_rows = [
                    {
                        **request,
                        **response._asdict(),
                        "attempt": attempt,
                        "fetched_at": datetime.now(UTC),
                    }
                    for attempt, response in client.tries(request)
                ]
                yield pa.RecordBatch.from_pylist(attempt_rows, arrow_schema)

        return (
            requests_df.repartition(self.connections, *PAGE_KEYS)
            .mapInArrow(call_api, schema)
            .withColumn(
                "response_id", F.monotonically_increasing_id() + (self._last_id() + 1)
            )
        )

    def _last_id(self) -> int:
        return self.responses.read().agg(F.max("response_id")).first()[0] or 0

    def _responses_of(self, feeds_df: DataFrame) -> DataFrame:
        return (
            self.responses.read()
            .join(feeds_df, list(SCAN_KEYS), "left_semi")
            .select(RESPONSES.names)
        )


def _usable_pages(responses_df: DataFrame) -> DataFrame:
    return (
        select_page_responses(parse_envelopes(responses_df))
        .where("fetched")
        .select(*PAGE_KEYS, "most_promised")
    )


def _get_next_page_ranges(feeds_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the next page range to fetch for each feed whose reported page count exceeds ``last_page``."""
    page_counts_df = pages_df.groupBy(*SCAN_KEYS).agg(
        F.max("most_promised").alias("promised")
    )
    return (
        feeds_df.join(page_counts_df, list(SCAN_KEYS), "left")
        .withColumns(
            {
                "first_page": F.col("last_page") + 1,
                "last_page": F.greatest("promised", F.lit(1)),
            }
        )
        .where("first_page <= last_page")
        .drop("promised")
    )
