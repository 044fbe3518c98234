"""Test the API client and feed scanner without network access, using a fake API key and responses."""

import io
import json
import sys
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark import cloudpickle

from sluiceway.jobs.ingest import ingest_responses
from sluiceway.sources import http
from sluiceway.sources.api import FeedScanner
from sluiceway.sources.http import HttpResponse, ApiClient, RetryPolicy
from tests.support import assert_rows, make_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

API_KEY = "made-up-key"
REQUEST = {"url": "https://payments.invalid/transactions", "page": 3}


@pytest.fixture
def network(monkeypatch):
    """Mock ``urlopen`` with responses from ``script``, recording requests and backoff delays."""
    mock_network = SimpleNamespace(script=[], calls=[], waits=[])

    def fake_urlopen(request, timeout):
        mock_network.calls.append((request, timeout))
        status, body = mock_network.script.pop(0)
        if status is None:
            raise TimeoutError
        response = HTTPError(
            request.full_url, status, "", {}, io.BytesIO(body.encode())
        )
        if status != 200:
            raise response
        return response

    monkeypatch.setattr(http, "urlopen", fake_urlopen)
    monkeypatch.setattr(
        ApiClient, "wait", lambda _, seconds: mock_network.waits.append(seconds)
    )
    return mock_network


def test_request_includes_api_key_page_and_timeout(network):
    network.script = [(200, "{}")]
    assert list(ApiClient(API_KEY).tries(REQUEST)) == [(1, (200, "{}"))]
    ((request, timeout),) = network.calls
    assert (request.full_url, timeout) == (f"{REQUEST['url']}?page=3&limit=100", 30)
    assert (request.unredirected_hdrs, request.headers) == ({"X-api-key": API_KEY}, {})
    assert API_KEY not in repr(ApiClient(API_KEY))


@pytest.mark.parametrize(
    ("script", "tries", "waits"),
    [
        (
            [(429, ""), (None, None), (200, '{"data": ['), (200, "{}"), (200, "{}")],
            4,
            [2, 4, 8],
        ),
        ([(500, "")] * 6, 5, [2, 4, 8, 16]),
        ([(401, ""), (200, "{}")], 1, []),
    ],
)
def test_retries(network, script, tries, waits):
    network.script = list(script)
    assert [response for _, response in ApiClient(API_KEY).tries(REQUEST)] == script[
        :tries
    ]
    assert network.waits == waits


def test_exponential_backoff_is_capped():
    assert RetryPolicy(attempts=7).waits == (2, 4, 8, 16, 30, 30)


class ScriptedClient(ApiClient):
    """Fake client that parses the feed URL as a JSON list of page totals. Null pages never respond."""

    def send(self, request, attempt):
        total_pages = json.loads(request["url"])[request["page"] - 1]
        if total_pages is None or attempt == 1:
            return HttpResponse(None, None)
        return HttpResponse(
            200,
            json.dumps(
                {"meta": {"total_pages": total_pages}, "data": ["not a record"]}
            ),
        )

    def wait(self, seconds):
        pass


def scan(warehouse, *page_totals):
    feeds = [
        (1, feed_id, json.dumps(totals)) for feed_id, totals in enumerate(page_totals)
    ]
    feeds = make_df(warehouse.spark, "run_id long, feed_id long, url string", feeds)
    return FeedScanner(
        ScriptedClient(API_KEY), warehouse.responses, connections=2
    ).scan(feeds)


def test_scan_handles_total_pages_changing_during_pagination(warehouse):
    responses_df = scan(warehouse, [2, 4, None, 4], [None], [3, 1, 3])

    expected_attempts = [
        (0, 1, 2),
        (0, 2, 2),
        (0, 3, 5),
        (0, 4, 2),
        (1, 1, 5),
        (2, 1, 2),
        (2, 2, 2),
        (2, 3, 2),
    ]
    assert_rows(responses_df.groupBy("feed_id", "page").count(), expected_attempts)
    assert responses_df.select("response_id").distinct().count() == responses_df.count()
    metrics = ingest_responses(responses_df, warehouse).metrics.first()
    assert (
        metrics.pages_processed,
        metrics.failed_pages,
        metrics.rejected_records,
    ) == (7, 2, 5)


def test_rescan_requests_only_missing_pages(warehouse):
    scan(warehouse, [3, None, 3])
    assert_rows(
        scan(warehouse, [3, 3, 3]).groupBy("page").count(), [(1, 2), (2, 7), (3, 2)]
    )
