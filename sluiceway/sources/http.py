"""HTTP client for fetching a single API page. This is the only Python code that runs on the executors."""

import json
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for page requests, with capped exponential backoff."""

    attempts: int = 5
    first_wait_seconds: int = 2
    max_wait_seconds: int = 30

    @property
    def waits(self) -> tuple[int, ...]:
        """Backoff delay in seconds after each attempt except the last."""
        delays = (
            self.first_wait_seconds * 2**retry_index
            for retry_index in range(self.attempts - 1)
        )
        return tuple(min(delay, self.max_wait_seconds) for delay in delays)


class HttpResponse(NamedTuple):
    """The result of one request attempt. Both fields are None if no response was received."""

    http_status: int | None
    body: str | None

    @property
    def is_final(self) -> bool:
        """Whether to stop retrying: the API key was rejected (401), or a 200 returned a valid JSON object."""
        return self.http_status == 401 or (
            self.http_status == 200 and _is_json_object(self.body)
        )


@dataclass(frozen=True)
class ApiClient:
    """Client for the paginated API. A ``request`` is a mapping with ``url`` and ``page`` keys."""

    api_key: str = field(repr=False)
    page_size: int = 100
    timeout_seconds: int = 30
    retry: RetryPolicy = RetryPolicy()

    def tries(self, request: Mapping[str, Any]) -> Iterator[tuple[int, HttpResponse]]:
        """Request a page, yielding ``(attempt, response)`` until a response is final or retries are exhausted."""
        for attempt in range(1, self.retry.attempts + 1):
            response = self.send(request, attempt)
            yield attempt, response
            if response.is_final or attempt == self.retry.attempts:
                return
            self.wait(self.retry.waits[attempt - 1])

    def send(self, request: Mapping[str, Any], attempt: int) -> HttpResponse:
        """Send a single HTTP request. Override this to use another transport."""
        url = request["url"]
        query = urlencode({"page": request["page"], "limit": self.page_size})
        http_request = Request(f"{url}{'&' if '?' in url else '?'}{query}")
        http_request.add_unredirected_header("x-api-key", self.api_key)
        try:
            try:
                response = urlopen(http_request, timeout=self.timeout_seconds)
            except HTTPError as error:
                response = error
            with response:
                return HttpResponse(
                    response.status,
                    response.read().decode("utf-8-sig", errors="replace"),
                )
        except (OSError, HTTPException):
            return HttpResponse(None, None)

    def wait(self, seconds: int) -> None:
        """Sleep between attempts."""
        time.sleep(seconds)


def _is_json_object(body: str | None) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return isinstance(json.loads(body or "", parse_constant=reject_constant), dict)
    except (ValueError, RecursionError):
        return False
