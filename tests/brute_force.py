"""Pure-Python reference implementation of the ingest rules, processing pages and records sequentially."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql import Row

from sluiceway.schemas import TRANSACTION_FIELDS

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    Decimal: "number",
    bool: "boolean",
}


def parse_json(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    return json.loads(text, parse_float=Decimal, parse_constant=reject_constant)


def parse_envelope(response: Row) -> dict | None:
    try:
        body = parse_json(response.body or "")
    except ValueError:
        return None
    return body if response.http_status == 200 and isinstance(body, dict) else None


def total_pages(response: Row) -> int:
    meta = parse_envelope(response).get("meta")
    total = meta.get("total_pages") if isinstance(meta, dict) else None
    return total if type(total) is int else 1


def get_data_elements(response: Row) -> list:
    data = (parse_envelope(response) or {}).get("data")
    return data if isinstance(data, list) else []


def cast_field(name: str, value: object) -> object:
    """Cast a value to the field's staging type. Raises ``ValueError`` if the value is invalid."""

    def matches_pattern(pattern: str) -> bool:
        return isinstance(value, str) and bool(
            re.fullmatch(pattern, value, re.ASCII | re.DOTALL)
        )

    if value is None:
        return None
    if name == "user_id":
        if (type(value) is int or matches_pattern(r"\d+")) and -(2**63) <= int(
            value
        ) < 2**63:
            return int(value)
    elif name == "amount":
        if type(value) in (int, Decimal) or matches_pattern(r"-?\d+(\.\d+)?"):
            rounded_amount = Decimal(value).quantize(
                Decimal("0.01"), ROUND_HALF_UP, Context(prec=2000)
            )
            if abs(rounded_amount) < 10**16:
                return rounded_amount
    elif name == "transaction_date":
        if matches_pattern(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?Z?)?"):
            return datetime.fromisoformat(value.removesuffix("Z"))
    elif matches_pattern(".*"):
        return value
    raise ValueError(name)


def judge(element: object) -> tuple[str | None, str | None, tuple]:
    """Validate a record and return its rejection reason, invalid field and, if accepted, typed values."""
    if not isinstance(element, dict):
        return "not_object", None, ()
    for name in TRANSACTION_FIELDS:
        if name not in element:
            return "missing_key", name, ()
    values = []
    for name in TRANSACTION_FIELDS:
        try:
            values.append(cast_field(name, element[name]))
        except ValueError:
            return "bad_value", name, ()
    return None, None, tuple(values)


def get_accepted_records(response: Row) -> list[tuple]:
    """Return the index and field values of each accepted record."""
    validation_results = enumerate(map(judge, get_data_elements(response)))
    return [
        (index, *values)
        for index, (reason, _, values) in validation_results
        if reason is None
    ]


def chosen_responses(responses: Sequence[Row]) -> dict[tuple, Row]:
    response_by_page = {}
    for response in sorted(responses, key=lambda r: (r.attempt, r.response_id)):
        if 1 <= response.attempt <= 5 and parse_envelope(response) is not None:
            response_by_page.setdefault(
                (response.run_id, response.feed_id, response.page), response
            )
    return response_by_page


def iter_visited_pages(responses: Sequence[Row]) -> Iterator[tuple[tuple, Row | None]]:
    """Yield each visited (run, feed, page) in source order, with its selected response or None."""
    response_by_page = chosen_responses(responses)
    for scan_key in sorted({(r.run_id, r.feed_id) for r in responses}):
        page = last_page = 1
        while page <= last_page:
            response = response_by_page.get((*scan_key, page))
            last_page = total_pages(response) if response else last_page
            yield (*scan_key, page), response
            page += 1


def staging(responses: Sequence[Row]) -> list[tuple]:
    pages = [
        (page_key, response)
        for page_key, response in iter_visited_pages(responses)
        if response
    ]
    return [
        (*page_key, *record, response.fetched_at)
        for page_key, response in pages
        for record in get_accepted_records(response)
    ]


def metrics(responses: Sequence[Row]) -> list[tuple]:
    pages_by_run = defaultdict(list)
    for (run_id, _, _), response in iter_visited_pages(responses):
        pages_by_run[run_id].append(response)
    rows = []
    for run_id, pages in pages_by_run.items():
        fetched_pages = [response for response in pages if response]
        inserted_count = sum(
            len(get_accepted_records(response)) for response in fetched_pages
        )
        rejected_count = (
            sum(len(get_data_elements(response)) for response in fetched_pages)
            - inserted_count
        )
        failed_page_count = len(pages) - len(fetched_pages)
        rows.append(
            (
                run_id,
                inserted_count,
                failed_page_count + rejected_count,
                len(pages),
                failed_page_count,
                rejected_count,
            )
        )
    return rows
