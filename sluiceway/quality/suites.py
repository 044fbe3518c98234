"""Parsing and loading of suites: ordered lists of checks, stored as JSON.

``{"expectations": [{"expectation_type": ..., "kwargs": {...}, "meta": {"description", "severity"}}]}``
"""

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame

from sluiceway.runtime import collect_configuration

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Check:
    """A check definition. ``index`` is its position in the suite; ``severity`` is informational only."""

    suite_name: str
    index: int
    type: str | None
    kwargs: Mapping[str, Any]
    description: str | None
    severity: str


Suites = Mapping[str, Sequence[Check]]


def parse_suite(name: str, body: str) -> list[Check]:
    """Parse a suite's JSON into checks. Floats are parsed as decimals to keep bounds exact."""
    expectations = _as_dict(json.loads(body, parse_float=Decimal)).get("expectations")
    checks = []
    for index, entry in enumerate(
        map(_as_dict, expectations if isinstance(expectations, list) else [])
    ):
        check_type = _as_text(entry.get("expectation_type"), None)
        meta = _as_dict(entry.get("meta"))
        description = _as_text(meta.get("description"), check_type)
        severity = _as_text(meta.get("severity"), "?")
        checks.append(
            Check(
                name,
                index,
                check_type,
                _as_dict(entry.get("kwargs")),
                description,
                severity,
            )
        )
    return checks


def load_suites(suites_df: DataFrame) -> Suites:
    """Load suites from a DataFrame with ``suite_name`` and ``body`` columns.

    A suite with invalid JSON is skipped and treated as missing, so runs that depend on it are
    blocked instead of passing unvalidated.
    """
    suites = {}
    for name, body in collect_configuration(
        suites_df.select("suite_name", "body"), "suites"
    ):
        try:
            suites[name] = parse_suite(name, body)
        except json.JSONDecodeError as error:
            log.warning("suite %s is not JSON and counts as missing: %s", name, error)
    return suites


def filter_checks_by_type(suites: Suites, check_types: Collection[str]) -> Suites:
    """Filter each suite to checks of the given types, preserving their original indices."""
    return {
        name: [check for check in checks if check.type in check_types]
        for name, checks in suites.items()
    }


def _as_dict(value: Any) -> dict:
    return value if isinstance(value, dict) else {}


def _as_text(value: Any, default: str | None) -> str | None:
    return default if value is None else str(value)
