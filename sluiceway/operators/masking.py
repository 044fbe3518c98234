"""Column masking configured by rule files: JSON lists of ``{"column", "method", "options"}``.

One invalid rule rejects the whole rule set, because skipping a rule would leave its column unmasked.
"""

import hashlib
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sluiceway.functions.masks import DATE_UNITS, date_mask, hash_mask
from sluiceway.schemas import DATE, STRING, TIMESTAMP_NTZ

log = logging.getLogger(__name__)


class MaskingError(ValueError):
    """Raised when a rule set is malformed or incompatible with the table schema."""


@dataclass(frozen=True)
class MaskRule:
    """A masking rule: ``hash`` for a string column, or ``truncate`` (optional ``unit``) for a date or timestamp."""

    column: str
    method: str
    options: Mapping[str, Any] = field(default_factory=dict)


PUBLISH_RULES = (
    MaskRule("transaction_id", "hash"),
    MaskRule("transaction_date", "truncate"),
)


def parse_rules(rules_json: str) -> tuple[MaskRule, ...]:
    """Parse masking rules from a rule file's JSON text."""
    try:
        entries = json.loads(rules_json)
    except json.JSONDecodeError as error:
        raise MaskingError(f"not JSON: {error}") from error
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise MaskingError("not a list of rules")
    return tuple(
        MaskRule(e.get("column"), e.get("method"), e.get("options") or {})
        for e in entries
    )


@dataclass(frozen=True)
class Masker:
    """A rule set and its hash salt. The salt must never change, or previously masked ids would no longer match."""

    salt: str = field(repr=False)
    rules: Sequence[MaskRule] = PUBLISH_RULES

    def apply(self, df: DataFrame) -> DataFrame:
        """Validate every rule against the schema of ``df``, then apply the masks."""
        return df.withColumns(self.masks(df.schema))

    def masks(self, schema: StructType) -> dict[str, Column]:
        """Return the masking expression for each column that has rules. Rules apply in list order."""
        mask_exprs = {}
        for rule in self.rules:
            if rule.column not in schema.names:
                raise MaskingError(f"unknown column {rule.column!r}")
            value = mask_exprs.get(rule.column, F.col(f"`{rule.column}`"))
            mask_exprs[rule.column] = self._mask(
                rule, value, schema[rule.column].dataType
            )
        return mask_exprs

    def masked_id(self, df: DataFrame) -> Column:
        """Return an expression for the masked ``transaction_id``, as stored in production."""
        mask_exprs = self.masks(df.schema)
        if "transaction_id" not in mask_exprs:
            raise MaskingError("the rules leave transaction_id unmasked")
        return mask_exprs["transaction_id"]

    def id_fingerprint(self) -> str:
        """Return a fingerprint that two maskers share if and only if they mask ids identically.

        It reveals no more about the salt than a masked id does.
        """
        methods = [
            rule.method for rule in self.rules if rule.column == "transaction_id"
        ]
        return hashlib.sha256(json.dumps([self.salt, methods]).encode()).hexdigest()

    def _mask(self, rule: MaskRule, value: Column, data_type: DataType) -> Column:
        if rule.method == "hash" and data_type == STRING:
            if not self.salt:
                raise MaskingError("hashing needs a salt")
            return hash_mask(value, self.salt)
        if rule.method == "truncate" and data_type in (TIMESTAMP_NTZ, DATE):
            unit = (
                rule.options.get("unit") if isinstance(rule.options, Mapping) else None
            )
            if unit is not None and unit not in DATE_UNITS:
                raise MaskingError(f"unknown unit {unit!r}")
            return date_mask(value, unit or "day").cast(data_type)
        raise MaskingError(
            f"no method {rule.method!r} for {rule.column}, a {data_type.simpleString()} column"
        )


def mask_by_rule_sets(
    df: DataFrame, rule_files: Mapping[str, str], salt: str
) -> tuple[DataFrame, dict[str, str]]:
    """Build one masked copy of ``df`` per valid rule file in a single scan, tagged with ``rule_set``.

    Also returns the error message for each rejected file.
    """
    masked_structs, errors = [], {}
    for name, rules_json in rule_files.items():
        try:
            mask_exprs = Masker(salt, parse_rules(rules_json)).masks(df.schema)
        except MaskingError as error:
            log.warning("rule set %s is refused: %s", name, error)
            errors[name] = str(error)
        else:
            values = [
                mask_exprs[column].alias(column) if column in mask_exprs else column
                for column in df.columns
            ]
            masked_structs.append(F.struct(F.lit(name).alias("rule_set"), *values))
    if not masked_structs:
        return (
            df.select(F.lit(None).cast(STRING).alias("rule_set"), "*").filter(
                F.lit(False)
            ),
            errors,
        )
    return (
        df.select(F.array(*masked_structs).alias("copies")).select(
            F.inline_outer("copies")
        ),
        errors,
    )
