"""Evaluate check suites across all batches in one shared scan, isolating errors to the check that raised them."""

import json
import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import replace

from pyspark import errors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sluiceway.functions import strict_json
from sluiceway.functions.planning import constant_join_key
from sluiceway.quality.basic_checks import BASIC_CHECKS, SCHEMA_CHECKS
from sluiceway.quality.expectations import EXPECTATIONS
from sluiceway.quality.rules import (
    BATCH_COL,
    METRIC_COL,
    CheckArguments,
    BatchRule,
    InvalidCheckError,
    CheckResult,
    QueryRule,
    RowRule,
    Rule,
    SchemaRule,
    CheckRegistry,
)
from sluiceway.quality.suites import Check, Suites
from sluiceway.runtime import (
    checkpoint,
    collect_configuration,
    is_small,
    create_literal_df,
)
from sluiceway.schemas import LONG, STRING, columns

log = logging.getLogger(__name__)

CHECK_REGISTRY: CheckRegistry = {**BASIC_CHECKS, **EXPECTATIONS}

# Errors caused by a check definition or its input values. Infrastructure errors (lost executors,
# unreadable files) are excluded: they fail the job because they say nothing about data quality.
_CHECK_EXCEPTIONS = (
    InvalidCheckError,
    errors.AnalysisException,
    errors.ArithmeticException,
    errors.ArrayIndexOutOfBoundsException,
    errors.DateTimeException,
    errors.IllegalArgumentException,
    errors.PythonException,
    errors.SparkRuntimeException,
)

_OUTCOMES_SCHEMA = (
    "array<struct<success: boolean, unexpected_count: bigint, observed: double>>"
)
_DECLARED_CHECKS_SCHEMA = "map<string, array<struct<index: int, type: string, severity: string, description: string, slot: int>>>"
_RESULTS_EXPR = """
transform_values(_declared, (name, checks) -> transform(checks, c -> named_struct(
    'check_index', c.index, 'check_type', c.type, 'severity', c.severity, 'description', c.description,
    'success', coalesce(_outcomes[c.slot].success, false),
    'unexpected_count', IF(c.slot IS NULL, NULL, coalesce(_outcomes[c.slot].unexpected_count, 0)),
    'observed', _outcomes[c.slot].observed,
    'is_error', c.slot IS NULL)))
"""


def compile_checks(
    checks: Iterable[Check], df: DataFrame, registry: CheckRegistry = CHECK_REGISTRY
) -> dict[Check, Rule]:
    """Compile each check into a rule for ``df``. Invalid checks are logged and skipped."""
    rules = {}
    for check in checks:
        try:
            if check.type not in registry:
                raise InvalidCheckError("unknown type")
            rules[check] = registry[check.type](CheckArguments(check.kwargs, df))
        except (*_CHECK_EXCEPTIONS, LookupError, TypeError, ValueError) as exc:
            _log_invalid_check(check, exc)
    return rules


def run_suites(
    rows: DataFrame,
    batch_id_col: Column,
    batches_df: DataFrame,
    suites: Suites,
    registry: CheckRegistry = CHECK_REGISTRY,
    extra_counts: Mapping[str, Column] | None = None,
    suites_to_query: Column | None = None,
) -> DataFrame:
    """Add a ``results`` column to ``batches_df``, which holds a ``batch`` ID and an array of ``suites`` to run.

    ``results`` maps the name of each requested suite that exists to an array with one struct per check:
    ``check_index``, ``check_type``, ``severity``, ``description``, ``success``,
    ``unexpected_count``, ``observed`` and ``is_error``. ``row_count`` and any ``extra_counts`` come
    from the same scan. Evaluation is eager: the results are materialized before this returns.

    ``suites_to_query`` can avoid shuffles. It is evaluated on the results of the shared scan, with checks that
    need a separate query treated as passed, and lists the suites for which those queries should still run.
    The results of such checks are not meaningful for a batch's other suites.
    """
    suites_to_query = None if is_small(rows) else suites_to_query
    run = _SuiteRun(
        rows.withColumn(BATCH_COL, batch_id_col),
        batches_df,
        suites,
        extra_counts or {},
        suites_to_query,
    )
    rules = compile_checks(run.checks, rows, registry)
    try:
        return run.measure(rules)
    except _CHECK_EXCEPTIONS:
        return run.measure(
            {
                check: rule
                for check, rule in rules.items()
                if run.works_alone(check, rule)
            }
        )


def explode_results(results_df: DataFrame) -> DataFrame:
    """Explode the output of ``run_suites`` into one row per ``batch``, ``suite_name`` and check."""
    suite_results_df = results_df.selectExpr(
        "batch", "explode(results) AS (suite_name, checks)"
    )
    return suite_results_df.selectExpr("batch", "suite_name", "inline(checks)")


def check_table(
    rows: DataFrame, suites: Suites, registry: CheckRegistry = CHECK_REGISTRY
) -> DataFrame:
    """Run every suite on the table as a single batch and return one row per check."""
    batch_df = create_literal_df(
        rows.sparkSession,
        [(0, list(suites))],
        columns(batch=LONG, suites=ArrayType(STRING)),
    )
    return explode_results(
        run_suites(rows, constant_join_key(), batch_df, suites, registry)
    ).drop("batch")


def run_schema_checks(df: DataFrame, suite_files_df: DataFrame) -> DataFrame:
    """Run the schema checks in ``suite_files_df`` (``suite_name``, ``body``) and report each column's actual type."""
    strict_json.allow_duplicate_keys(df.sparkSession)
    suite = F.col("suite")
    expectations = F.when(
        strict_json.is_object(suite),
        strict_json.get_field(suite, "expectations", "array<variant>"),
    )
    parsed_df = suite_files_df.withColumn(
        "suite", strict_json.parse_document(F.col("body"))
    )
    checks_df = parsed_df.select(
        "suite_name", F.posexplode_outer(expectations).alias("check_index", "check")
    )

    json_paths = ("$.expectation_type", "$.kwargs.column", "$.kwargs.type")
    check_type, column_name, expected_type = (
        F.try_variant_get("check", path, "string") for path in json_paths
    )
    actual_type = F.try_element_at(
        F.create_map(*[F.lit(item) for column in df.dtypes for item in column]),
        column_name,
    )
    is_error = F.isnull(column_name) | (
        (check_type == "column_type") & F.isnull(expected_type)
    )
    return checks_df.filter(check_type.isin(*SCHEMA_CHECKS)).select(
        "suite_name",
        "check_index",
        column_name.alias("column_name"),
        actual_type.alias("actual_type"),
        (
            F.isnotnull(actual_type)
            & ((check_type == "column_exists") | actual_type.eqNullSafe(expected_type))
        ).alias("success"),
        is_error.alias("is_error"),
    )


class _SuiteRun:
    """Aggregates rows into one result row per batch. A slot index identifies each rule's metric and outcome."""

    def __init__(
        self,
        rows: DataFrame,
        batches_df: DataFrame,
        suites: Suites,
        extra_counts: Mapping[str, Column],
        suites_to_query: Column | None,
    ):
        self._assignments = dict(
            collect_configuration(batches_df.select("batch", "suites"), "batches")
        )
        batches_by_suite = {
            name: _get_batches_for_suites({name}, self._assignments) for name in suites
        }
        self._rows = rows.filter(_is_batch_in(self._assignments))
        self._batches = batches_df
        self._counts = {"row_count": F.count("*"), **extra_counts}
        self._still_wanted = suites_to_query
        self._is_row_for = {
            name: _is_batch_in(batch_ids)
            for name, batch_ids in batches_by_suite.items()
            if batch_ids
        }
        self.checks = [check for name in self._is_row_for for check in suites[name]]

    def works_alone(self, check: Check, rule: Rule) -> bool:
        """Run the rule in isolation and return whether it completes without a check error."""
        try:
            self.measure({check: rule})
        except _CHECK_EXCEPTIONS as exc:
            _log_invalid_check(check, exc)
            return False
        return True

    def measure(self, rules: Mapping[Check, Rule]) -> DataFrame:
        """Evaluate the rules and return the results per batch. Checks without a rule are reported as errors."""
        metrics_df = self._scan_values(rules)
        suites_by_batch = self._assignments
        placeholder_rules = {
            check: SchemaRule(True)
            for check, rule in rules.items()
            if isinstance(rule, QueryRule)
        }
        if placeholder_rules and self._still_wanted is not None:
            metrics_df = checkpoint(metrics_df)
            scan_results_df = self._results(metrics_df, {**rules, **placeholder_rules})
            suites_by_batch = dict(
                collect_configuration(
                    scan_results_df.select("batch", self._still_wanted), "batches"
                )
            )
        return checkpoint(
            self._results(
                self._add_query_values(metrics_df, rules, suites_by_batch), rules
            )
        )

    def _results(self, metrics_df: DataFrame, rules: Mapping[Check, Rule]) -> DataFrame:
        slot_by_check = {check: slot for slot, check in enumerate(rules)}
        checks_by_suite = {name: [] for name in self._is_row_for}
        for check in self.checks:
            checks_by_suite[check.suite_name].append(
                {**vars(check), "kwargs": None, "slot": slot_by_check.get(check)}
            )
        declared_checks = F.from_json(
            F.lit(json.dumps(checks_by_suite)), _DECLARED_CHECKS_SCHEMA
        )
        evaluated_df = metrics_df.withColumns(
            {
                "_declared": F.map_filter(
                    declared_checks, lambda name, _: F.array_contains("suites", name)
                ),
                "_outcomes": F.array(
                    *map(_build_outcome_struct, rules.values(), slot_by_check.values())
                ).cast(_OUTCOMES_SCHEMA),
            }
        )
        count_exprs = [f"coalesce({name}, 0) AS {name}" for name in self._counts]
        return evaluated_df.selectExpr(
            *self._batches.columns, *count_exprs, f"{_RESULTS_EXPR} AS results"
        )

    def _scan_values(self, rules: Mapping[Check, Rule]) -> DataFrame:
        aggregates = dict(self._counts)
        for slot, (check, rule) in enumerate(rules.items()):
            if isinstance(rule, RowRule):
                failure_condition = F.when(
                    self._is_row_for[check.suite_name], rule.fails
                )
                aggregates[_slot_column_name(slot)] = replace(
                    rule, fails=failure_condition
                ).aggregate
            elif isinstance(rule, BatchRule):
                aggregates[_slot_column_name(slot)] = rule.aggregate
        metrics_df = (
            self._rows.groupBy(BATCH_COL)
            .agg(*aggregates.values())
            .toDF(BATCH_COL, *aggregates)
        )
        return _join_batch_values(
            self._batches.withColumn(BATCH_COL, F.col("batch")), metrics_df
        )

    def _add_query_values(
        self,
        metrics_df: DataFrame,
        rules: Mapping[Check, Rule],
        suites_by_batch: Mapping[int, Collection[str]],
    ) -> DataFrame:
        query_groups = defaultdict(dict)
        for slot, (check, rule) in enumerate(rules.items()):
            if isinstance(rule, QueryRule):
                query_groups[rule.measures or slot][check] = F.col(METRIC_COL).alias(
                    _slot_column_name(slot)
                )
        for metric_by_check in query_groups.values():
            batch_ids = _get_batches_for_suites(
                {check.suite_name for check in metric_by_check}, suites_by_batch
            )
            query_metrics_df = rules[next(iter(metric_by_check))].query(
                self._rows.filter(_is_batch_in(batch_ids))
            )
            metrics_df = _join_batch_values(
                metrics_df,
                query_metrics_df.select(BATCH_COL, *metric_by_check.values()),
            )
        return metrics_df


def _join_batch_values(batches_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left join the metrics. Broadcasting is safe: there is at most one row per batch and a bounded batch count."""
    return batches_df.join(F.broadcast(metrics_df), BATCH_COL, "left")


def _get_batches_for_suites(
    suite_names: set[str], suites_by_batch: Mapping[int, Collection[str]]
) -> list[int]:
    return [
        batch_id
        for batch_id, batch_suites in suites_by_batch.items()
        if suite_names.intersection(batch_suites)
    ]


def _is_batch_in(batch_ids: Collection[int]) -> Column:
    return F.expr(
        f"{BATCH_COL} IN ({', '.join(map(str, batch_ids))})" if batch_ids else "false"
    )


def _slot_column_name(slot: int) -> str:
    return f"{METRIC_COL}_{slot}"


def _build_outcome_struct(rule: Rule, slot: int) -> Column:
    outcome = (
        CheckResult(rule.success)
        if isinstance(rule, SchemaRule)
        else rule.judge(F.col(_slot_column_name(slot)))
    )
    return F.named_struct(
        *[F.lit(item) for field in outcome._asdict().items() for item in field]
    )


def _log_invalid_check(check: Check, exc: Exception) -> None:
    reason = str(exc).partition("\n")[0]
    log.warning(
        "check %d (%s) of suite %s is broken: %s",
        check.index,
        check.type,
        check.suite_name,
        reason,
    )
