"""The data quality gate between staging and production.

A batch is blocked by a null ``user_id``, a null ``transaction_id`` or a failed critical suite, in that
order of precedence. The warning suite applies only to batches that pass all three, and never blocks.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.functions.numbers import percent
from sluiceway.quality.evaluate import CHECK_REGISTRY, run_suites
from sluiceway.quality.rules import CheckRegistry
from sluiceway.quality.suites import Suites

SUITE_ROLES = ("critical", "warning")

# Names and messages written to the validation log. Downstream consumers parse them, so they must not change.
STAGING_TABLE = "audit.raw_transactions"
COMBINED_SUITES = "COMBINED_SUITES"
SUITE_NOT_FOUND = "Suite no encontrado: %s"
NO_DATA = "Sin datos"
CHECK_FAILED = "[%s] %s: %d registros"
CHECK_BROKEN = "%s (error)"


def null_key_counts() -> dict[str, Column]:
    """Return aggregates that count null ``user_id`` and null ``transaction_id`` values."""
    return {
        "null_users": F.count_if(F.isnull("user_id")),
        "null_ids": F.count_if(F.isnull("transaction_id")),
    }


def null_key_block_reason() -> Column:
    """Return the name of the ``null_key_counts`` metric that blocks the batch, or null if neither does."""
    return F.when(F.col("null_users") > 0, "null_users").when(
        F.col("null_ids") > 0, "null_ids"
    )


class Audit:
    """Data quality audit of each run's batch (the rows with its ``run_id``).

    Metrics are computed once for all runs, producing one row per run; every view below is a
    projection of that result. With ``gate_only``, batches already blocked by the shared scan skip the
    shuffles of suites that no longer apply, so ``results`` and ``summaries`` are not available.
    """

    def __init__(
        self,
        rows: DataFrame,
        runs_df: DataFrame,
        suites: Suites,
        vocabulary: CheckRegistry = CHECK_REGISTRY,
        gate_only: bool = False,
    ):
        batches_df = runs_df.selectExpr(
            "*", "run_id AS batch", "array(critical_suite, warning_suite) AS suites"
        )
        suite_filter = _applicable_suites() if gate_only else None
        self._measured = run_suites(
            rows,
            F.col("run_id"),
            batches_df,
            suites,
            vocabulary,
            null_key_counts(),
            suite_filter,
        )
        self._gate_only = gate_only

    def results(self) -> DataFrame:
        """Return one row per non-empty run, suite role and check, regardless of the gate decision."""
        by_role_df = self._by_role().filter("row_count > 0")
        return by_role_df.selectExpr(
            "run_id", "suite_role", "inline(results[suite_name])"
        ).drop("observed")

    def summaries(self) -> DataFrame:
        """Return one row per run and suite role, with the failure messages in suite order.

        A missing suite or an empty batch fails; a suite with no checks succeeds.
        """
        summaries_df = self._by_role().withColumn(
            "summary", _suite_summary("suite_name")
        )
        return summaries_df.select("run_id", "suite_role", "suite_name", "summary.*")

    def verdicts(self) -> DataFrame:
        """Return one row per run with its publish decision and totals across the applicable suites."""
        return self.decisions.selectExpr(
            "run_id",
            "audit_passed",
            "blocked_by",
            "critical.success AS critical_suite_success",
            "warning.success AS warning_suite_success",
            "total_expectations",
            "total_failed",
            "success_rate",
        )

    def log_rows(self, table_name: str = STAGING_TABLE) -> DataFrame:
        """Return a validation log row for each run with no null keys. Its counts refer to checks, not rows."""
        evaluated_df = self.decisions.filter("critical IS NOT NULL")
        return evaluated_df.withColumn("table_name", F.lit(table_name)).selectExpr(
            "run_id",
            "table_name",
            f"IF(audit_passed, '{COMBINED_SUITES}', critical_suite) AS expectation_suite_name",
            "total_expectations AS total_records",
            "total_failed AS failed_records",
            "success_rate",
            "IF(audit_passed, warning, critical).failed_expectations AS critical_failures",
            "NOT audit_passed AS blocking_triggered",
            "as_of AS validated_at",
        )

    @cached_property
    def decisions(self) -> DataFrame:
        """The runs with their gate decisions and a summary struct per role, null if that suite does not apply."""
        total = F.expr(
            "coalesce(critical.total_expectations, 0) + coalesce(warning.total_expectations, 0)"
        )
        failed = F.expr(
            "coalesce(critical.failed_count, 0) + coalesce(warning.failed_count, 0)"
        )
        return (
            self._measured.withColumn(
                "critical",
                F.when(
                    F.isnull(null_key_block_reason()), _suite_summary("critical_suite")
                ),
            )
            .withColumn(
                "warning",
                F.when(F.col("critical.success"), _suite_summary("warning_suite")),
            )
            .withColumns(
                {
                    "audit_passed": F.expr("critical.success IS TRUE"),
                    "blocked_by": null_key_block_reason().when(
                        F.expr("NOT critical.success"), "critical_suite"
                    ),
                    "total_expectations": total,
                    "total_failed": failed,
                    "success_rate": percent(total - failed, total),
                }
            )
        )

    def _by_role(self) -> DataFrame:
        if self._gate_only:
            raise ValueError(
                "this audit has run only the checks that count for the gate"
            )
        unpivot_expr = "stack(2, 'critical', critical_suite, 'warning', warning_suite) AS (suite_role, suite_name)"
        return self._measured.selectExpr("*", unpivot_expr)


def get_audit_status(rows: DataFrame, runs_df: DataFrame, suites: Suites) -> DataFrame:
    """Return ``audit_passed`` for each run. Skips the warning suite, so it is cheaper than a full ``Audit``."""
    critical_only_df = runs_df.withColumn("warning_suite", F.lit(None).cast("string"))
    return Audit(rows, critical_only_df, suites, gate_only=True).decisions.select(
        "run_id", "audit_passed"
    )


def _applicable_suites() -> Column:
    critical_applies = F.isnull(null_key_block_reason())
    warning_applies = critical_applies & _suite_summary("critical_suite")["success"]
    return F.array(
        F.when(critical_applies, F.col("critical_suite")),
        F.when(warning_applies, F.col("warning_suite")),
    )


def _suite_summary(suite_col: str) -> Column:
    """Build a summary struct for the suite named in column ``suite_col``."""
    checks = f"results[{suite_col}]"
    message = f"""IF(c.is_error, format_string('{CHECK_BROKEN}', c.check_type),
                     format_string('{CHECK_FAILED}', c.severity, c.description, c.unexpected_count))"""
    messages = f"""CASE WHEN {checks} IS NULL THEN array(format_string('{SUITE_NOT_FOUND}', {suite_col}))
                        WHEN row_count = 0 THEN array('{NO_DATA}')
                        ELSE transform(filter({checks}, c -> NOT c.success), c -> {message}) END"""
    total = f"coalesce(array_size({checks}), 0L)"
    passed = (
        f"coalesce(array_size(filter({checks}, c -> c.success AND row_count > 0)), 0L)"
    )
    return F.expr(
        f"""struct(size({messages}) = 0 AS success, {total} AS total_expectations, {passed} AS passed_count,
                   {total} - {passed} AS failed_count, 100D * {passed} / greatest({total}, 1) AS success_rate,
                   {messages} AS failed_expectations)"""
    )
