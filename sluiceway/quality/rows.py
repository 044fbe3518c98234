"""Row-level validation: find failing rows and compute per-row quality scores, both without a shuffle.

By default only the five basic row-level checks run and other types are skipped. Pass a larger registry to include more.
"""

from collections import defaultdict
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluiceway.operators.models import MIN_QUALITY
from sluiceway.quality.basic_checks import ROW_CHECKS
from sluiceway.quality.evaluate import compile_checks
from sluiceway.quality.gate import SUITE_ROLES
from sluiceway.quality.rules import RowRule, CheckRegistry
from sluiceway.quality.suites import Check, Suites
from sluiceway.runtime import collect_configuration
from sluiceway.schemas import LONG


def get_failing_rows(
    df: DataFrame,
    runs_df: DataFrame,
    suites: Suites,
    registry: CheckRegistry = ROW_CHECKS,
) -> DataFrame:
    """Return the rows that fail a row-level check in their run's suites, plus the ``with_failed_checks`` columns."""
    return with_failed_checks(df, runs_df, suites, registry).filter(
        "critical_checks != '' OR warning_checks != ''"
    )


def with_failed_checks(
    df: DataFrame,
    runs_df: DataFrame,
    suites: Suites,
    registry: CheckRegistry = ROW_CHECKS,
) -> DataFrame:
    """Add ``critical_checks`` and ``warning_checks``: the indices of the failed row-level checks, such as ``0,3``."""
    run_ids_by_suite = defaultdict(list)
    for run in collect_configuration(runs_df, "runs"):
        for role in SUITE_ROLES:
            run_ids_by_suite[role, run[f"{role}_suite"]].append(run.run_id)

    exprs_by_role = {role: [] for role in SUITE_ROLES}
    for (role, suite_name), run_ids in run_ids_by_suite.items():
        conditions = _build_failure_conditions(suites.get(suite_name, ()), df, registry)
        failed_indices = F.concat_ws(
            ",",
            *[F.when(condition, str(index)) for index, condition in conditions.items()],
        )
        exprs_by_role[role].append(
            F.when(F.col("run_id").isin(run_ids), failed_indices)
        )

    return df.withColumns(
        {
            f"{role}_checks": F.coalesce(*exprs_by_role[role], F.lit(""))
            for role in SUITE_ROLES
        }
    )


def score_rows(
    df: DataFrame,
    checks: Sequence[Check],
    threshold: float = MIN_QUALITY,
    registry: CheckRegistry = ROW_CHECKS,
) -> DataFrame:
    """Add ``failed_checks``, ``data_quality_score`` (the fraction of row-level checks passed) and
    ``meets_threshold``. If there are no row-level checks, every row scores 1.
    """
    conditions = _build_failure_conditions(checks, df, registry).values()
    failed_count = _balanced_sum(
        [F.when(condition, 1).otherwise(0) for condition in conditions]
    )
    check_count = max(len(conditions), 1)
    passed_count = check_count - F.col("failed_checks")
    return df.withColumn("failed_checks", failed_count.cast(LONG)).withColumns(
        {
            "data_quality_score": passed_count / check_count,
            "meets_threshold": passed_count >= Decimal(str(threshold)) * check_count,
        }
    )


def _build_failure_conditions(
    checks: Sequence[Check], df: DataFrame, registry: CheckRegistry
) -> dict[int, Column]:
    rules = compile_checks(
        [check for check in checks if check.type in registry], df, registry
    )
    return {
        check.index: rule.fails
        for check, rule in rules.items()
        if isinstance(rule, RowRule)
    }


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced expression tree, because a chain of a thousand additions overflows the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
