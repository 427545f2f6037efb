"""Database constraints as queries that count or list their violations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when


class ConstraintViolation(Exception):
    """Raised when rows fail required checks. ``failures`` maps each failed check to its failure count."""

    def __init__(self, subject: str, failures: Mapping[str, int]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{name} ({count})" for name, count in sorted(failures.items())
        )
        super().__init__(f"{subject} failed: {details}")


def broken_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Evaluate named SQL rules in one pass, returning ``checked`` and ``failed`` row counts per ``check_name``.

    As with a SQL CHECK constraint, a row fails only if the condition is false; null passes.
    """
    map_entries = ", ".join(
        f"'{name}', count_if(NOT ({rule}))" for name, rule in rules.items()
    )
    totals = df.selectExpr("count(*) AS checked", f"map({map_entries}) AS results")
    checks = totals.selectExpr("checked", "explode(results) AS (check_name, failed)")
    return checks.select("check_name", "checked", "failed")


def count_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count the nulls in each column; the checks are named after the columns."""
    return broken_rules(df, {name: f"`{name}` IS NOT NULL" for name in columns})


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Keys containing a null are ignored."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(expr("count(*) AS copies"))
        .filter("copies > 1")
    )


def find_orphan_keys(
    child: DataFrame, foreign_key: str, parent_keys: DataFrame
) -> DataFrame:
    """Return each non-null ``missing_key`` absent from the single-column parent, with its ``child_rows`` count.

    The child is aggregated by key first, so a hot key reaches the join as a single row.
    """
    key_counts = (
        child.select(foreign_key)
        .dropna()
        .groupBy(foreign_key)
        .count()
        .toDF("missing_key", "child_rows")
    )
    return key_counts.join(parent_keys.toDF("missing_key"), "missing_key", "left_anti")


def with_check_status(checks: DataFrame) -> DataFrame:
    """Add ``status``: PASS for a check without failures, else FAIL."""
    return checks.withColumn(
        "status", when(col("failed") == 0, "PASS").otherwise("FAIL")
    )


def assert_checks_pass(failures: Mapping[str, int], subject: str) -> None:
    """Raise ``ConstraintViolation`` if any check has failures."""
    failed_checks = {name: count for name, count in failures.items() if count}
    if failed_checks:
        raise ConstraintViolation(subject, failed_checks)
