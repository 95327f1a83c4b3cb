"""Data-quality expectations with warn, drop and fail actions.

A rule is a SQL predicate evaluated on each row.  A NULL result counts as a violation.
``warn`` only counts, ``drop`` removes violating rows, ``fail`` aborts the run before
anything is published.  Counting is one aggregation for all rules of a dataset, so a
feed is scanned once whatever the number of rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WARN, DROP, FAIL = "warn", "drop", "fail"


@dataclass(frozen=True)
class Expectation:
    name: str
    predicate: str
    action: str

    def passed(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


class ExpectationFailed(RuntimeError):
    """Raised when a fail rule has violations; nothing of the run may be published."""


def drop_violations(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """Remove rows that violate any drop rule."""
    cond = None
    for r in rules:
        if r.action == DROP:
            cond = r.passed() if cond is None else cond & r.passed()
    return df if cond is None else df.filter(cond)


def keep_valid(df: DataFrame, rules: list[Expectation]) -> DataFrame:
    """Apply the drop and fail rules in their order: the first rule a row breaks drops it or
    aborts the job, whatever columns are read later."""
    verdict = F.lit(True)
    for r in reversed(rules):
        broken = F.lit(False) if r.action == DROP else F.raise_error(F.lit(f"expectation {r.name} failed")).cast("boolean")
        if r.action in (DROP, FAIL):
            verdict = F.when(~r.passed(), broken).otherwise(verdict)
    return df.filter(verdict)


def fail_guard(df: DataFrame, rules: list[Expectation], column: str) -> DataFrame:
    """Make any read of ``column`` raise when a row breaks a fail rule.

    This stops a job in flight (so a write of the column commits nothing); callers that
    publish several tables still check :func:`violation_counts` before the first write.
    """
    guarded = F.col(column)
    for r in rules:
        if r.action == FAIL:
            guarded = F.when(~r.passed(), F.raise_error(F.lit(f"expectation {r.name} failed"))).otherwise(guarded)
    return df.withColumn(column, guarded)


def violation_counts(df: DataFrame, rules: list[Expectation], dataset: str) -> DataFrame:
    """One row per rule: dataset, rule, action, checked_rows, violations (single pass)."""
    aggs = [F.count(F.lit(1)).alias("checked_rows")]
    aggs += [F.count_if(~r.passed()).alias(f"v{i}") for i, r in enumerate(rules)]
    counted = df.agg(*aggs)
    stacked = ", ".join(
        f"'{r.name}', '{r.action}', v{i}" for i, r in enumerate(rules)
    )
    return counted.selectExpr(
        f"'{dataset}' AS dataset",
        f"stack({len(rules)}, {stacked}) AS (rule, action, violations)",
        "checked_rows",
    ).select("dataset", "rule", "action", "checked_rows", F.col("violations").cast("long"))


def enforce(counts: list) -> None:
    """Raise :class:`ExpectationFailed` if any fail rule in ``counts`` has violations."""
    broken = [r for r in counts if r["action"] == FAIL and r["violations"] > 0]
    if broken:
        names = ", ".join(f"{r['rule']} ({r['violations']} rows)" for r in broken)
        raise ExpectationFailed(f"fail rules violated: {names}")
