"""Audit logging for pipeline runs, with freshness and reject rate alerts based on the log."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from tillhouse.functions.dates import timestamp_literal
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import RUN_AUDIT, RUN_CHECKS
from tillhouse.sources.files import WriteResult
from tillhouse.sources.table import Partitioning

# The in-progress run is the only mutable row, so it has its own partition. Finished runs are append-only.
_OPEN_PARTITION = "open"
_BY_STATE = Partitioning(
    "state", f"IF(status = 'running', '{_OPEN_PARTITION}', 'closed')"
)
AUDIT = replace(RUN_AUDIT, checks=RUN_CHECKS, unique=(), partitioning=_BY_STATE)

LOAD_STEP = "load_fact_sales"
VALIDATION_STEP = "validate_staging"

# A nightly feed may be two hours late before it counts as stale.
FRESHNESS_LIMIT = timedelta(hours=26)
MAX_REJECT_RATE = Decimal("0.01")


@dataclass(frozen=True)
class RowCounts:
    """The number of rows a step read, loaded and rejected."""

    read: int | None = None
    loaded: int | None = None
    rejected: int | None = None

    @classmethod
    def of(cls, result: WriteResult) -> RowCounts:
        """Return the row counts for a step that consists of a single write."""
        return cls(
            result.count + result.rejected_count, result.count, result.rejected_count
        )


@dataclass
class StepRun:
    """A single run of a pipeline step. The step reports its row counts by setting ``counts``."""

    run_id: int
    step: str
    started_at: datetime
    counts: RowCounts = RowCounts()
    _began: float = field(default_factory=time.monotonic, repr=False)

    @classmethod
    def start(cls, catalog: Catalog, step: str, as_of: datetime) -> StepRun:
        """Create a run with the next unused id."""
        return cls((catalog.progress(AUDIT.name) or 0) + 1, step, as_of)

    def now(self) -> datetime:
        """Return the run's logical time: ``started_at`` plus the time elapsed since it began."""
        return self.started_at + timedelta(seconds=time.monotonic() - self._began)


@contextmanager
def audited(catalog: Catalog, step: str, as_of: datetime) -> Iterator[StepRun]:
    """Run a block as one audited step.

    The status is ``running`` while the block executes. ``success`` is committed atomically with the block's
    changes; if the block raises, they are rolled back and only ``failed`` is committed.
    """
    run = StepRun.start(catalog, step, as_of)
    record_run(catalog, run, "running")
    try:
        with catalog.release():
            yield run
            record_run(catalog, run, "success")
    except Exception:
        record_run(catalog, run, "failed")
        raise


def record_run(catalog: Catalog, run: StepRun, status: str) -> None:
    """Write the latest run's audit row.

    Steps run one at a time, so an earlier row that is still ``running`` belongs to a process that
    was killed. It is marked as ``failed``.
    """
    row = AUDIT.row(
        catalog.spark,
        run_id=run.run_id,
        step_name=run.step,
        started_at=run.started_at,
        finished_at=None if status == "running" else run.now(),
        rows_read=run.counts.read,
        rows_loaded=run.counts.loaded,
        rows_rejected=run.counts.rejected,
        status=status,
    )
    killed_runs = (
        catalog.read(AUDIT, [_OPEN_PARTITION])
        .filter(f"run_id < {run.run_id}")
        .replace("running", "failed", "status")
    )
    with catalog.release():
        catalog.replace_partitions(
            AUDIT, killed_runs.unionByName(row), [_OPEN_PARTITION], append_rest=True
        )
        catalog.record_progress(AUDIT.name, run.run_id)


def check_freshness(
    audit: DataFrame,
    as_of: datetime,
    step: str = LOAD_STEP,
    max_age: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Return one row, with ``should_alert`` set unless the step's ``last_success`` is less than ``max_age`` old."""
    successes = audit.filter((col("step_name") == step) & (col("status") == "success"))
    is_recent = col("finished_at") > timestamp_literal(as_of - max_age)
    return successes.agg(
        (count_if(is_recent) == 0).alias("should_alert"),
        F.max("finished_at").alias("last_success"),
    )


def exceeds_reject_rate(threshold: Decimal = MAX_REJECT_RATE) -> Column:
    """Return whether ``rows_rejected / rows_read`` exceeds ``threshold`` in exact arithmetic; null if no rows were read."""
    allowed = col("rows_read") * lit(threshold)
    rejected = col("rows_rejected")
    return when(col("rows_read") > 0, rejected > allowed).when(
        col("rows_read") < 0, rejected < allowed
    )


def check_latest_reject_rate(
    audit: DataFrame, threshold: Decimal = MAX_REJECT_RATE
) -> DataFrame:
    """Return the latest run's row counts, with ``should_alert`` set if its reject rate exceeds ``threshold``."""
    latest_run = (
        audit.orderBy(desc("run_id"))
        .limit(1)
        .select("run_id", "step_name", "rows_read", "rows_rejected")
    )
    return latest_run.withColumn("should_alert", exceeds_reject_rate(threshold))
