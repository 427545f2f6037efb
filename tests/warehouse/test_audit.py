from datetime import timedelta

import pytest

from tests.support import parse_utc, create_df, collect_rows
from tillhouse.sources.catalog import Catalog
from tillhouse.warehouse.audit import (
    AUDIT,
    LOAD_STEP,
    RowCounts,
    StepRun,
    audited,
    check_latest_reject_rate,
    record_run,
    check_freshness,
)

NOW = parse_utc("2025-12-01 06:00")


def test_new_run_is_marked_running_and_killed_run_is_marked_failed(spark, root):
    def read_audit_rows():
        return sorted(
            collect_rows(
                Catalog(spark, root).read(AUDIT), "run_id", "status", "rows_read"
            )
        )

    killed_run_catalog = Catalog(spark, root)
    record_run(
        killed_run_catalog, StepRun.start(killed_run_catalog, "step", NOW), "running"
    )
    with audited(Catalog(spark, root), "step", NOW) as run:
        assert read_audit_rows() == [(1, "failed", None), (2, "running", None)]
        run.counts = RowCounts(5, 4, 1)
    assert read_audit_rows() == [(1, "failed", None), (2, "success", 5)]


@pytest.mark.parametrize(
    ("hours_ago", "status", "read", "rejected", "is_stale", "rejects_alert"),
    [
        (26, "success", 100, 1, True, False),
        (25, "success", 100, 2, False, True),
        (1, "failed", 0, 0, True, None),
        (-1, "success", 10**18, 10**16 + 1, False, True),
        (1, "running", 100, None, True, None),
    ],
)
def test_freshness_and_reject_rate_alert_thresholds(
    spark, hours_ago, status, read, rejected, is_stale, rejects_alert
):
    finished_at = NOW - timedelta(hours=hours_ago)
    runs = [
        (1, "other_step", NOW, NOW, 1, 0, 1, "success"),
        (2, LOAD_STEP, finished_at, finished_at, read, 0, rejected, status),
    ]
    audit_df = create_df(spark, runs, **AUDIT.types)
    assert collect_rows(check_freshness(audit_df, NOW), "should_alert") == [(is_stale,)]
    assert collect_rows(check_latest_reject_rate(audit_df), "should_alert") == [
        (rejects_alert,)
    ]
