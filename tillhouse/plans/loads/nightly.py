"""End-to-end nightly pipeline: load, staging validation, quality checks, summary refresh and alerting."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.dates import start_of_day
from tillhouse.jobs import TODAY, job
from tillhouse.operators.constraints import assert_checks_pass
from tillhouse.operators.merge import union_all
from tillhouse.plans.quality.constraints import run_warehouse_checks
from tillhouse.plans.star.revenue import revenue_by_segment_at_sale
from tillhouse.plans.storage.summaries import refresh_daily_categories
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.audit import (
    AUDIT,
    VALIDATION_STEP,
    RowCounts,
    audited,
    check_latest_reject_rate,
    check_freshness,
)
from tillhouse.warehouse.load import rebuild_warehouse
from tillhouse.warehouse.staging import validate_staging
from tillhouse.warehouse.star import StarSchema

log = logging.getLogger(__name__)

QUALITY_REPORT = Table(
    "quality_report", {"check_name": "string", "failed": "bigint", "status": "string"}
)
ALERTS = Table("alerts", {"alert": "string", "should_alert": "boolean"})


def _check_quality(catalog: Catalog, today: date) -> dict[str, int]:
    """Write the data quality report and return the failure count for each failed check."""
    with audited(catalog, "check_quality", start_of_day(today)) as run:
        report = catalog.replace(
            QUALITY_REPORT, run_warehouse_checks(StarSchema(catalog), today)
        )
        run.counts = RowCounts(loaded=report.count)
    return dict(
        catalog.read(QUALITY_REPORT)
        .filter("failed > 0")
        .select("check_name", "failed")
        .collect()
    )


def _refresh_summary(catalog: Catalog, as_of: datetime) -> None:
    with audited(catalog, "refresh_summary", as_of) as run:
        run.counts = RowCounts(
            loaded=refresh_daily_categories(catalog, StarSchema(catalog)).count
        )


def _evaluate_alerts(catalog: Catalog, as_of: datetime) -> list[str]:
    """Write the freshness and reject rate alerts, and return the names of those that triggered.

    The reject rate is measured only on the validation step, since that is where rows are rejected.
    """
    audit_df = catalog.read(AUDIT)
    alerts = {
        "freshness": check_freshness(audit_df, as_of),
        "reject_rate": check_latest_reject_rate(
            audit_df.filter(col("step_name") == VALIDATION_STEP)
        ),
    }
    status_dfs = (
        alert_df.select(lit(name).alias("alert"), "should_alert")
        for name, alert_df in alerts.items()
    )
    catalog.replace(ALERTS, union_all(status_dfs))
    return [row.alert for row in catalog.read(ALERTS).filter("should_alert").collect()]


@job
def nightly_end_to_end(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    today: date = TODAY,
    batch: str = "staged",
    gate: bool = False,
) -> DataFrame:
    """Rebuild the star schema from all sources, run the post-load stages, and return revenue by segment.

    Each stage is audited and published independently, and an error aborts the remaining stages. Failed checks and
    triggered alerts are stored and logged. If ``gate`` is set, a failed check raises before the summary refresh.
    """
    extracts = Extracts(spark, data_dir)
    catalog = Catalog(spark, root)
    as_of = start_of_day(today)
    rebuild_warehouse(catalog, extracts, today)
    validate_staging(catalog, extracts, batch, as_of)
    failures = _check_quality(catalog, today)
    if gate:
        assert_checks_pass(failures, "the quality gate")
    _refresh_summary(catalog, as_of)
    alerts = _evaluate_alerts(catalog, as_of)
    if failures or alerts:
        log.warning(
            "the night of %s needs attention: failed checks %s, alerts %s",
            today,
            failures,
            alerts,
        )
    return revenue_by_segment_at_sale(StarSchema(catalog))
