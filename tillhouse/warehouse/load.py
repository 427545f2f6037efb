"""Orchestrate a warehouse load, from creating missing tables to logging control totals."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from tillhouse.functions.dates import (
    from_micros,
    to_utc,
    timestamp_literal,
    start_of_day,
    to_micros,
)
from tillhouse.functions.money import zero_if_null, total
from tillhouse.operators.merge import union_all
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.files import read_folders
from tillhouse.sources.table import Table
from tillhouse.warehouse.audit import AUDIT, LOAD_STEP, StepRun, audited
from tillhouse.warehouse.calendar import load_date_dimension
from tillhouse.warehouse.dimensions import (
    load_customer_history,
    load_customers,
    load_products,
    load_stores,
    build_default_promotion,
)
from tillhouse.warehouse.facts import load_facts, load_first_facts, rebuild_facts
from tillhouse.warehouse.marks import ETL_CONTROL, read_watermark, init_watermark
from tillhouse.warehouse.model import (
    DIM_DATE,
    DIM_PROMOTION,
    DIMENSIONS,
    FACT_SALES,
    QUARANTINE,
)

# The fact table's control totals after each successful run; run_id references the run's audit row.
RUN_LOG = Table(
    "etl_run_log",
    {
        "run_id": "bigint not null",
        "table_name": "string not null",
        "started_at": "timestamp not null",
        "finished_at": "timestamp",
        "rows_loaded": "bigint",
        "fact_revenue": "decimal(22,2)",
        "high_water_mark": "timestamp",
        "status": "string not null",
    },
    defaults={"table_name": FACT_SALES.name, "status": "success"},
)

WAREHOUSE_TABLES = (*DIMENSIONS, FACT_SALES, QUARANTINE, ETL_CONTROL, AUDIT, RUN_LOG)


def create_warehouse(catalog: Catalog) -> None:
    """Create the star schema and control tables on first use, and initialize the fact table's watermark."""
    if not all(map(catalog.exists, WAREHOUSE_TABLES)):
        with catalog.release():
            catalog.create(*WAREHOUSE_TABLES)
            init_watermark(catalog, FACT_SALES)


def load_dimensions(
    catalog: Catalog,
    data: Extracts,
    today: date,
    *,
    from_change_feed: bool = False,
    among: DataFrame | None = None,
    with_products: bool = True,
) -> None:
    """Load the dimensions concurrently and publish them in one release.

    Customer changes are effective ``today`` when loaded from the extract, or at their change timestamps when
    loaded from the change feed. ``among`` limits a change feed load to the given customer IDs. The date
    dimension and the default promotion are static, so they are written only once.
    """
    load_from_feed = partial(load_customer_history, among=among)
    load_from_extract = partial(load_customers, today=today)
    steps = [
        partial(loader, catalog, data)
        for loader in (
            load_stores,
            load_from_feed if from_change_feed else load_from_extract,
        )
    ]
    if with_products:
        steps.append(lambda: load_products(catalog, data, today))
    if not catalog.paths(DIM_DATE):
        steps.append(lambda: load_date_dimension(catalog))
    if not catalog.paths(DIM_PROMOTION):
        steps.append(
            lambda: catalog.append(
                DIM_PROMOTION, build_default_promotion(catalog.spark)
            )
        )
    with catalog.release():
        run_concurrently(catalog.spark, *steps)


def get_last_load_time(catalog: Catalog) -> datetime | None:
    """Return the ``as_of`` timestamp of the latest successful load, or None if there is none."""
    micros = catalog.progress(LOAD_STEP)
    return None if micros is None else from_micros(micros)


@contextmanager
def load_run(catalog: Catalog, as_of: datetime) -> Iterator[StepRun]:
    """Run a block as one load, publishing its changes, audit row and run log row atomically.

    ``as_of`` must not be earlier than the previous load's, since an SCD Type 2 version cannot end before
    one that is already stored.
    """
    last_load_time = get_last_load_time(catalog)
    if last_load_time and to_utc(as_of) < last_load_time:
        raise ValueError(
            f"cannot load as of {as_of}: the warehouse is already at {last_load_time}"
        )
    create_warehouse(catalog)
    previous_paths = set(catalog.paths(FACT_SALES))
    with audited(catalog, LOAD_STEP, as_of) as run:
        yield run
        _log_totals(catalog, run, _compute_fact_totals(catalog, previous_paths))
        catalog.record_progress(LOAD_STEP, to_micros(as_of))


def load_warehouse(
    catalog: Catalog,
    data: Extracts,
    as_of: datetime,
    lookback: timedelta = timedelta(0),
    *,
    from_mark: bool = False,
) -> None:
    """Load dimensions, then the facts after the watermark. A rerun adds only an audit row and a run log row.

    The initial load has no lower bound, so even sales with implausibly old dates are accounted for. Set
    ``from_mark`` to start it from the watermark, as incremental loads do.
    """
    today = to_utc(as_of).date()
    is_initial_load = get_last_load_time(catalog) is None
    with load_run(catalog, as_of) as run:
        load_dimensions(catalog, data, today, with_products=not is_initial_load)
        if is_initial_load:
            lower_bound = (
                read_watermark(catalog, FACT_SALES) - lookback if from_mark else None
            )
            run.counts = load_first_facts(catalog, data, today, lower_bound)
        else:
            run.counts = load_facts(catalog, data, today, lookback)


def rebuild_warehouse(catalog: Catalog, data: Extracts, today: date) -> None:
    """Rebuild customer history from the change feed and fully reload the facts from the source."""
    is_initial_load = get_last_load_time(catalog) is None
    with load_run(catalog, start_of_day(today)) as run:
        load_dimensions(
            catalog,
            data,
            today,
            from_change_feed=True,
            with_products=not is_initial_load,
        )
        run.counts = (load_first_facts if is_initial_load else rebuild_facts)(
            catalog, data, today
        )


def _compute_fact_totals(catalog: Catalog, previous_paths: set[str]) -> DataFrame:
    """Compute the fact table's row count and revenue incrementally to avoid a full scan.

    Data directories are immutable, so the result is the last logged totals, plus the totals of the
    directories this run added, minus the totals of those it replaced.
    """

    def read_signed_measures(paths: set[str], sign: str) -> DataFrame:
        facts = read_folders(catalog.spark, FACT_SALES, sorted(paths))
        return facts.selectExpr(
            f"{sign}1 AS rows_loaded", f"{sign}line_amount AS fact_revenue"
        )

    current_paths = set(catalog.paths(FACT_SALES))
    previous_totals = (
        catalog.read(RUN_LOG)
        .orderBy(desc("run_id"))
        .limit(1)
        .select("rows_loaded", "fact_revenue")
    )
    totals_and_deltas = union_all(
        [
            previous_totals,
            read_signed_measures(current_paths - previous_paths, "+"),
            read_signed_measures(previous_paths - current_paths, "-"),
        ]
    )
    return totals_and_deltas.agg(
        zero_if_null(F.sum("rows_loaded")).alias("rows_loaded"),
        total("fact_revenue").alias("fact_revenue"),
    )


def _log_totals(catalog: Catalog, run: StepRun, totals: DataFrame) -> None:
    run_metadata = {
        "run_id": lit(run.run_id),
        "started_at": timestamp_literal(run.started_at),
        "finished_at": timestamp_literal(run.now()),
        "high_water_mark": timestamp_literal(read_watermark(catalog, FACT_SALES)),
    }
    catalog.append(RUN_LOG, totals.withColumns(run_metadata))
