"""Nightly incremental warehouse loads from the records that each feed delivered since the previous run.

The standard load uses a watermark on the sale time, so it misses late-arriving orders and never retracts a fact.
This load stores a fingerprint for each partition of every feed. Each run detects the partitions that changed since
the previous run, regardless of event time, and restates the affected orders from all data available by then.
The resulting facts are therefore independent of the number of earlier runs.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from tillhouse.functions.dates import (
    OPEN_END,
    date_key,
    fixed_day,
    start_of_day,
    period_number,
    utc_day,
    in_time_range,
)
from tillhouse.jobs import TODAY, job
from tillhouse.operators.changes import (
    FINGERPRINT_COLUMNS,
    find_changed_partitions,
    compute_fingerprints,
)
from tillhouse.operators.constraints import assert_checks_pass
from tillhouse.operators.joins import build_key_range_filter, lookup, sparse_lookup
from tillhouse.operators.merge import latest_per_key, union_all, update_from
from tillhouse.runtime.scratch import Materializer, materialize, working_tables
from tillhouse.runtime.session import prefer_hash_joins, run_concurrently
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import (
    CUSTOMER_UPDATE_ARRIVALS,
    ORDER_UPDATE_ARRIVALS,
    Extracts,
)
from tillhouse.sources.table import Table
from tillhouse.warehouse.audit import AUDIT, RowCounts
from tillhouse.warehouse.facts import rebuild_facts, restate_facts
from tillhouse.warehouse.load import (
    RUN_LOG,
    get_last_load_time,
    load_dimensions,
    load_run,
)
from tillhouse.warehouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    QUARANTINE,
)
from tillhouse.warehouse.orders import prune_lines_by_order_range, with_final_status
from tillhouse.warehouse.staging import flag_violations

# The arrival timestamp column of each feed.
ARRIVAL_TIME_COLUMNS = {
    "orders": "recorded_at",
    "customer_updates": "arrived_at",
    "order_updates": "arrived_at",
    "staged_sales": "received_at",
}
ARRIVAL_LOGS = {
    "customer_updates": CUSTOMER_UPDATE_ARRIVALS,
    "order_updates": ORDER_UPDATE_ARRIVALS,
}

# The columns included in each source's fingerprints. Sources are partitioned by the first column, an ID or
# timestamp that increases as rows arrive, so that each night's rows fall into only a few partitions.
FINGERPRINTED_COLUMNS = {
    "orders": ["recorded_at"],
    "customer_updates": ["update_id"],
    "order_updates": ["update_id"],
    "staged_sales": ["received_at"],
    "customers": ["customer_id", "city", "segment"],
}
_PART_ID_BITS = 10
_PART_INTERVAL = timedelta(hours=1)

APPLIED_PARTS = Table(
    "applied_source_parts",
    {"source": "string", "part": "bigint", **FINGERPRINT_COLUMNS},
)

CORRECTABLE_COLUMNS = ("product_id", "quantity", "line_amount")
DIMENSIONS_BY_NATURAL_KEY = {
    "customer_id": DIM_CUSTOMER,
    "product_id": DIM_PRODUCT,
    "store_id": DIM_STORE,
}


def with_arrival_times(data: Extracts) -> Extracts:
    """Add ``arrived_at`` to both change feeds, using the logged arrival time and falling back to ``changed_at``."""
    feeds, available_tables = {}, data.tables()
    for name, log in ARRIVAL_LOGS.items():
        joined = lookup(
            getattr(data, name),
            data.read(log) if log in available_tables else log.empty(data.spark),
            "update_id",
        )
        feeds[name] = materialize(
            joined.withColumn("arrived_at", coalesce("arrived_at", "changed_at"))
        )
    return data.replacing(**feeds)


def filter_arrived_before(data: Extracts, cutoff: datetime) -> Extracts:
    """Filter each feed to the rows that arrived before ``cutoff``."""
    feeds = {
        name: getattr(data, name).filter(in_time_range(column, None, cutoff))
        for name, column in ARRIVAL_TIME_COLUMNS.items()
    }
    return data.replacing(**feeds)


def get_final_load_date(data: Extracts) -> date | None:
    """Return the earliest load date that includes every row of every feed."""
    times = union_all(
        getattr(data, name).select(col(column).alias("time"))
        for name, column in ARRIVAL_TIME_COLUMNS.items()
    )
    (last_day,) = times.agg(utc_day(F.max("time"))).first()
    return last_day and min(last_day, OPEN_END - timedelta(days=1)) + timedelta(days=1)


def apply_line_corrections(snapshot: Extracts, persist: Materializer) -> DataFrame:
    """Update each order line from its latest valid staged record.

    A line can only change if a staged record differs from it, so only those lines' records are validated and ranked.
    """
    keys = ["order_id", "order_line_id"]
    values = struct(*CORRECTABLE_COLUMNS)
    is_changed = values != col("as_ordered")
    staged = snapshot.staged_sales
    original_lines = prune_lines_by_order_range(snapshot.lines, staged).select(
        *keys, values.alias("as_ordered")
    )
    compared = lookup(
        staged.select(*keys, *CORRECTABLE_COLUMNS), original_lines, keys, "inner"
    )
    changed_lines = persist(
        compared.filter(is_changed).select(original_lines.columns).distinct()
    )
    candidates = persist(
        sparse_lookup(staged, changed_lines.select(keys), keys, "left_semi")
    )
    valid = (
        flag_violations(candidates, snapshot)
        .filter("violation IS NULL")
        .select(*keys, "received_at", *CORRECTABLE_COLUMNS)
    )
    corrections = (
        latest_per_key(valid, keys, ["received_at"])
        .join(changed_lines, keys)
        .filter(is_changed)
    )
    return update_from(
        snapshot.lines,
        persist(corrections.select("order_line_id", *CORRECTABLE_COLUMNS)),
        "order_line_id",
    )


def run_nightly_load(catalog: Catalog, data: Extracts, load_date: date) -> None:
    """Apply all pending changes that arrived before ``load_date`` as one audited release.

    The last completed load date is rerun only if its source data has changed since.
    """
    snapshot = filter_arrived_before(data, start_of_day(load_date))
    applied_fingerprints = catalog.read(APPLIED_PARTS)
    with working_tables(catalog.spark) as persist, prefer_hash_joins(catalog.spark):
        fingerprints = persist(
            union_all(
                _compute_source_fingerprints(snapshot, source)
                for source in FINGERPRINTED_COLUMNS
            )
        )
        changed_parts = persist(
            find_changed_partitions(fingerprints, applied_fingerprints)
        )
        if (
            start_of_day(load_date) == get_last_load_time(catalog)
            and changed_parts.isEmpty()
        ):
            return
        with load_run(catalog, start_of_day(load_date)) as run:
            if catalog.exists(APPLIED_PARTS):
                run.counts = _apply_changes(
                    catalog,
                    snapshot,
                    _filter_by_parts(snapshot, changed_parts),
                    load_date,
                    persist,
                )
            else:
                load_dimensions(catalog, snapshot, load_date, from_change_feed=True)
                run.counts = rebuild_facts(
                    catalog, _with_current_state(catalog, snapshot, persist), load_date
                )
            catalog.replace(APPLIED_PARTS, fingerprints)


def _with_part_id(snapshot: Extracts, source: str) -> DataFrame:
    df = getattr(snapshot, source)
    partition_column = FINGERPRINTED_COLUMNS[source][0]
    is_timestamp = dict(df.dtypes)[partition_column] == "timestamp"
    part_id = (
        period_number(partition_column, _PART_INTERVAL)
        if is_timestamp
        else shiftright(partition_column, _PART_ID_BITS)
    )
    return df.withColumn("part", part_id)


def _compute_source_fingerprints(snapshot: Extracts, source: str) -> DataFrame:
    return compute_fingerprints(
        _with_part_id(snapshot, source), col("part"), FINGERPRINTED_COLUMNS[source]
    ).withColumn("source", lit(source))


def _filter_by_parts(snapshot: Extracts, parts: DataFrame) -> Extracts:
    """Filter each fingerprinted source to the given partitions."""
    part_ids = {
        source: parts.filter(col("source") == source).select("part")
        for source in FINGERPRINTED_COLUMNS
    }
    return snapshot.replacing(
        **{
            name: lookup(
                _with_part_id(snapshot, name), part_ids[name], "part", "left_semi"
            )
            for name in part_ids
        }
    )


def _filter_by_order_ids(
    snapshot: Extracts, order_ids: DataFrame, persist: Materializer
) -> Extracts:
    """Filter the extracts to the given orders, materializing the results to avoid rescanning the sources."""
    names = ("orders", "lines", "order_updates", "staged_sales")
    in_key_range = build_key_range_filter(order_ids, "order_id")

    def filter_source(name: str) -> DataFrame:
        return persist(
            sparse_lookup(
                getattr(snapshot, name).filter(in_key_range),
                order_ids,
                "order_id",
                "left_semi",
            )
        )

    return snapshot.replacing(
        **dict(
            zip(
                names,
                run_concurrently(
                    snapshot.spark, *(partial(filter_source, name) for name in names)
                ),
            )
        )
    )


def _with_current_state(
    catalog: Catalog, snapshot: Extracts, persist: Materializer
) -> Extracts:
    """Return the extracts with final order statuses and line corrections applied."""
    with_current_customers = snapshot.replacing(
        customers=catalog.read(DIM_CUSTOMER).filter("is_current")
    )
    orders, lines = run_concurrently(
        catalog.spark,
        lambda: persist(
            with_final_status(
                snapshot.orders.drop("recorded_at"), snapshot.order_updates
            )
        ),
        lambda: apply_line_corrections(with_current_customers, persist),
    )
    return snapshot.replacing(orders=orders, lines=lines)


def _apply_changes(
    catalog: Catalog,
    snapshot: Extracts,
    changes: Extracts,
    load_date: date,
    persist: Materializer,
) -> RowCounts:
    """Rebuild changed customers' versions and restate the orders affected by the changes or by new dimension members."""
    previous_dims = {
        key: catalog.read(dimension)
        for key, dimension in DIMENSIONS_BY_NATURAL_KEY.items()
    }
    customer_ids = persist(
        changes.customers.select("customer_id")
        .union(changes.customer_updates.select("customer_id"))
        .distinct()
    )
    load_dimensions(
        catalog, snapshot, load_date, from_change_feed=True, among=customer_ids
    )

    old, new = (
        lookup(
            versions.select("customer_key", "customer_id", "valid_from"),
            customer_ids,
            "customer_id",
            "left_semi",
        )
        for versions in (previous_dims["customer_id"], catalog.read(DIM_CUSTOMER))
    )
    removed = persist(old.subtract(new))
    change_dates = persist(
        removed.union(new.subtract(old))
        .groupBy("customer_id")
        .agg(F.min("valid_from").alias("moved_from"))
    )
    (min_change_date,) = change_dates.agg(
        coalesce(F.min("moved_from"), fixed_day(OPEN_END))
    ).first()
    recent_orders = lookup(
        snapshot.orders.filter(
            in_time_range("order_ts", start_of_day(min_change_date), None)
        ),
        change_dates,
        "customer_id",
        "inner",
    )
    affected_dfs = [changes.orders, changes.order_updates, changes.staged_sales]
    affected_dfs.append(recent_orders.filter(utc_day("order_ts") >= col("moved_from")))
    # A line or correction that referenced a missing dimension member may now be valid.
    for key, source_df in {
        "customer_id": customer_ids,
        "product_id": snapshot.products,
        "store_id": snapshot.stores,
    }.items():
        new_keys = persist(
            lookup(
                source_df.select(key), previous_dims[key].select(key), key, "left_anti"
            )
        )
        candidate_dfs = (
            []
            if new_keys.isEmpty()
            else [snapshot.staged_sales, catalog.read(QUARANTINE)]
        )
        affected_dfs += [lookup(df, new_keys, key, "left_semi") for df in candidate_dfs]

    order_ids = persist(
        union_all(df.select("order_id") for df in affected_dfs).distinct()
    )
    counts = restate_facts(
        catalog,
        _with_current_state(
            catalog, _filter_by_order_ids(snapshot, order_ids, persist), persist
        ),
        load_date,
        persist,
    )

    facts_to_check = catalog.read(FACT_SALES).filter(
        col("date_key") >= date_key(fixed_day(min_change_date))
    )
    orphan_count = (
        0
        if removed.isEmpty()
        else lookup(facts_to_check, removed, "customer_key", "left_semi").count()
    )
    assert_checks_pass({"no_orphan_customers": orphan_count}, FACT_SALES.name)
    return counts


@job
def warehouse_nightly_replay(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    *,
    first_night: date = TODAY - timedelta(days=1),
    last_night: date = TODAY,
    catch_up_to: date | None = None,
) -> DataFrame:
    """Backfill the warehouse one night at a time, with late orders, returns, till corrections and customer changes.

    The first run loads all prior history. After ``last_night``, a catch-up run loads all remaining data,
    or only what arrived before ``catch_up_to``. Dates before the last load are skipped, so an interrupted
    backfill resumes where it stopped. Returns each run's row counts and the resulting fact totals.
    """
    data = with_arrival_times(Extracts(spark, data_dir))
    catalog = Catalog(spark, root)
    last_load = get_last_load_time(catalog)
    last_load_date = last_load.date() if last_load else date.min
    load_dates = {
        first_night + timedelta(days=offset)
        for offset in range((last_night - first_night).days + 1)
    }
    final_date = max(
        last_load_date,
        last_night,
        catch_up_to or get_final_load_date(data) or last_night,
    )
    for load_date in sorted(
        {
            final_date,
            *(load_date for load_date in load_dates if load_date > last_load_date),
        }
    ):
        run_nightly_load(catalog, data, load_date)

    totals = catalog.read(RUN_LOG).selectExpr(
        "run_id", "rows_loaded AS fact_rows", "fact_revenue"
    )
    return (
        catalog.read(AUDIT)
        .join(totals, "run_id")
        .orderBy("run_id")
        .select(
            utc_day("started_at"),
            "rows_loaded",
            "rows_rejected",
            "fact_rows",
            "fact_revenue",
        )
        .toDF(
            "night", "facts_written", "lines_quarantined", "fact_rows", "fact_revenue"
        )
    )
