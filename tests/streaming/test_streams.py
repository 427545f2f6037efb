"""Tests that streaming jobs match their equivalent SQL regardless of arrival order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    collect_multiset,
    line,
    money,
    order,
    collect_rows,
    save,
    staged,
    list_table_files,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import ALL_EXTRACTS
from tillhouse.streaming.customers import stream_customer_versions
from tillhouse.streaming.orders import (
    LIVE_QUARANTINE,
    stream_fact_load,
    stream_order_returns,
    stream_store_hourly_revenue,
)
from tillhouse.streaming.tills import (
    stream_line_dedup,
    stream_reject_rate_alerts,
    stream_staging_validation,
)
from tillhouse.warehouse.audit import AUDIT
from tillhouse.warehouse.staging import CLEAN_SALES

STREAM_SOURCES = {
    stream_customer_versions: ["customer_updates"],
    stream_fact_load: ["store_orders"],
    stream_line_dedup: ["staged_sales"],
    stream_order_returns: ["store_orders", "order_updates"],
    stream_reject_rate_alerts: ["staged_sales"],
    stream_staging_validation: ["staged_sales"],
    stream_store_hourly_revenue: ["store_orders"],
}


@pytest.mark.parametrize("job", STREAM_SOURCES)
def test_matches_sql_with_out_of_order_input_and_restart(spark, mixed, data, root, job):
    for table in ALL_EXTRACTS:
        if table.name not in STREAM_SOURCES[job]:
            data.add_file(table.name, mixed.table(table.name))
    for batch_index in (0, 1):
        for source in STREAM_SOURCES[job]:
            rows = mixed.table(source)
            data.add_file(
                source,
                rows.take(
                    Random(3).sample(range(len(rows)), len(rows))[batch_index::2]
                ),
            )
        result_df = job(spark, data.path, root)
    assert_matches_sql(result_df, job, mixed.path)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, data, root, monkeypatch, published
):
    def fail_on_publish(catalog):
        if published:
            original_publish(catalog)
        raise ConnectionError("cluster lost")

    data.add(store_orders=[order(1, "2025-01-01")], order_lines=[line(1, 1)])
    original_publish = Catalog._publish
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cluster lost"
    ):
        patch.setattr(Catalog, "_publish", fail_on_publish)
        stream_store_hourly_revenue(spark, data.path, root)
    assert collect_rows(
        stream_store_hourly_revenue(spark, data.path, root), "orders", "revenue"
    ) == [(1, money("2.50"))]


def test_late_update_between_identical_updates_splits_version(spark, data, root):
    def load_city_history():
        versions_df = stream_customer_versions(spark, data.path, root)
        return [
            city for _, city in sorted(collect_rows(versions_df, "valid_from", "city"))
        ]

    data.add(customer_updates=[save(1, 1, "2025-01-01"), save(2, 1, "2025-03-01")])
    assert load_city_history() == ["Ashmere"]
    data.add(customer_updates=[save(3, 1, "2025-02-01", city="Dunholt")])
    assert load_city_history() == ["Ashmere", "Dunholt", "Ashmere"]


def test_streams_quarantine_invalid_rows_and_audit_each_batch(spark, data, root):
    data.add_shop().add(
        store_orders=[order(1, "2025-01-01", store_id=99), order(2, "2033-01-01")],
        order_lines=[line(1, 1), line(2, 2)],
        staged_sales=[staged(1), staged(2, quantity=0)],
    )
    assert stream_fact_load(spark, data.path, root).isEmpty()
    for _ in range(2):
        stream_staging_validation(spark, data.path, root)

    catalog = Catalog(spark, root)
    reasons = dict(
        collect_rows(catalog.read(LIVE_QUARANTINE), "order_line_id", "reason")
    )
    assert reasons == {1: "unknown_store", 2: "outside_calendar"}
    assert collect_multiset(
        catalog.read(AUDIT), "status", "rows_read", "rows_rejected"
    ) == {("success", 2, 1): 1}

    audit_files = list_table_files(spark, root, AUDIT)
    stream_staging_validation(spark, data.add(staged_sales=[staged(3)]).path, root)
    assert {*audit_files} < {*list_table_files(spark, root, AUDIT)}
    assert collect_multiset(Catalog(spark, root).read(CLEAN_SALES), "batch") == {
        ("stream-2025-09-01",): 2
    }


def test_polling_stream_processes_new_files_until_stopped(spark, data, root):
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_line_dedup, spark, data.path, root, poll=timedelta(seconds=1)
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            data.add(staged_sales=[staged(1), staged(1, received="2025-10-01")])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result(), "order_line_id") == [(1,)]
