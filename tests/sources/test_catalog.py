from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import collect_multiset, create_df, collect_rows
from tillhouse.operators.constraints import ConstraintViolation
from tillhouse.sources.catalog import Catalog, ConcurrentWriteError
from tillhouse.sources.table import (
    Partitioning,
    SchemaMismatchError,
    Table,
    UniqueConstraint,
)

STOCK = Table("stock", {"id": "bigint not null", "units": "int"}, defaults={"units": 1})
CONSTRAINED_STOCK = replace(
    STOCK,
    unique=[UniqueConstraint(["id"]), UniqueConstraint(["units"])],
    checks={"units_positive": "units > 0"},
)
STOCK_BY_UNITS = replace(STOCK, partitioning=Partitioning("units"))
STOCK_BY_ID_RANGE = replace(
    STOCK, partitioning=Partitioning.by_id_range("id", ids_per_range=10)
)


@pytest.fixture
def catalog(spark, root):
    return Catalog(spark, root)


@pytest.fixture
def stock(spark):
    return lambda *rows: create_df(spark, rows, id="bigint", units="int")


def test_missing_table_reads_as_empty_and_create_preserves_rows(catalog, stock):
    assert catalog.read(STOCK).dtypes == [("id", "bigint"), ("units", "int")]
    catalog.append(STOCK, stock((1, 5)).drop("units"))
    catalog.create(STOCK)
    assert collect_rows(catalog.read(STOCK)) == [(1, 1)]


def test_append_rejects_missing_column_without_default(catalog, stock):
    with pytest.raises(SchemaMismatchError, match="id"):
        catalog.append(STOCK, stock((1, 5)).drop("id"))


def test_release_is_atomic_for_readers(spark, root, catalog, stock):
    other_table = replace(STOCK, name="other")
    catalog.replace(STOCK, stock((1, 1)))
    snapshot_df = catalog.read(STOCK)
    with catalog.release():
        catalog.replace(
            STOCK, catalog.read(STOCK).selectExpr("id", "units + 1 AS units")
        )
        catalog.append(other_table, stock((9, 9)))
        concurrent_reader = Catalog(spark, root)

    assert (
        collect_rows(snapshot_df)
        == collect_rows(concurrent_reader.read(STOCK))
        == [(1, 1)]
    )
    assert not concurrent_reader.exists(other_table)
    assert [
        collect_rows(Catalog(spark, root).read(table)) for table in (STOCK, other_table)
    ] == [[(1, 2)], [(9, 9)]]


@pytest.mark.parametrize(
    ("rows", "failures"),
    [
        (
            [(None, 1), (2, 0), (3, -1), (4, None)],
            {"id not null": 1, "units_positive": 2},
        ),
        ([(2, 1), (2, 2), (2, 3), (66, 4)], {"unique id": 2}),
        ([(2, 7), (3, 7), (4, None), (5, None)], {"unique units": 1}),
    ],
)
def test_constraint_violation_rolls_back_release(
    spark, root, catalog, stock, rows, failures
):
    with pytest.raises(ConstraintViolation) as exc_info, catalog.release():
        catalog.append(CONSTRAINED_STOCK, stock((1, 1)))
        catalog.record_progress("feed", 1)
        catalog.append(CONSTRAINED_STOCK, stock(*rows))

    assert exc_info.value.failures == failures
    for reader in (catalog, Catalog(spark, root)):
        assert not reader.exists(CONSTRAINED_STOCK)
        assert reader.progress("feed") is None


@pytest.mark.parametrize(
    "table",
    [CONSTRAINED_STOCK, STOCK_BY_UNITS, STOCK_BY_ID_RANGE],
    ids=["plain", "by column", "by expression"],
)
def test_rejected_rows_are_returned_with_all_columns(catalog, stock, table):
    df = stock((1, 1), (None, 0), (1, -2), (12, 3)).selectExpr("*", "'extra' AS note")
    write_result = catalog.replace(table, df, reject="units <= 0")
    assert (write_result.count, write_result.rejected_count) == (2, 2)
    assert collect_multiset(catalog.read(table)) == Counter([(1, 1), (12, 3)])
    assert collect_multiset(write_result.rejected) == Counter(
        [(None, 0, "extra"), (1, -2, "extra")]
    )


def test_merge_rewrites_only_affected_partitions(catalog, stock):
    untouched_dir, affected_dir = catalog.replace(
        STOCK_BY_ID_RANGE, stock((1, 1), (11, 1))
    ).folders
    batch_df = stock((12, 2))
    catalog.merge(STOCK_BY_ID_RANGE, batch_df, batch_df.union)

    assert sorted(collect_rows(catalog.read(STOCK_BY_ID_RANGE))) == [
        (1, 1),
        (11, 1),
        (12, 2),
    ]
    assert untouched_dir in catalog.paths(STOCK_BY_ID_RANGE)
    assert catalog.superseded_folders() == [affected_dir]
    assert Path(affected_dir).exists()


def test_replace_partitions_rejects_rows_outside_target_partitions(catalog, stock):
    with pytest.raises(ValueError, match="outside"):
        catalog.replace_partitions(STOCK_BY_UNITS, stock((1, 1), (2, 2)), {"1"})


@pytest.mark.parametrize(("table", "folders"), [(STOCK, 1), (STOCK_BY_UNITS, 2)])
def test_compaction_reduces_folder_count_and_preserves_rows(
    catalog, stock, table, folders
):
    catalog.append(table, stock((1, 1), (2, 2)))
    catalog.append(table, stock((3, 2)))
    catalog.compact(table)
    assert len(catalog.paths(table)) == folders
    assert sorted(collect_rows(catalog.read(table))) == [(1, 1), (2, 2), (3, 2)]


def test_stale_writer_raises_concurrent_write_error(spark, root, catalog):
    Catalog(spark, root).record_progress("feed", 1)
    with pytest.raises(ConcurrentWriteError):
        catalog.record_progress("feed", 2)
    assert Catalog(spark, root).progress("feed") == 1
