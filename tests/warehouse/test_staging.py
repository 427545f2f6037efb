import json
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import parse_utc, collect_multiset, collect_rows, save, staged
from tillhouse.plans.quality.staging import (
    dead_letter_capture,
    dead_letter_replay,
    staging_validation,
)
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.audit import AUDIT
from tillhouse.warehouse.staging import (
    CLEAN_SALES,
    DEAD_LETTERS,
    SALE_LINE,
    validate_staging,
)

# Staged sales rows, most deliberately invalid, mapped to the first rule each violates (None if valid).
VIOLATIONS = {
    staged(1, price="0.00", amount="0.00"): None,
    staged(2, amount="9.99"): None,
    staged(3, ids=(99, 1, 1), quantity=0, price="-1.00"): "quantity_not_positive",
    staged(4, price=None, amount="9999999999.99"): "unit_price_invalid",
    staged(5, amount="-0.01"): "line_amount_invalid",
    staged(6, ids=(None, 1, 1)): "unknown_customer",
    staged(7, ids=(2, 1, 1)): "unknown_customer",
    staged(8, ids=(2, 1, 99)): "unknown_customer",
    staged(9, ids=(1, 99, 99)): "unknown_product",
    staged(10, ids=(1, 1, 99)): "unknown_store",
}
REJECTED = {row: rule for row, rule in VIOLATIONS.items() if rule}


@pytest.fixture
def tills(data):
    return data.add_shop().add(
        staged_sales=VIOLATIONS, customer_updates=[save(1, 2, "2025-08-01")]
    )


def test_batch_rerun_overwrites_only_its_own_rows(spark, tills, root):
    for batch in ("monday", "tuesday 06:00", "monday"):
        result_df = staging_validation(spark, tills.path, root, batch=batch)
    assert collect_multiset(result_df) == {
        (*row[:-1], rule): 1 for row, rule in VIOLATIONS.items()
    }

    catalog = Catalog(spark, root)
    assert collect_multiset(catalog.read(CLEAN_SALES), "batch") == {
        ("monday",): 2,
        ("tuesday 06:00",): 2,
    }
    dead_letter_ids = collect_multiset(catalog.read(DEAD_LETTERS), "dead_letter_id")
    assert len(dead_letter_ids) == dead_letter_ids.total() == 2 * len(REJECTED)
    assert collect_multiset(
        catalog.read(AUDIT), "rows_read", "rows_loaded", "rows_rejected"
    ) == {(10, 2, 8): 3}


def test_valid_rows_and_dead_letters_are_committed_atomically(spark, tills, root):
    def fail_after_dead_letters(table):
        if table is DEAD_LETTERS:
            raise ConnectionError

    failing_catalog = Catalog(spark, root, after_write=fail_after_dead_letters)
    with pytest.raises(ConnectionError):
        validate_staging(
            failing_catalog,
            Extracts(spark, tills.path),
            "monday",
            parse_utc("2025-09-02"),
        )
    assert [table.name for table in Catalog(spark, root).tables()] == [AUDIT.name]


def test_dead_letters_preserve_rejected_rows_as_json_including_duplicates(
    spark, tills, root
):
    tills.add(staged_sales=VIOLATIONS)
    dead_letter_capture(spark, tills.path, root)
    dead_letters = collect_rows(dead_letter_capture(spark, tills.path, root))

    assert (
        len({dead_letter_id for dead_letter_id, *_ in dead_letters})
        == len(dead_letters)
        == 2 * len(REJECTED)
    )
    expected = {
        row[1]: {**dict(zip(SALE_LINE.columns, row)), "violation": rule}
        for row, rule in REJECTED.items()
    }
    for _, rejected_at, source, rule, line_id, raw_row in dead_letters:
        payload = json.loads(raw_row, parse_float=Decimal)
        assert {
            **payload,
            "sale_ts": datetime.fromisoformat(payload["sale_ts"]),
        } == expected[line_id]
        assert (rejected_at, source, rule) == (
            parse_utc("2025-12-01"),
            "staging.sales",
            payload["violation"],
        )


def test_replay_loads_valid_rows_once_and_requeues_invalid_rows(spark, tills, root):
    def replay():
        return dict(
            collect_rows(
                dead_letter_replay(spark, tills.path, root),
                "order_line_id",
                "violation",
            )
        )

    staging_validation(spark, tills.path, root)
    first_replay, second_replay = replay(), replay()

    assert (first_replay[7], first_replay[8]) == (None, "unknown_store")
    assert second_replay == {
        line_id: rule for line_id, rule in first_replay.items() if rule
    }
    catalog = Catalog(spark, root)
    assert (
        dict(collect_rows(catalog.read(DEAD_LETTERS), "order_line_id", "rule_violated"))
        == second_replay
    )
    assert sorted(collect_rows(catalog.read(CLEAN_SALES), "order_line_id")) == [
        (1,),
        (2,),
        (7,),
    ]
