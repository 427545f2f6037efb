"""Watermarks for incremental loads: the latest extracted timestamp for each target table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import col, greatest, unix_micros

from tillhouse.functions.dates import (
    OPEN_START,
    from_micros,
    timestamp_literal,
    start_of_day,
)
from tillhouse.operators.merge import update_where
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.table import Table, UniqueConstraint

ETL_CONTROL = Table(
    "etl_control",
    {"table_name": "string not null", "high_water_mark": "timestamp not null"},
    unique=[UniqueConstraint(["table_name"])],
)

INITIAL_WATERMARK = start_of_day(OPEN_START)


def init_watermark(
    catalog: Catalog, target: Table, watermark: datetime = INITIAL_WATERMARK
) -> None:
    """Insert a control row for the target table if it does not have one."""
    control_row = ETL_CONTROL.row(
        catalog.spark, table_name=target.name, high_water_mark=watermark
    )
    catalog.append(
        ETL_CONTROL,
        control_row.join(catalog.read(ETL_CONTROL), "table_name", "left_anti"),
    )


def read_watermark(catalog: Catalog, target: Table) -> datetime:
    """Return the target table's watermark. Filtering on it as a literal lets scans skip older files."""
    control_rows = catalog.read(ETL_CONTROL).filter(col("table_name") == target.name)
    row = control_rows.select(unix_micros("high_water_mark")).first()
    if row is None:
        raise LookupError(f"{target.name} has no high-water mark under {catalog.root}")
    return from_micros(row[0])


def advance_watermark(catalog: Catalog, target: Table, watermark: datetime) -> None:
    """Advance the target table's watermark. It never moves backward."""
    assignments = {
        "high_water_mark": greatest("high_water_mark", timestamp_literal(watermark))
    }
    catalog.replace(
        ETL_CONTROL,
        update_where(
            catalog.read(ETL_CONTROL), col("table_name") == target.name, assignments
        ),
    )
