from datetime import timedelta

from tests.support import parse_utc, day, create_df, collect_rows
from tillhouse.functions.dates import (
    date_key,
    fiscal_quarter,
    fiscal_year,
    period_start,
    utc_day,
    utc_month,
    format_utc,
    in_time_range,
)

TIMESTAMPS = [
    parse_utc("1969-12-31 23:59:59.5"),
    parse_utc("2025-01-31 23:59:59.999999"),
    parse_utc("2025-02-01"),
    parse_utc("2025-03-09 02:30"),
]


def test_date_functions_use_utc_regardless_of_session_time_zone(spark):
    df = create_df(spark, [(ts,) for ts in TIMESTAMPS], time="timestamp")
    derived_cols = (
        utc_day("time"),
        utc_month("time"),
        period_start("time", timedelta(hours=1)),
        format_utc("time"),
    )
    assert collect_rows(df, *derived_cols, date_key(utc_day("time"))) == [
        (
            ts.date(),
            ts.date().replace(day=1),
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y-%m-%d %H:%M:%S}",
            int(f"{ts:%Y%m%d}"),
        )
        for ts in TIMESTAMPS
    ]


def test_time_range_includes_start_and_excludes_end(spark):
    df = create_df(spark, [(ts,) for ts in TIMESTAMPS], time="timestamp")
    assert collect_rows(df.filter(in_time_range("time", None, TIMESTAMPS[2]))) == [
        (TIMESTAMPS[0],),
        (TIMESTAMPS[1],),
    ]
    assert collect_rows(
        df.filter(in_time_range("time", TIMESTAMPS[2], TIMESTAMPS[3]))
    ) == [(TIMESTAMPS[2],)]


def test_fiscal_year_start_month_is_configurable(spark):
    df = create_df(
        spark,
        [(day("2025-01-31"),), (day("2025-02-01"),), (day("2025-10-31"),)],
        day="date",
    )
    fiscal_cols = (
        fiscal_year("day"),
        fiscal_quarter("day"),
        fiscal_year("day", 10),
        fiscal_quarter("day", 10),
    )
    assert collect_rows(df, *fiscal_cols) == [
        (2024, 4, 2024, 2),
        (2025, 1, 2024, 2),
        (2025, 3, 2025, 1),
    ]
