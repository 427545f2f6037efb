"""Test temporal operators against day-by-day reference implementations, covering overlaps, gaps and inverted intervals."""

from collections import Counter
from datetime import date, timedelta
from random import Random

import pytest

from tests.support import collect_multiset, create_df, collect_rows
from tillhouse.operators.temporal import (
    SHORT_HISTORY_THRESHOLD,
    attach_version,
    count_gaps_and_overlaps,
    get_month_end_versions,
)

DAYS = [date(2023, 12, 20) + timedelta(days=n) for n in range(150)]
KEYS = range(12)


def generate_versions(num_hot_key_versions):
    rng = Random(num_hot_key_versions)
    keys = [0] * num_hot_key_versions + [rng.choice(KEYS[1:-1]) for _ in range(30)]
    starts = [rng.choice(DAYS[5:100]) for _ in keys]
    durations = [timedelta(days=rng.choice([-3, 0, 1, 1, 2, 2, 3, 45])) for _ in keys]
    return [
        (key, n, start, start + duration)
        for n, (key, start, duration) in enumerate(zip(keys, starts, durations))
    ]


def create_versions_df(spark, versions):
    return create_df(
        spark, versions, key="int", number="int", valid_from="date", valid_to="date"
    )


def find_versions_as_of(versions, key, day):
    return [
        number
        for version_key, number, start, end in versions
        if version_key == key and start <= day < end
    ]


@pytest.mark.parametrize(
    "busiest",
    [3, 3 * SHORT_HISTORY_THRESHOLD],
    ids=["short histories", "one long history"],
)
def test_point_in_time_join_selects_highest_valid_version(spark, busiest):
    versions = generate_versions(busiest)
    probes = [(key, day) for key in KEYS for day in DAYS]
    joined_df = attach_version(
        create_df(spark, probes, key="int", day="date"),
        create_versions_df(spark, versions),
        key="key",
        day="day",
        columns=["number"],
    )
    assert collect_multiset(joined_df) == Counter(
        (*probe, max(find_versions_as_of(versions, *probe), default=None))
        for probe in probes
    )


@pytest.mark.parametrize(
    "first",
    [date(2024, 1, 9), date(2019, 2, 1)],
    ids=["three months", "over five years"],
)
def test_month_end_snapshots_select_highest_valid_version(spark, first):
    versions = generate_versions(40)
    last = date(2024, 3, 31)
    snapshots_df = get_month_end_versions(
        create_versions_df(spark, versions),
        key="key",
        columns=["number"],
        first_month=first,
        last_month=last,
    )
    probes = [
        (key, day)
        for key in KEYS
        for day in DAYS
        if first <= day <= last and (day + timedelta(days=1)).day == 1
    ]
    assert collect_multiset(snapshots_df) == Counter(
        (*probe, max(matches))
        for probe in probes
        if (matches := find_versions_as_of(versions, *probe))
    )


def test_counts_overlap_and_gap_days(spark):
    versions = generate_versions(40)
    expected = set()
    for key in KEYS:
        version_counts = [len(find_versions_as_of(versions, key, day)) for day in DAYS]
        covered_indices = [index for index, count in enumerate(version_counts) if count]
        if covered_indices:
            expected.add(
                (
                    key,
                    sum(count > 1 for count in version_counts),
                    version_counts[covered_indices[0] : covered_indices[-1]].count(0),
                )
            )
    assert (
        set(
            collect_rows(
                count_gaps_and_overlaps(create_versions_df(spark, versions), "key")
            )
        )
        == expected
    )
