"""Slowly changing dimensions (SCD Type 2): version changes to tracked columns and overwrite the rest."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.dates import OPEN_END
from tillhouse.functions.rows import is_distinct_from
from tillhouse.operators.constraints import assert_checks_pass
from tillhouse.operators.joins import lookup
from tillhouse.operators.merge import update_where
from tillhouse.operators.numbering import assign_surrogate_keys, get_max_key


@dataclass(frozen=True)
class Scd2Config:
    """Key and change-tracking configuration for an SCD Type 2 dimension.

    A change in a ``tracked`` column expires the current version and creates a new one. Changes in ``refreshed``
    columns do not create a version, but a version is updated with their new values when it is expired.
    """

    natural_key: str
    surrogate_key: str
    tracked: Sequence[str]
    refreshed: Sequence[str] = ()


def build_new_versions(
    dim_df: DataFrame, extract_df: DataFrame, config: Scd2Config, effective_date: date
) -> DataFrame:
    """Build new versions, with surrogate keys, from an extract that has one row per natural key.

    A member has changed if any of its current rows differs in a tracked column; its new version starts
    on ``effective_date``. A member with no current row starts on the extract's ``valid_from``.
    """
    tracked = struct(*config.tracked)
    # All current rows match the extract if and only if both their minimum and maximum do.
    current_df = (
        dim_df.filter("is_current")
        .groupBy(config.natural_key)
        .agg(F.min(tracked).alias("_lowest"), F.max(tracked).alias("_highest"))
    )
    changes_df = (
        extract_df.join(current_df, config.natural_key, "left")
        .filter(
            is_distinct_from(tracked, col("_lowest"))
            | is_distinct_from(tracked, col("_highest"))
        )
        .withColumns(
            {
                "valid_from": when(
                    col("_lowest").isNull(), col("valid_from")
                ).otherwise(lit(effective_date)),
                "valid_to": lit(OPEN_END),
                "is_current": lit(True),
            }
        )
        .select([name for name in dim_df.columns if name != config.surrogate_key])
    )
    max_key = get_max_key(dim_df, config.surrogate_key)
    return assign_surrogate_keys(
        changes_df, config.surrogate_key, identity=[config.natural_key], after=max_key
    ).select(dim_df.columns)


def merge_new_versions(
    dim_df: DataFrame, new_versions_df: DataFrame, config: Scd2Config
) -> DataFrame:
    """Return the dimension with the new versions appended and the current rows they supersede expired."""
    successor = col("_successor")
    successors_df = new_versions_df.select(
        config.natural_key, struct("valid_from", *config.refreshed).alias("_successor")
    )
    updated_df = update_where(
        lookup(dim_df, successors_df, config.natural_key),
        col("is_current") & successor.isNotNull(),
        {
            "valid_to": successor["valid_from"],
            "is_current": lit(False),
            **{name: successor[name] for name in config.refreshed},
        },
    )
    return updated_df.select(dim_df.columns).unionByName(new_versions_df)


def build_history_from_states(states_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Build SCD Type 2 history from daily states, adding ``version``, ``valid_to`` and ``is_current``.

    ``states_df`` must have at most one row per natural key and ``valid_from`` date, where null marks the
    initial state. The size of each window partition is therefore bounded by the number of days.
    """
    window = Window.partitionBy(config.natural_key).orderBy(
        asc_nulls_first("valid_from")
    )
    tracked = struct(*config.tracked)
    changes_df = states_df.withColumn(
        "_opens", is_distinct_from(tracked, lag(tracked).over(window))
    ).filter("_opens")
    next_valid_from = lead("valid_from").over(window)
    refreshed_columns = {
        name: when(next_valid_from.isNull(), col(name)).otherwise(
            lead(name).over(window)
        )
        for name in config.refreshed
    }
    return changes_df.drop("_opens").withColumns(
        {
            "version": row_number().over(window),
            "valid_to": coalesce(next_valid_from, lit(OPEN_END)),
            "is_current": next_valid_from.isNull(),
            **refreshed_columns,
        }
    )


def validate_single_current_version(dim_df: DataFrame, config: Scd2Config) -> None:
    """Raise ``ConstraintViolation`` unless every natural key has exactly one current version."""
    invalid_df = (
        dim_df.groupBy(config.natural_key)
        .agg(count_if("is_current").alias("current"))
        .filter("current != 1")
    )
    assert_checks_pass(
        {f"one current version per {config.natural_key}": invalid_df.count()},
        "the history",
    )
