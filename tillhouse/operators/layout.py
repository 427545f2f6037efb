"""File layout optimizations used in place of database indexes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cluster_by_keys(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Range-partition and sort rows so that each written file covers its own key range.

    Filters on the leading keys can then skip files using their statistics. The row id is appended to the
    partitioning key, so a hot key is split across several normal-sized files.
    """
    return df.repartitionByRange(*keys, id_col).sortWithinPartitions(*keys, id_col)


def rebalance_by_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by ``columns`` to produce evenly sized files: few for a rare value, many for a hot one."""
    return df.hint("rebalance", *columns)
