"""Synthetic data for use outside the production environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import job
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.generator import generate_order_lines


@job
def synthetic_order_lines(
    spark: SparkSession, data_dir: str, *, seed: int = 42
) -> DataFrame:
    """Generate deterministic synthetic lines for real orders, to test at production scale without real purchases."""
    extracts = Extracts(spark, data_dir)
    return generate_order_lines(extracts.orders, extracts.products, seed)
