"""Loaders for the store, product, promotion and customer dimensions. Existing surrogate keys never change."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile_approx, unix_date

from tillhouse.functions.dates import utc_day
from tillhouse.operators.joins import build_key_range_filter, lookup, sparse_lookup
from tillhouse.operators.merge import diff_tables, union_all, update_from
from tillhouse.operators.numbering import assign_surrogate_keys, get_max_key
from tillhouse.operators.versions import merge_new_versions, build_new_versions
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import fits_broadcast
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.warehouse.customers import (
    CUSTOMER_SCD2_CONFIG,
    build_customer_timeline,
    with_initial_valid_from,
)
from tillhouse.warehouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_STORE,
    NO_PROMOTION_KEY,
    NO_PROMOTION_NAME,
)

# The fraction of orders treated as early, and the sampling rate for estimating the cutoff. Affects only performance.
_EARLY_ORDER_FRACTION = 0.01


def load_stores(catalog: Catalog, data: Extracts) -> None:
    """Insert new stores into the dimension. Existing rows are never updated."""
    existing = catalog.read(DIM_STORE)
    new_stores = data.stores.join(existing, "store_id", "left_anti")
    if not new_stores.isEmpty():
        catalog.append(
            DIM_STORE,
            _with_surrogate_keys(new_stores, existing, "store_key", "store_id"),
        )


def find_new_products(catalog: Catalog, data: Extracts) -> DataFrame:
    """Return the products that have no current dimension row, with surrogate keys assigned."""
    existing = catalog.read(DIM_PRODUCT)
    new_products = data.products.join(
        existing.filter("is_current"), "product_id", "left_anti"
    )
    return _with_surrogate_keys(new_products, existing, "product_key", "product_id")


def insert_products(
    catalog: Catalog, products: DataFrame, sale_days: DataFrame, today: date
) -> None:
    """Insert products that already have a ``product_key``, valid from their first ``sale_day`` or else ``today``."""
    first_days = sale_days.groupBy("product_key").agg(
        F.min("sale_day").alias("first_day")
    )
    joined = products.join(first_days, "product_key", "left")
    catalog.append(
        DIM_PRODUCT, joined.withColumn("valid_from", coalesce("first_day", lit(today)))
    )


def load_products(catalog: Catalog, data: Extracts, today: date) -> None:
    """Insert the products that have no current row, valid from their first order date or else ``today``.

    Existing rows are never updated, and orders are only read if there are new products.
    """
    new_products = find_new_products(catalog, data)
    if new_products.isEmpty():
        return
    product_keys = new_products.select("product_id", "product_key")
    lines = lookup(
        data.lines.select("order_id", "product_id"), product_keys, "product_id", "inner"
    )
    orders = data.orders.select("order_id", utc_day("order_ts").alias("sale_day"))
    if catalog.paths(DIM_PRODUCT):
        # After the initial load, new products are few and recent, so prune the scan to their order id range.
        lines = materialize(lines)
        orders = orders.filter(build_key_range_filter(lines, "order_id"))
    insert_products(
        catalog, new_products, _get_first_sale_candidates(lines, orders), today
    )


def _get_first_sale_candidates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return candidate ``sale_day`` values for each ordered ``product_key``, always including the earliest.

    Products in the earliest orders are resolved from those alone. Only the remaining lines are joined to all orders.
    """
    if fits_broadcast(orders) or fits_broadcast(lines):
        return lookup(lines, orders, "order_id", "inner")
    epoch_day = unix_date("sale_day")
    (cutoff,) = (
        orders.sample(_EARLY_ORDER_FRACTION, seed=0)
        .agg(percentile_approx(epoch_day, _EARLY_ORDER_FRACTION))
        .first()
    )
    early_lines = sparse_lookup(
        lines, materialize(orders.filter(epoch_day <= lit(cutoff))), "order_id", "inner"
    )
    first_days = materialize(
        early_lines.groupBy("product_key").agg(F.min("sale_day").alias("sale_day"))
    )
    remaining_lines = materialize(lookup(lines, first_days, "product_key", "left_anti"))
    return first_days.union(
        lookup(remaining_lines, orders, "order_id", "inner").select(first_days.columns)
    )


def build_default_promotion(spark: SparkSession) -> DataFrame:
    """Build the default member of the promotion dimension."""
    return DIM_PROMOTION.row(
        spark,
        promotion_key=NO_PROMOTION_KEY,
        promotion_id=NO_PROMOTION_KEY,
        promotion_name=NO_PROMOTION_NAME,
        promotion_type="None",
        discount_percent=0,
        is_active=False,
    )


def load_promotions(catalog: Catalog, data: Extracts) -> None:
    """Upsert promotions (SCD Type 1), and add the default member if it is missing."""
    existing = catalog.read(DIM_PROMOTION)
    incoming = data.promotions.filter(col("promotion_id") != NO_PROMOTION_KEY)
    members = [
        update_from(existing, incoming, "promotion_id"),
        _with_surrogate_keys(
            incoming.join(existing, "promotion_id", "left_anti"),
            existing,
            "promotion_key",
            "promotion_id",
        ),
        build_default_promotion(catalog.spark).join(
            existing, "promotion_id", "left_anti"
        ),
    ]
    catalog.replace(DIM_PROMOTION, union_all(members))


def load_customers(catalog: Catalog, data: Extracts, today: date) -> None:
    """Add SCD2 versions: one covering all orders for new customers, and one valid from ``today`` for changed ones."""
    existing = catalog.read(DIM_CUSTOMER)

    def build_versions(orders: DataFrame) -> DataFrame:
        return build_new_versions(
            existing,
            with_initial_valid_from(data.customers, orders),
            CUSTOMER_SCD2_CONFIG,
            today,
        )

    if not catalog.paths(DIM_CUSTOMER):
        catalog.append(DIM_CUSTOMER, build_versions(data.orders))
        return
    # Only new customers need a first order date, so all other orders are filtered out at the scan.
    new_ids = data.customers.select("customer_id").join(
        existing.filter("is_current"), "customer_id", "left_anti"
    )
    new_versions = materialize(
        build_versions(
            lookup(data.orders, materialize(new_ids), "customer_id", "left_semi")
        )
    )
    if not new_versions.isEmpty():
        expiring = lookup(
            existing.filter("is_current"),
            new_versions.select("customer_id"),
            "customer_id",
            "left_semi",
        )
        catalog.replace_rows(
            DIM_CUSTOMER,
            "customer_key",
            expiring,
            merge_new_versions(expiring, new_versions, CUSTOMER_SCD2_CONFIG),
        )


def load_customer_history(
    catalog: Catalog, data: Extracts, among: DataFrame | None = None
) -> None:
    """Rebuild history from the change feed for all customers, or the ids in ``among``, and write the differences.

    Versions are valid from the day of the change. An existing version with the same customer and ``valid_from``
    keeps its surrogate key. A late-arriving change can delete a version, so the caller must restate its facts.
    """
    version_key = ["customer_id", "valid_from"]
    dimension = catalog.read(DIM_CUSTOMER)
    existing, customers, updates = (
        df if among is None else lookup(df, among, "customer_id", "left_semi")
        for df in (dimension, data.customers, data.customer_updates)
    )
    versions = build_customer_timeline(customers, updates)
    keys = existing.select("customer_key", *version_key)
    new_versions = _with_surrogate_keys(
        versions.join(keys, version_key, "left_anti"),
        dimension,
        "customer_key",
        *version_key,
    )
    if not catalog.paths(DIM_CUSTOMER):
        catalog.append(DIM_CUSTOMER, new_versions)
        return
    deletes, inserts = diff_tables(
        existing,
        DIM_CUSTOMER.conform(
            versions.join(keys, version_key).unionByName(new_versions)
        ),
    )
    catalog.replace_rows(DIM_CUSTOMER, "customer_key", deletes, inserts)


def _with_surrogate_keys(
    members: DataFrame, existing: DataFrame, key: str, *natural_key: str
) -> DataFrame:
    return assign_surrogate_keys(
        members, key, identity=natural_key, after=get_max_key(existing, key)
    )
