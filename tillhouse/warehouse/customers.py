"""Customer history (SCD Type 2), built from the customer extract and change feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least

from tillhouse.functions.dates import OPEN_START, fixed_day, utc_day
from tillhouse.operators.merge import latest_per_key
from tillhouse.operators.versions import Scd2Config, build_history_from_states
from tillhouse.warehouse.orders import CHANGE_SEQUENCE_COLUMNS

# Reports need the history of city and segment (Type 2), but only the current contact details (Type 1).
CUSTOMER_SCD2_CONFIG = Scd2Config(
    natural_key="customer_id",
    surrogate_key="customer_key",
    tracked=("city", "segment"),
    refreshed=("full_name", "email"),
)


def apply_change_feed(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest record for each customer, including its ``changed_at`` and ``update_id``, if any.

    The result can be passed back as ``customers`` to apply further updates, even if they arrive out of order.
    """
    return latest_per_key(
        customers.unionByName(updates, allowMissingColumns=True),
        ["customer_id"],
        CHANGE_SEQUENCE_COLUMNS,
    )


def get_first_order_days(orders: DataFrame) -> DataFrame:
    """Return the ``first_order_day`` of each customer with an order of any status."""
    return orders.groupBy("customer_id").agg(
        utc_day(F.min("order_ts")).alias("first_order_day")
    )


def with_initial_valid_from(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``valid_from`` as the earlier of the signup and first order dates, since some orders precede signup."""
    joined = customers.join(get_first_order_days(orders), "customer_id", "left")
    return joined.withColumn(
        "valid_from", least("signup_date", "first_order_day")
    ).drop("first_order_day")


def get_latest_daily_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per customer and UTC day, with that day as ``valid_from``."""
    dated_updates = updates.withColumn("valid_from", utc_day("changed_at"))
    return latest_per_key(
        dated_updates, ["customer_id", "valid_from"], CHANGE_SEQUENCE_COLUMNS
    )


def build_customer_versions(
    customers: DataFrame, updates: DataFrame, config: Scd2Config = CUSTOMER_SCD2_CONFIG
) -> DataFrame:
    """Build the SCD2 versions that a load at the end of each day would have produced.

    The extract row precedes all updates, so its version has a null ``valid_from``.
    """
    return build_history_from_states(
        get_latest_daily_updates(updates).unionByName(
            customers, allowMissingColumns=True
        ),
        config,
    )


def build_customer_timeline(
    customers: DataFrame,
    updates: DataFrame,
    config: Scd2Config = CUSTOMER_SCD2_CONFIG,
    since: date = OPEN_START,
) -> DataFrame:
    """Build customer versions for point-in-time lookups, treating the extract rows as valid from ``since``."""
    columns = [config.natural_key, *config.tracked, *config.refreshed]
    versions = build_customer_versions(
        customers.select(columns),
        updates.select(*columns, *CHANGE_SEQUENCE_COLUMNS),
        config,
    )
    return versions.withColumn(
        "valid_from", coalesce("valid_from", fixed_day(since))
    ).filter("valid_from < valid_to")
