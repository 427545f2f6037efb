"""Entity resolution for duplicate customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.text import normalize_match_key
from tillhouse.jobs import job
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.extracts import Extracts

# Default entered at the point of sale when a customer provides no email address.
PLACEHOLDER_EMAIL = "none@till.example"


def link_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Link each customer to the lowest id with the same email, and to the lowest id with the same name and city.

    This emits one edge per customer and shared match key, avoiding a quadratic number of pairs.
    """
    by_email = customers.select(
        "customer_id", normalize_match_key("email", PLACEHOLDER_EMAIL), lit("")
    )
    by_name = customers.select(
        "customer_id", normalize_match_key("full_name"), normalize_match_key("city")
    )
    match_keys = by_email.union(by_name).toDF("customer_id", "label", "place").dropna()
    shared_keys = (
        match_keys.groupBy("label", "place")
        .agg(F.min("customer_id").alias("lowest_id"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    return lookup(
        match_keys, materialize(shared_keys), ["label", "place"], "inner"
    ).select("customer_id", "lowest_id")


@job
def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate customers by transitive matches on email or on name and city.

    ``group_id`` is the lowest customer id in the group. A customer with no matches forms a singleton group.
    """
    customers = Extracts(spark, data_dir).customers
    duplicates = connected_components(link_duplicate_customers(customers)).toDF(
        "customer_id", "group_id"
    )
    sizes = duplicates.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    canonical = (
        customers.join(duplicates, "customer_id", "left_anti")
        .selectExpr("customer_id", "customer_id AS group_id")
        .join(sizes, "group_id", "left")
        .fillna({"group_size": 1})
    )
    return canonical.unionByName(lookup(duplicates, sizes, "group_id")).select(
        "customer_id", "group_id", "group_size"
    )
