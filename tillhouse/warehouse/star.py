"""Read the star schema and enrich facts with dimension attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.joins import lookup
from tillhouse.sources.catalog import Catalog
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.table import Table
from tillhouse.warehouse.calendar import build_date_dimension
from tillhouse.warehouse.dimensions import build_default_promotion
from tillhouse.warehouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_STORE,
    FACT_SALES,
    NO_PROMOTION_KEY,
)


class ArchiveCatalog:
    """Expose a data directory's legacy warehouse archive under the current table names.

    Only the facts and customer history were archived. The other surrogate keys equal the source tables' IDs.
    """

    def __init__(self, data: Extracts):
        self._readers = {
            FACT_SALES.name: lambda: data.archive_sales,
            DIM_CUSTOMER.name: lambda: data.archive_customers,
            DIM_DATE.name: lambda: build_date_dimension(data.spark),
            DIM_STORE.name: lambda: data.stores.selectExpr(
                "store_id AS store_key", "*"
            ),
            DIM_PRODUCT.name: lambda: data.products.selectExpr(
                "product_id AS product_key", "*"
            ),
            DIM_PROMOTION.name: lambda: _with_default_member(data.promotions),
        }

    def read(self, table: Table) -> DataFrame:
        """Read the archived equivalent of a star schema table."""
        return self._readers[table.name]()


def _with_default_member(promotions: DataFrame) -> DataFrame:
    non_default_promotions = promotions.filter(
        col("promotion_id") != NO_PROMOTION_KEY
    ).selectExpr("promotion_id AS promotion_key", "*")
    return non_default_promotions.unionByName(
        build_default_promotion(promotions.sparkSession)
    )


class StarSchema:
    """Read access to the facts and dimensions of a loaded warehouse or the archive."""

    def __init__(self, tables: Catalog | ArchiveCatalog):
        self.read = tables.read

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, warehouse: str | None = None
    ) -> StarSchema:
        """Open the star schema loaded at the ``warehouse`` path, or the archive in ``data_dir`` if none is given."""
        if warehouse is None:
            return cls(ArchiveCatalog(Extracts(spark, data_dir)))
        catalog = Catalog(spark, warehouse)
        if not catalog.exists(FACT_SALES):
            raise LookupError(f"no warehouse has been loaded under {warehouse}")
        return cls(catalog)

    @property
    def facts(self) -> DataFrame:
        return self.read(FACT_SALES)

    @property
    def customers(self) -> DataFrame:
        return self.read(DIM_CUSTOMER)

    def describe(
        self,
        facts: DataFrame,
        *,
        date: Sequence[str] = (),
        store: Sequence[str] = (),
        product: Sequence[str] = (),
        customer: Sequence[str] = (),
    ) -> DataFrame:
        """Join the requested dimension columns onto facts or their aggregates, dropping unmatched rows.

        The customer dimension is joined last: it is the only one that grows with the business and may need a shuffle.
        """
        dimension_joins = [
            (DIM_DATE, "date_key", date),
            (DIM_STORE, "store_key", store),
            (DIM_PRODUCT, "product_key", product),
            (DIM_CUSTOMER, "customer_key", customer),
        ]
        for dimension, join_key, columns in dimension_joins:
            if columns:
                facts = lookup(
                    facts,
                    self.read(dimension).select(join_key, *columns),
                    join_key,
                    "inner",
                )
        return facts
