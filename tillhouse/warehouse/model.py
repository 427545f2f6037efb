"""Star schema table definitions. The fact table's grain is one line of a completed order."""

from __future__ import annotations

from tillhouse.functions.dates import OPEN_END
from tillhouse.sources.extracts import PRODUCTS, PROMOTIONS, SALE_CHECKS, STORES
from tillhouse.sources.table import Partitioning, Table, UniqueConstraint

# Surrogate key and ID of the default member for sales without a promotion, so joins need not handle nulls.
NO_PROMOTION_KEY = -1
NO_PROMOTION_NAME = "No Promotion"

# SCD Type 2 validity interval: valid_from is inclusive and valid_to is exclusive.
VALIDITY_COLUMNS = {
    "valid_from": "date not null",
    "valid_to": "date not null",
    "is_current": "boolean not null",
}
CURRENT_VERSION_VALUES = {"valid_to": OPEN_END, "is_current": True}

DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int not null",
        "full_date": "date not null",
        "year": "int not null",
        "quarter": "int not null",
        "month": "int not null",
        "month_name": "string not null",
        "month_short": "string not null",
        "quarter_name": "string not null",
        "year_month": "string not null",
        "day_of_month": "int not null",
        "day_of_year": "int not null",
        "week_of_year": "int not null",
        "day_of_week": "int not null",
        "day_name": "string not null",
        "is_weekend": "boolean not null",
        "fiscal_year": "int not null",
        "fiscal_quarter": "int not null",
        "is_holiday": "boolean not null",
        "holiday_name": "string",
    },
    unique=[UniqueConstraint(["date_key"])],
)

DIM_STORE = Table(
    "dim_store",
    {"store_key": "bigint not null", **STORES.columns},
    unique=[UniqueConstraint(["store_key"]), UniqueConstraint(["store_id"])],
)

DIM_PRODUCT = Table(
    "dim_product",
    {"product_key": "bigint not null", **PRODUCTS.columns, **VALIDITY_COLUMNS},
    unique=[
        UniqueConstraint(["product_key"]),
        UniqueConstraint(["product_id"], where="is_current"),
    ],
    defaults=CURRENT_VERSION_VALUES,
)

UNIQUE_CURRENT_CUSTOMER = UniqueConstraint(["customer_id"], where="is_current")

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint not null",
        "customer_id": "bigint not null",
        "full_name": "string not null",
        "email": "string",
        "city": "string not null",
        "segment": "string not null",
        **VALIDITY_COLUMNS,
    },
    unique=[UniqueConstraint(["customer_key"]), UNIQUE_CURRENT_CUSTOMER],
    defaults=CURRENT_VERSION_VALUES,
    # Expired versions are partitioned by the quarter they ended in, so updates do not rewrite history.
    partitioning=Partitioning(
        "ended",
        "IF(is_current, 'current', concat(year(valid_to), 'Q', quarter(valid_to)))",
    ),
)

DIM_PROMOTION = Table(
    "dim_promotion",
    {"promotion_key": "bigint not null", **PROMOTIONS.columns},
    unique=[UniqueConstraint(["promotion_key"]), UniqueConstraint(["promotion_id"])],
    defaults={"start_date": None, "end_date": None, "is_active": True},
)

DIMENSIONS = (DIM_DATE, DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER, DIM_PROMOTION)

# Partition by sale month so that returns and corrections rewrite only the affected months.
BY_SALE_MONTH = Partitioning("sale_month", "date_key div 100")

# loaded_on is the date of the run that wrote the row; recovered flags rows already behind the watermark when loaded.
FACT_SALES = Table(
    "fact_sales",
    {
        "sales_key": "bigint not null",
        "date_key": "int not null",
        "customer_key": "bigint not null",
        "product_key": "bigint not null",
        "store_key": "bigint not null",
        "promotion_key": "bigint not null",
        "order_id": "bigint not null",
        "order_line_id": "bigint not null",
        "quantity": "int not null",
        "unit_price": "decimal(10,2) not null",
        "line_amount": "decimal(12,2) not null",
        "loaded_on": "date not null",
        "recovered": "boolean not null",
    },
    unique=[UniqueConstraint(["order_line_id"])],
    checks=SALE_CHECKS,
    partitioning=BY_SALE_MONTH,
    sort_by=("date_key", "store_key"),
)

# Completed order lines rejected by the fact load, retained so that no revenue is silently dropped.
QUARANTINE = Table(
    "fact_sales_quarantine",
    {
        "order_line_id": "bigint not null",
        "order_id": "bigint not null",
        "order_ts": "timestamp not null",
        "customer_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
        "quantity": "int",
        "line_amount": "decimal(12,2)",
        "reason": "string not null",
    },
)
