"""Column names, data types and business constants for the order-line tables."""

from collections.abc import Mapping
from datetime import date

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Inclusive date range covered by the date dimension and the time-series reports.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2018, 12, 31)

# Order statuses as spelled in the source system. Cancelled orders were never delivered, so
# they are excluded from delivery metrics. Open orders should not have delivery data yet.
FRAUD_STATUS = "SUSPECTED_FRAUD"
CANCELLED_STATUSES = ("CANCELED", "SUSPECTED_FRAUD")
OPEN_STATUSES = ("PENDING", "PROCESSING", "PENDING_PAYMENT")

# Raw export schema, keyed by normalised header name.
RAW_COLUMNS = {
    "order_item_id": "bigint",
    "order_id": "bigint",
    "type": "string",
    "order_status": "string",
    "delivery_status": "string",
    "shipping_mode": "string",
    "days_for_shipping_real": "int",
    "days_for_shipment_scheduled": "int",
    "order_date_dateorders": "string",
    "shipping_date_dateorders": "string",
    "customer_id": "bigint",
    "customer_segment": "string",
    "customer_city": "string",
    "customer_state": "string",
    "customer_country": "string",
    "product_card_id": "bigint",
    "product_name": "string",
    "category_id": "bigint",
    "category_name": "string",
    "department_name": "string",
    "product_price": "double",
    "market": "string",
    "order_region": "string",
    "order_country": "string",
    "order_state": "string",
    "order_city": "string",
    "order_item_quantity": "int",
    "sales": "double",
    "order_item_discount": "double",
    "order_item_discount_rate": "double",
    "order_item_total": "double",
    "order_profit_per_order": "double",
    "customer_email": "string",
    "customer_fname": "string",
    "customer_lname": "string",
    "customer_password": "string",
    "customer_street": "string",
    "customer_zipcode": "int",
    "product_description": "string",
    "order_zipcode": "int",
    "product_image": "string",
    "product_status": "int",
    "order_customer_id": "bigint",
    "product_category_id": "bigint",
    "order_item_cardprod_id": "bigint",
    "benefit_per_order": "double",
    "order_item_product_price": "double",
    "sales_per_customer": "double",
    "late_delivery_risk": "int",
    "latitude": "double",
    "longitude": "double",
}

# The 19 raw columns dropped during cleaning, grouped by reason.
PII_COLUMNS = (
    "customer_email",
    "customer_fname",
    "customer_lname",
    "customer_password",
    "customer_street",
    "customer_zipcode",
)
UNINFORMATIVE_COLUMNS = (
    "product_description",
    "order_zipcode",
    "product_image",
    "product_status",
)
REDUNDANT_COLUMN_PAIRS = {
    "customer_id": "order_customer_id",
    "category_id": "product_category_id",
    "product_card_id": "order_item_cardprod_id",
    "order_profit_per_order": "benefit_per_order",
    "product_price": "order_item_product_price",
    "order_item_total": "sales_per_customer",
}
RECOMPUTED_COLUMNS = ("late_delivery_risk",)
BUYER_COORDINATES = ("latitude", "longitude")
DROPPED_COLUMNS = (
    *PII_COLUMNS,
    *UNINFORMATIVE_COLUMNS,
    *REDUNDANT_COLUMN_PAIRS.values(),
    *RECOMPUTED_COLUMNS,
    *BUYER_COORDINATES,
)

# Raw columns that are given shorter names during cleaning.
RENAMED_COLUMNS = {
    "days_for_shipping_real": "actual_days",
    "days_for_shipment_scheduled": "scheduled_days",
    "order_date_dateorders": "order_ts",
    "shipping_date_dateorders": "ship_ts",
}
TIME_COLUMNS = ("order_ts", "ship_ts")

# Monetary columns that arrive with floating-point noise and are rounded to the cent.
AMOUNT_COLUMNS = (
    "product_price",
    "sales",
    "order_item_discount",
    "order_item_total",
    "order_profit_per_order",
)

# Clean order-line schema: retained raw columns followed by derived columns.
CLEAN_COLUMNS = {
    **{
        RENAMED_COLUMNS.get(name, name): data_type
        for name, data_type in RAW_COLUMNS.items()
        if name not in DROPPED_COLUMNS
    },
    **dict.fromkeys(TIME_COLUMNS, "timestamp_ntz"),
    "is_cancelled": "int",
    "is_fraud": "int",
    "delay_days": "int",
    "is_late": "int",
    "discount_pct": "double",
    "margin": "double",
    "is_loss": "int",
    "order_month": "timestamp_ntz",
}

FACT_COLUMNS = {
    "line_id": "bigint",
    "order_id": "bigint",
    "customer_id": "bigint",
    "product_id": "bigint",
    "geography_id": "bigint",
    "shipping_id": "bigint",
    "order_date": "date",
    "ship_date": "date",
    "payment_type": "string",
    "order_status": "string",
    "delivery_status": "string",
    "quantity": "int",
    "gross_sales": MONEY_TYPE,
    "discount": MONEY_TYPE,
    "discount_pct": "double",
    "net_sales": MONEY_TYPE,
    "profit": MONEY_TYPE,
    "margin": "double",
    "actual_days": "int",
    "scheduled_days": "int",
    "delay_days": "int",
    "is_late": "int",
    "is_cancelled": "int",
    "is_fraud": "int",
    "is_loss": "int",
}

LANDED_TABLE = "landed_files"
RAW_TABLE = "raw_order_lines"
STAGING_TABLE = "staged_lines"
FACT_TABLE = "fact_order_lines"
HISTORY_TABLE = "purchase_history"

# Schemas of the tables this library owns. They are applied on read instead of being inferred.
TABLE_COLUMNS = {
    LANDED_TABLE: {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
    STAGING_TABLE: CLEAN_COLUMNS,
    FACT_TABLE: FACT_COLUMNS,
    # An extract with a subset of the fact columns. Missing columns are read as null.
    HISTORY_TABLE: FACT_COLUMNS,
    "dim_customer": {
        "customer_id": "bigint",
        "segment": "string",
        "city": "string",
        "state": "string",
        "country": "string",
    },
    "dim_product": {
        "product_id": "bigint",
        "product": "string",
        "category": "string",
        "department": "string",
        "price": "double",
    },
    "dim_geography": {
        "geography_id": "bigint",
        "market": "string",
        "region": "string",
        "country": "string",
        "state": "string",
        "city": "string",
    },
    "dim_shipping": {"shipping_id": "bigint", "shipping_mode": "string"},
    "dim_date": {
        "date": "date",
        "year": "int",
        "quarter": "int",
        "month": "int",
        "year_month": "string",
    },
}

# Primary keys of the six star schema tables.
STAR_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_geography": "geography_id",
    "dim_shipping": "shipping_id",
    "dim_date": "date",
    FACT_TABLE: "line_id",
}
PRIMARY_KEYS = {STAGING_TABLE: "order_item_id", **STAR_KEYS}

# The fact table's foreign key to each dimension.
FOREIGN_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_geography": "geography_id",
    "dim_shipping": "shipping_id",
    "dim_date": "order_date",
}

# Mappings from clean order-line columns to dimension attributes.
CUSTOMER_ATTRIBUTES = {
    "customer_segment": "segment",
    "customer_city": "city",
    "customer_state": "state",
    "customer_country": "country",
}
PRODUCT_ATTRIBUTES = {
    "product_name": "product",
    "category_name": "category",
    "department_name": "department",
    "product_price": "price",
}
DESTINATION_ATTRIBUTES = {
    "market": "market",
    "order_region": "region",
    "order_country": "country",
    "order_state": "state",
    "order_city": "city",
}
SHIPPING_ATTRIBUTES = {"shipping_mode": "shipping_mode"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
