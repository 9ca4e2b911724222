"""Default rows and table builders, so tests override only the columns they need.

All names, addresses and passwords are synthetic test data.
"""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa

from orderline.schema import (
    CLEAN_COLUMNS,
    FACT_TABLE,
    HISTORY_TABLE,
    LANDED_TABLE,
    MONEY_TYPE,
    RAW_TABLE,
    RAW_COLUMNS,
    STAGING_TABLE,
    TABLE_COLUMNS,
)
from orderline.warehouse.star import StarSchema

COLUMNS = {RAW_TABLE: RAW_COLUMNS, **TABLE_COLUMNS}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY_TYPE: pa.decimal128(18, 2),
}

DEFAULT_RAW_LINE = {
    "order_item_id": 1,
    "order_id": 1,
    "type": "CARD",
    "order_status": "COMPLETE",
    "delivery_status": "On time",
    "shipping_mode": "Standard Class",
    "days_for_shipping_real": 4,
    "days_for_shipment_scheduled": 4,
    "order_date_dateorders": "1/3/2016 2:05",
    "shipping_date_dateorders": "1/7/2016 2:05",
    "customer_id": 1,
    "customer_segment": "Household",
    "customer_city": "Ashford",
    "customer_state": "Kent",
    "customer_country": "Homeland",
    "product_card_id": 1,
    "product_name": "Lantern",
    "category_id": 7,
    "category_name": "Lamps",
    "department_name": "Garden",
    "product_price": 50.0,
    "market": "North",
    "order_region": "Coast",
    "order_country": "Farland",
    "order_state": "Bay",
    "order_city": "Port",
    "order_item_quantity": 2,
    "sales": 100.0,
    "order_item_discount": 10.0,
    "order_item_discount_rate": 0.1,
    "order_item_total": 90.0,
    "order_profit_per_order": 9.0,
    "customer_email": "private@example.invalid",
    "customer_fname": "private-first-name",
    "customer_lname": "private-last-name",
    "customer_password": "private-password",
    "customer_street": "private-street",
    "customer_zipcode": 98765,
    "product_description": None,
    "order_zipcode": None,
    "product_image": "lantern.png",
    "product_status": 0,
    "order_customer_id": 1,
    "product_category_id": 7,
    "order_item_cardprod_id": 1,
    "benefit_per_order": 9.0,
    "order_item_product_price": 50.0,
    "sales_per_customer": 90.0,
    "late_delivery_risk": 0,
    "latitude": 51.0,
    "longitude": 1.0,
}

_DEFAULT_INDICATORS = {
    "actual_days": 4,
    "scheduled_days": 4,
    "delay_days": 0,
    "discount_pct": 10.0,
    "margin": 0.1,
    **dict.fromkeys(["is_cancelled", "is_fraud", "is_late", "is_loss"], 0),
}

DEFAULT_STAGED_LINE = {
    **{name: DEFAULT_RAW_LINE.get(name) for name in CLEAN_COLUMNS},
    **_DEFAULT_INDICATORS,
    "order_ts": datetime(2016, 1, 3, 2, 5),
    "ship_ts": datetime(2016, 1, 7, 2, 5),
    "order_month": datetime(2016, 1, 1),
}

DEFAULT_FACT_LINE = {
    **_DEFAULT_INDICATORS,
    **dict.fromkeys(
        ["order_id", "customer_id", "product_id", "geography_id", "shipping_id"], 1
    ),
    "order_date": date(2016, 1, 3),
    "ship_date": date(2016, 1, 7),
    "payment_type": "CARD",
    "order_status": "COMPLETE",
    "delivery_status": "On time",
    "quantity": 2,
    "gross_sales": 100,
    "discount": 10,
    "net_sales": 90,
    "profit": 9,
}

DEFAULT_ROWS = {
    RAW_TABLE: DEFAULT_RAW_LINE,
    STAGING_TABLE: DEFAULT_STAGED_LINE,
    FACT_TABLE: DEFAULT_FACT_LINE,
    HISTORY_TABLE: DEFAULT_FACT_LINE,
    LANDED_TABLE: {
        "file_name": "export.csv",
        "landed_at": datetime(2016, 2, 1),
        "content": b"",
    },
    "dim_customer": dict(
        segment="Household", city="Ashford", state="Kent", country="Homeland"
    ),
    "dim_product": dict(
        product="Lantern", category="Lamps", department="Garden", price=50.0
    ),
    "dim_geography": dict(
        market="North", region="Coast", country="Farland", state="Bay", city="Port"
    ),
    "dim_shipping": dict(shipping_mode="Standard Class"),
}


def make_arrow_table(table_name, row_overrides):
    """Build an Arrow table with one row per dict of overrides to the default row.

    The first column auto-increments from 1 unless overridden.
    """
    columns = COLUMNS[table_name]
    key_column = next(iter(columns))
    records = []
    for row_number, overrides in enumerate(row_overrides, 1):
        assert set(overrides) <= set(
            columns
        ), f"{table_name} lacks a column of {overrides}"
        record = {**DEFAULT_ROWS[table_name], key_column: row_number, **overrides}
        money_columns = [
            c for c in columns if columns[c] == MONEY_TYPE and record[c] is not None
        ]
        records.append(
            {**record, **{c: Decimal(str(record[c])) for c in money_columns}}
        )
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(records, schema)


def table(spark, table_name, *row_overrides):
    """Return the result of `make_arrow_table` as a DataFrame."""
    schema = ", ".join(
        f"{column} {dtype}" for column, dtype in COLUMNS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, row_overrides), schema)


def make_star_schema(spark, *fact_overrides, **dimension_overrides):
    """Build a star schema from row overrides. Omitted dimensions contain only their default row."""
    dimension_names = ("dim_customer", "dim_product", "dim_geography", "dim_shipping")
    dimensions = {
        name: table(spark, name, *dimension_overrides.get(name, [{}]))
        for name in dimension_names
    }
    return StarSchema(
        {FACT_TABLE: table(spark, FACT_TABLE, *fact_overrides), **dimensions}
    )


def make_export_csv(*row_overrides, columns=tuple(RAW_COLUMNS), **csv_options):
    """Return CSV export bytes with one record per dict of overrides to the default raw line."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **csv_options)
    writer.writerow([name.replace("_", " ").title() for name in columns])
    writer.writerows(
        [{**DEFAULT_RAW_LINE, **overrides}.get(name) for name in columns]
        for overrides in row_overrides
    )
    return buffer.getvalue().encode("latin-1")


def make_landed_files(spark, *contents):
    """Build a DataFrame of landed files with the given byte contents, numbered from 1."""
    return table(spark, LANDED_TABLE, *[{"content": content} for content in contents])
