"""Synthetic test datasets, randomly sampled from edge-case values."""

import csv
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from orderline.schema import (
    FACT_TABLE,
    LANDED_TABLE,
    RAW_TABLE,
    RAW_COLUMNS,
    STAGING_TABLE,
    REDUNDANT_COLUMN_PAIRS,
)
from tests.support.builders import DEFAULT_ROWS, make_arrow_table, make_export_csv

NAN = float("nan")

_STATUSES = [
    "COMPLETE",
    "COMPLETE",
    "PENDING",
    "PROCESSING",
    "CANCELED",
    "canceled",
    None,
]
_SHIPPING_MODES = ["First Class", "Second Class", "first class", "Store Pickup", None]
_NAMES = ["Ash", "ash", "Ásh", "Zed", 'a "b", c', "back\\slash", "NA", "n" * 3000, None]
_CITIES = [
    "Port",
    "Port",
    "PORT",
    "Pört",
    "Fort",
    "Forts",
    "Sport",
    "Elm",
    "x",
    "",
    None,
]
_DATES = [
    *[
        date(2016, 12, 20) + timedelta(days)
        for days in (0, 1, 11, 12, 27, 28, 45, 90, 91, 200)
    ],
    *[date(2015, month, 1) for month in (1, 2, 7, 12)],
    *[date(2014, 12, 31), date(2018, 12, 31), date(2019, 1, 1), None],
    *[date(1, 1, 2), date(9999, 12, 30)],
]
_TIMESTAMPS = [day and datetime(day.year, day.month, day.day, 23, 59) for day in _DATES]
_TIMESTAMP_STRINGS = [
    *["1/3/2016 2:05", "01/03/2016 02:04", " 3/13/2016\xa0 2:30", "12/31/2014 23:59"],
    *[
        "2/30/2016 1:00",
        "1/3/2016 24:00",
        "1/3/2016",
        "1/3/16 2:05",
        "1/3/2016 2:05:00",
        " ",
        None,
    ],
]
_AMOUNTS = [0.0, 0.125, 1.015, 2.675, -0.004, -31.5, 27.95000076, 400.0, NAN, None]
_MONEY = [0, 0.01, 5, 5, 7.5, 12.34, -0.01, -20, None]
_DAY_COUNTS = [0, 1, 2, 4, -1, None]

_LINE_CHOICES = {
    "order_item_id": [*range(1, 400), 2**63 - 1, None, None, None],
    "order_id": [*range(1, 60), None],
    "type": ["CARD", "WIRE", None],
    "order_status": [*_STATUSES, "SUSPECTED_FRAUD"],
    "delivery_status": ["Late", "late", "On time", " ", None],
    "shipping_mode": _SHIPPING_MODES,
    "customer_id": [1, 1, 1, 2, 3, 4, *range(90, 130), None],
    "customer_segment": ["Household", "Reseller", None],
    "customer_city": _NAMES,
    "customer_state": ["Kent", "Kent", None],
    "product_card_id": [1, 2, 3, 99, None],
    "product_name": [*_NAMES, " two\t\xa0words\n", "two words", "line\r\nbreak"],
    "category_name": _NAMES,
    "product_price": _AMOUNTS,
    "market": ["North"] * 8 + ["South", None],
    "order_state": ["Bay"] * 8 + ["Cape", None],
    "order_city": _CITIES,
    "order_item_quantity": [1, 2, 3, None],
    "sales": _AMOUNTS,
    "order_item_discount_rate": [0.0, 0.0125, 0.15000001, NAN, None],
    "order_item_total": _AMOUNTS,
    "order_profit_per_order": _AMOUNTS,
}
_INDICATOR_CHOICES = {
    **dict.fromkeys(["actual_days", "scheduled_days", "delay_days"], _DAY_COUNTS),
    **dict.fromkeys(["is_cancelled", "is_fraud", "is_late", "is_loss"], [0, 0, 1]),
    "discount_pct": [0.0, -0.0, 5.0, 5.1, 10.0, 20.0, 25.0, -1.0, NAN, None],
    "margin": [0.0, 1.0, 1.00005, NAN, None],
}
_CHOICES_BY_TABLE = {
    RAW_TABLE: {
        **_LINE_CHOICES,
        **dict.fromkeys(
            ["days_for_shipping_real", "days_for_shipment_scheduled"], _DAY_COUNTS
        ),
        **dict.fromkeys(
            ["order_date_dateorders", "shipping_date_dateorders"], _TIMESTAMP_STRINGS
        ),
        "order_status": [*_STATUSES, "SUSPECTED_FRAUD", " CANCELED\t"],
        "order_zipcode": [None] * 12 + [1, 2],
        "late_delivery_risk": [0, 1, None],
        "longitude": [-3.3, 1.0, 7.7, NAN, None],
    },
    STAGING_TABLE: {
        **_LINE_CHOICES,
        **_INDICATOR_CHOICES,
        **dict.fromkeys(["order_ts", "ship_ts", "order_month"], _TIMESTAMPS),
    },
    FACT_TABLE: {
        **_INDICATOR_CHOICES,
        **dict.fromkeys(["gross_sales", "discount", "net_sales"], _MONEY),
        "profit": [*_MONEY, *range(8, 30), -300],
        "line_id": [*range(1, 600), None, None, None],
        "order_id": [*range(-70, 180), 2**63 - 1, *[7] * 40, *[None] * 10],
        "customer_id": [1, 1, 1, *range(2, 14), None],
        "product_id": [*range(1, 16), None],
        "geography_id": [1, 1, 1, *range(2, 30)],
        "shipping_id": [1, 1, 2, 3, 4, 5],
        "order_date": _DATES,
        "ship_date": _DATES,
        "payment_type": ["CARD", "card", None],
        "order_status": _STATUSES,
        "delivery_status": ["Late", "On time", None],
        "quantity": [1, 2, 3, None],
    },
}


def generate_edge_case_tables(seed=0):
    """Return edge-case row overrides, keyed by table name."""
    rng = random.Random(seed)

    def sample_rows(choices, num_rows):
        return [
            {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(num_rows)
        ]

    def with_duplicates(rows):
        return rows + rng.sample(rows, 20) + rows[:1] * 60

    lines_by_table = {
        name: with_duplicates(sample_rows(choices, 400))
        for name, choices in _CHOICES_BY_TABLE.items()
    }
    for line in lines_by_table[RAW_TABLE]:
        line.update(
            {
                REDUNDANT_COLUMN_PAIRS[c]: line[c]
                for c in ("customer_id", "product_price")
            }
        )
    geography_rows = [
        {"market": market, "state": state, "city": city}
        for market, state in [
            ("North", "Bay"),
            ("South", "Bay"),
            ("North", None),
            (None, "Bay"),
        ]
        for city in ["Port", "PORT", "Ports", "Oak", "Elm", None]
    ]
    return {
        **lines_by_table,
        LANDED_TABLE: [
            {"content": content}
            for content in _generate_exports(lines_by_table[RAW_TABLE], rng)
        ],
        "dim_customer": sample_rows(
            {"segment": _LINE_CHOICES["customer_segment"], "city": _NAMES}, 10
        ),
        "dim_product": sample_rows(
            {"category": _NAMES, "department": ["A", None], "price": _AMOUNTS}, 9
        ),
        "dim_geography": geography_rows,
        "dim_shipping": [
            {"shipping_mode": mode} for mode in [*_SHIPPING_MODES[:2], None, "Same Day"]
        ],
    }


def write_tables(directory, tables):
    """Write every table to `directory` as Parquet and return the directory path.

    Tables missing from `tables` are written empty.
    """
    for name in DEFAULT_ROWS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def _generate_exports(lines, rng):
    columns = list(RAW_COLUMNS)
    shuffled_columns = rng.sample([*columns, "channel"], len(columns) + 1)
    malformed_lines = [
        {"order_item_quantity": text} for text in ["2 pcs", "1.5", " 2", "3000000000"]
    ]
    return [
        *[make_export_csv(*lines[:150])] * 3,
        b"\n"
        + make_export_csv(
            *lines[150:300], columns=shuffled_columns, quoting=csv.QUOTE_ALL
        ).rstrip(),
        make_export_csv(*lines[300:], *malformed_lines, lineterminator="\n")
        + b"\n\n1,2\n",
        make_export_csv({}, columns=columns[1:]),
        make_export_csv({}, columns=[*columns, "order__id"]),
        make_export_csv(),
        b"",
    ]
