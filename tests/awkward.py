"""Small synthetic tables covering the edge cases that the source data's few constraints allow.

Every column except the required keys may be null. Values are drawn from small pools, so ties,
duplicates and overlaps are common, and one hot item key accounts for a third of the fact rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from typing import Any

from cubewright import schemas
from cubewright.schemas import SCHEMAS

# Synthetic, deliberately malformed strings.
EDGE_CASE_STRINGS = [
    *("", " ", " padded ", "plain", "Plain", "Décor", "مخزن", "🛋", "x" * 5000),
    *(
        "NULL",
        r"\N",
        r"\\N",
        r"\134",
        r"\012",
        "\\",
        '"',
        '""',
        'a "quoted" word',
        "'",
        "#",
    ),
    *(
        "a\tb",
        "line\nbreak",
        "carriage\r\nreturn",
        "\r",
        "a,b",
        "nul\0byte",
        "\ufeffmark",
    ),
]

_DATES = [
    *(date(1969, 12, 31), date(1970, 1, 1), date(2022, 12, 31), date(2023, 1, 1)),
    *(date(2023, 4, 20) + timedelta(days=n) for n in range(0, 44, 2)),
    *(date(2023, 6, 27) + timedelta(days=n) for n in range(10)),
]

# The first hour of 2023-04-28 is a daylight saving time gap in Cairo.
_TIMESTAMPS = [
    datetime(1969, 12, 31, 22, 0, 0, 500_000),
    *(datetime(2023, 4, 27, 23, 30) + timedelta(minutes=30 * n) for n in range(5)),
    *(datetime(2023, 5, 2, 6) + timedelta(milliseconds=700 * n) for n in range(6)),
    *(datetime(2023, 7, 4, 23, 59, 59, 999_999), datetime(2023, 7, 5)),
]

_VALUES_BY_TYPE: dict[Any, list] = {
    schemas.KEY: [1, 2, 3, 4, 5],
    schemas.INT: [0, 1, 1, 2],
    schemas.TEXT: EDGE_CASE_STRINGS,
    schemas.DATE: _DATES + [None] * 25,
    schemas.TIME: _TIMESTAMPS + [None] * 8,
    schemas.MONEY: ["-10.05", "0", "0.01", "10.05", "499.99", "500", "5000"],
    schemas.RATE: ["0", "0.1", "0.5"],
}

_STATUSES = (
    "delivered Delivered COMPLETE complete returned Closed rejected placed".split()
)
_DATE_STRINGS = [
    *(
        "current_date-1",
        "current_date-1",
        "current_date",
        "current_date-0",
        "current_date-0030",
    ),
    *(
        "current_date-12345",
        "CURRENT_DATE",
        "current_date\n",
        "current_date; DROP TABLE x",
        "",
    ),
    *(
        "01052023",
        "30062023",
        "29022024",
        "29022023",
        "31121899",
        "01011900",
        "00000000",
    ),
    *("01052023\n", " 01052023", "2023-05-01", "٠١٠٥٢٠٢٣"),
]

_VALUES_BY_COLUMN: dict[str, list] = {
    **dict.fromkeys(["sales_item_key", "item_key", "id"], list(range(-5, 300))),
    **dict.fromkeys(
        ["item_created_at_dt", "item_updated_at_dt", "holiday_date"], _DATES
    ),
    **dict.fromkeys(["sub_start_date", "sub_end_date"], _DATES),
    **dict.fromkeys(
        ["workflow_from", "workflow_to", "running_from", "running_to"], _DATE_STRINGS
    ),
    **dict.fromkeys(
        ["region_name", "store_name", "payment_method"], ["North", "north ", ""]
    ),
    **dict.fromkeys(
        SCHEMAS[schemas.PRODUCTS].names[1:], ["Beds", "beds", "Décor", "", None]
    ),
    "order_key": [1] * 30 + list(range(2, 70)),
    "parent_item_key": [None] * 200 + [7] * 60 + list(range(310)),
    "product_key": [1] * 10 + list(range(2, 25)),
    "seller_key": [2621, 2622, 2626, 2627, 5],
    "sku": ["A", "A", "A", "A ", "a", "B", "C", "", "Ａ", "🛋"],
    "status": [*_STATUSES, " delivered", "placed ", ""],
    "shipping_by": ["Platform", "Seller", "OCF", "seller", ""],
    "sla_max_days": [-1, 0, 1, 3, 4, 10, 365, 366],
    "sales_item_rules_applied": ["1", "1,2", " 2 ,2,,3", ",", "", "01, 1", "\t1"],
    "coupon_code": ["save", " SAVE ", "", " "],
    "workflow_name": ["nightly", None],
}

_NON_NULL_COLUMNS = {
    schemas.FACTS: {"sales_item_key"},
    schemas.APP_ITEMS: {"item_key"},
    schemas.EMPLOYEES: {"client_key"},
    schemas.STORES: {"store_key"},
    schemas.PRODUCTS: {"product_key"},
    schemas.LEGACY_TERMS: {"id"},
    schemas.RUN_REQUESTS: {"run_id", "started_at"},
}

_ROW_COUNTS = {
    schemas.FACTS: 500,
    schemas.APP_ITEMS: 150,
    schemas.EMPLOYEES: 7,
    schemas.STORES: 6,
    schemas.PRODUCTS: 30,
    schemas.LEGACY_TERMS: 100,
    schemas.DATED_TERMS: 70,
    schemas.HOLIDAYS: 12,
    schemas.RUN_REQUESTS: 400,
}

_HOT_ITEM_KEY = 7


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    rng = random.Random(seed)

    def generate_row(table: str) -> dict[str, Any]:
        return {
            field.name: rng.choice(
                _VALUES_BY_COLUMN.get(field.name, _VALUES_BY_TYPE[field.dataType])
            )
            for field in SCHEMAS[table]
            if field.name in _NON_NULL_COLUMNS.get(table, ()) or rng.random() > 0.1
        }

    tables = {
        table: [generate_row(table) for _ in range(n_rows)]
        for table, n_rows in _ROW_COUNTS.items()
    }
    for run_id, request in enumerate(tables[schemas.RUN_REQUESTS]):
        request.update(run_id=run_id, started_at=rng.choice(_TIMESTAMPS))

    hot_key_states = [
        generate_row(schemas.FACTS)
        | {
            "sales_item_key": _HOT_ITEM_KEY,
            "item_updated_at_ts": _TIMESTAMPS[1] + timedelta(hours=n),
        }
        for n in range(200)
    ]
    states = {
        (state["sales_item_key"], state.get("item_updated_at_ts")): state
        for state in tables[schemas.FACTS] + hot_key_states
    }
    facts = [
        *states.values(),
        *rng.choices(list(states.values()), k=40),
        *hot_key_states[:1] * 40,
    ]
    rng.shuffle(facts)
    return {**tables, schemas.FACTS: facts}
