"""A small synthetic retail dataset with a high proportion of edge cases.

It includes nulls, NaN and infinities, boundary values for each threshold, many ties, duplicate
rows, a hot customer key with a third of all rows, a timestamp in a DST gap, and malformed text.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from hemline.schemas import (
    CANDIDATES,
    CATALOG,
    CONTACTS,
    LABELS,
    REQUESTS,
    TRANSACTIONS,
)
from tests.frames import create_arrow_table

HOT_CUSTOMER = 2**40
_CUSTOMERS = [-5, 0, *range(2**33, 2**33 + 58)]
_PRODUCTS = [
    "p",
    "P",
    " p",
    "p,1",
    "Ａ",
    "\U0001f457",
    *(f"k{n:02d}" for n in range(34)),
]
_CATEGORIES = [
    "tops",
    "Tops",
    "dresses",
    "dresses ",
    "footwear",
    "a.b`c",
    "unknown",
    "",
    None,
]
_CHANNELS = [
    "email",
    "Email",
    "marketplace",
    "organic",
    "paid_social",
    "store",
    "zine",
    "",
    None,
]
_DISCOUNTS = [0.0, 0.0, 0.0, 0.1234, 0.15, 0.3, 0.4, 0.6, 1.5, -0.1, nan, inf, None]
_TEXT_IDS = [
    "700",
    "00700",
    "700.0",
    "C900",
    "C1000",
    " C900",
    "NaN",
    "null",
    'a,"b\\',
    "",
    None,
]
_FLAGS = [True, False, False, None]
_NAMES = [
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "  padded ",
    "é",
    "",
    None,
]

_LATEST = datetime(2025, 7, 20, 14, 30)
_WINDOW_START = _LATEST - timedelta(days=89)
_EDGE_CASE_TIMESTAMPS = [
    _WINDOW_START,
    _WINDOW_START - timedelta(microseconds=1),
    _WINDOW_START - timedelta(days=90),
    datetime(2025, 6, 10, 0, 0, 0, 1),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 2, 1),
    datetime(2025, 1, 31, 23, 59, 59),
    datetime(2024, 7, 21, 14, 30),
    None,
]

_CSV_EXPORTS = {
    "full.csv": [
        'note, "revenue" ,customer_id,order_date,returns,is_drop,category,revenue',
        '"a, ""b""",1.5,1,2024-02-29,0,TRUE," tops ",x',
        ",-2,-9223372036854775808,2025-03-30T02:30:00,,0,,",
        '"' + 'long, ""quoted"" ' * 3000 + '", 3 ,2,2024-01-01 23:59:59,1,1,é,',
        "",
        " ",
        '"open,1,1,2024-01-01,0,1,tops,',
        ",1,1,2024-01-01,0,1,tops,,extra",
        ",1,1,2023-02-29,0,1,tops,",
        ",1,1,2024-01-01 24:00:00,0,1,tops,",
        ",1,1,2024-01-01 10:00:60,0,1,tops,",
        ",1,1,2024-1-1,0,1,tops,",
        ",1e3,1,2024-01-01,0,1,tops,",
        ",1.,1,2024-01-01,0,1,tops,",
        "," + "9" * 400 + ",1,2024-01-01,0,1,tops,",
        ",1,9223372036854775808,2024-01-01,0,1,tops,",
        ",1,+1,2024-01-01,0,1,tops,",
        ",1,1\t,2024-01-01,0,1,tops,",
        ",1,1,2024-01-01,1.0,1,tops,",
        ",1,1,2024-01-01,2147483648,1,tops,",
        ",,1,2024-01-01,0,yes,tops,",
        ',"",1,2024-01-01,0,1,tops,',
        "note,revenue,customer_id,order_date,returns,is_drop,category,revenue",
    ],
    "bare.csv": [
        "customer_id,order_date,revenue,n_returns",
        *["7,2024-05-05,9.99,x"] * 2,
    ],
    "header_only.csv": ["customer_id,order_date,revenue"],
    "wrong_case.csv": ["Customer_ID,order_date,revenue", "7,2024-05-05,9.99"],
    "no_header.csv": [None, "7,2024-05-05,9.99"],
}


def _generate_purchase_lines(rng: Random) -> list[tuple]:
    choice, lines = rng.choice, []
    orders = [(None, _LATEST), (1, None), (2, datetime(1969, 12, 31, 23))]
    for _ in range(230):
        random_timestamp = _LATEST - timedelta(hours=rng.randrange(1, 24 * 600))
        customer_id = (
            HOT_CUSTOMER if rng.random() < 0.33 else choice([*_CUSTOMERS, None, None])
        )
        orders.append(
            (
                customer_id,
                (
                    choice(_EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.3
                    else random_timestamp
                ),
            )
        )
    for customer_id, ordered_at in orders:
        for _ in range(choice([1, 1, 2, 3])):
            line = (
                len(lines),
                customer_id,
                ordered_at,
                choice([*_PRODUCTS[:32], "delisted", None]),
                choice(
                    [
                        20.0,
                        20.0,
                        100.0,
                        100.0,
                        59.99,
                        250.05,
                        0.0,
                        -0.5,
                        -20.0,
                        nan,
                        -inf,
                        None,
                    ]
                ),
                choice(_DISCOUNTS),
                choice([1, 1, 1, 2, 3, 0, -1, None]),
                choice([0, 0, 1, None]),
                choice(_CATEGORIES),
                choice(["SS", "AW", None]),
                choice(_CHANNELS),
                choice(_FLAGS),
                choice(_FLAGS),
                min(
                    _LATEST,
                    (ordered_at or _LATEST)
                    + timedelta(hours=choice([0, 1, 48, 49, 3000])),
                ),
            )
            lines += [line] * choice([1] * 9 + [2])
    rng.shuffle(lines)
    return lines


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Generate all edge-case tables and write them to ``folder`` as Parquet."""
    rng = Random(seed)
    choice = rng.choice
    customer_ids = [*_CUSTOMERS[:40], *[HOT_CUSTOMER] * 20, 404, None]

    def write_table(name: str, schema: str, rows) -> None:
        pq.write_table(create_arrow_table(schema, rows), folder / f"{name}.parquet")

    def sample_row(*column_values: list) -> tuple:
        return tuple(map(choice, column_values))

    lines = _generate_purchase_lines(rng)
    write_table("transaction_log", TRANSACTIONS.ddl, lines)
    write_table(
        "partner_log",
        TRANSACTIONS.with_customer_ids("string").ddl,
        [
            (line_id, _TEXT_IDS[line_id % len(_TEXT_IDS)], *rest)
            for line_id, _, *rest in lines
        ],
    )

    seasons = ["SS", "SS", "AW", "ss", None]
    prices = [0.0, 29.99, 30.0, 80.0, 200.0, -1.0, inf, nan, None]
    margins = [45.0, 44.9, 70.0, -3.0, nan, inf, None]
    product_values = (
        _NAMES,
        _CATEGORIES,
        seasons,
        prices,
        _DISCOUNTS,
        _FLAGS,
        _FLAGS,
        margins,
    )
    write_table(
        "product_catalog",
        CATALOG.ddl,
        [(product_id, *sample_row(*product_values)) for product_id in _PRODUCTS],
    )

    revenues = [
        0.0,
        0.0,
        10.01,
        10.02,
        99.95,
        250.0,
        1200.5,
        -0.5,
        -1.0,
        nan,
        inf,
        None,
    ]
    write_table(
        "ltv_labels",
        LABELS.ddl,
        [(customer_id, choice(revenues)) for customer_id in [*_CUSTOMERS[:52], 404]],
    )

    contact_values = (
        customer_ids,
        [0, 1, 2, 5000, None],
        _EDGE_CASE_TIMESTAMPS,
        _NAMES,
    )
    write_table(
        "service_contacts",
        CONTACTS.ddl,
        [sample_row(*contact_values) for _ in range(90)],
    )

    scores = [0.5, 0.5, 0.25, 0.9, 0.0, -0.1, 3.0, nan, inf, None]
    candidate_values = (
        customer_ids,
        [*_PRODUCTS, "delisted", "new", None],
        scores,
        ["search", "Search", None],
    )
    write_table(
        "rec_candidates",
        CANDIDATES.ddl,
        [sample_row(*candidate_values) for _ in range(500)],
    )

    filters = [None, [], [None], ["SS"], ["AW", "SS", "SS", None], ["XX"], ["unknown"]]
    quadrants = ["INVEST", "HARVEST", "REDUCE", "invest", None]
    request_values = (
        customer_ids,
        quadrants,
        [None, 0, -1, 1, 2, 5, 2**31 - 1],
        filters,
    )
    write_table(
        "rec_requests",
        REQUESTS.ddl,
        [(n, _LATEST, *sample_row(*request_values)) for n in range(150)],
    )

    write_table(
        "export_lines",
        "file_name string, line_no bigint, line_text string",
        [
            (file_name, line_no, text)
            for file_name, file_lines in _CSV_EXPORTS.items()
            for line_no, text in enumerate(file_lines, start=1)
            if text is not None
        ],
    )
    write_table(
        "campaign_playbook",
        "quadrant string, quadrant_action string, objective string,"
        " tactics array<string>, kpis array<string>",
        [
            ("PROTECT", 'Keep, "always"', "Stay\nclose", ["One", None, "Two"], []),
            ("INVEST", "Grow", "Café", [""], ["Share"]),
            ("REDUCE", "Stop", "Wind down", ["Clear"], ["Stock"]),
            ("harvest", "Misspelled", "Never used", ["None"], ["None"]),
        ],
    )
