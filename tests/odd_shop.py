"""A small shop dataset with edge-case values and skew: one hot key holds a third of each table.

All data is synthetic, including the deliberately corrupted fields. Values are sampled from short
lists so that ties, duplicates and near-duplicates are common.
"""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

from starloom.model import shop, star
from starloom.model.channels import GUEST_CHECKOUTS, MARKETPLACE_ORDERS
from starloom.model.feeds import PARTIES, SALES
from starloom.model.table import Table
from tests.support import utc

HOT_PRODUCT = "Velmora Gouache Pan Tin Ochre"
LONG_TEXT = "🎨" * 63

NAMES = ["Easel", "easel", " Easel ", "Ink", "Ínk", "Ínk", "\tInk", "ab"]
NAMES += [f"{LONG_TEXT} x", f"{LONG_TEXT} y"]
TEXTS = [
    None,
    "",
    "  ",
    "plain",
    "Plain",
    ' 12", flat',
    "two\nlines",
    "back\\slash\\",
    "工房" * 900,
]
EMAILS = [
    f"{name}@example.org"
    for name in ("ann", "Ann", " ann", "bo", "cy", "di", "ÉD", "éd")
]
PHONES = [None, "", "000-000-0000", "(010) 22", "010-22", "01022, 7", "555", "n/a"]
VALID_MONEY = ["12.5", " 12.50", "+7", "-1.005", "0.004", "99999999.994", "007.10"]
INVALID_MONEY = [
    None,
    " ",
    "99999999.995",
    "1e3",
    ".5",
    "5.",
    "1,5",
    "12\n",
    "\t3",
    "１２",
    "NaN",
]
VALID_INTS = ["1", " 2 ", "+2", "-3", "0", "2147483647", "-2147483648"]
INVALID_INTS = [None, "2147483648", "1.0", "1 0", "-"]
VALID_DATES = [
    "1/3/2021",
    " 01/03/2021",
    "12/30/2024",
    "2/29/2024",
    "10/1/2024",
    "1/1/0024",
]
INVALID_DATES = [
    "2/29/2023",
    "13/1/2024",
    "1/3/24",
    "2024-01-03",
    "1/3/2024\t",
    "001/3/2024",
    "0/1/24",
]
AMOUNTS = [
    Decimal(text) for text in ("0", "-4.10", "12.50", "12.50", "29.99", "99999999.99")
]
DAYS = [date(2021, 1, 3), date(2022, 1, 1)]
DAYS += [date(2024, 6, 30), date(2024, 10, 1), date(2024, 12, 30)]
TIMESTAMPS = [
    utc(2021, 1, 3),
    utc(2022, 1, 1),
    utc(2022, 1, 1, 0, 0, 0, 1),
    utc(2024, 9, 30, 23),
]
EXTENDED_TIMESTAMPS = [*TIMESTAMPS, utc(2025, 1, 1), utc(2025, 2, 1), utc(2025, 2, 2)]


def make_edge_case_tables(seed: int = 1) -> dict[Table, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def sample_mostly_valid(valid: list, invalid: list):
        return choice(valid if rng.random() < 0.94 else invalid)

    def sample_skewed(hot_key, candidates):
        return hot_key if rng.random() < 1 / 3 else choice(candidates)

    def sample_date() -> date:
        return choice(DAYS) + timedelta(choice([0, 0, 0, 1, 7, 8, 21, 28]))

    def make_feed(count: int, make_record) -> list[tuple]:
        records = [make_record() for _ in range(count)]
        records += rng.sample(records, count // 5)
        files = ["b.csv", "B.csv", "é.csv", *(f"{number}.csv" for number in range(40))]
        return [
            (sample_skewed("a.csv", files), line_no, *fields)
            for line_no, fields in enumerate(records, 2)
        ]

    def make_table(ids: list[int], make_row) -> list[tuple]:
        return [(key, *make_row()) for key in rng.sample(ids, len(ids) * 9 // 10)]

    def make_product() -> tuple:
        foreign_keys = sample_skewed(1, category_ids), sample_skewed(1, supplier_ids)
        return (
            *foreign_keys,
            choice([HOT_PRODUCT, *NAMES]),
            choice(TEXTS),
            choice(AMOUNTS),
        )

    def sample_name() -> str | None:
        return sample_mostly_valid(NAMES, [None, " "])

    category_ids, supplier_ids, customer_ids, product_ids, order_ids = (
        [-5, 0, *range(1, count), 10**12] for count in (8, 14, 45, 30, 300)
    )
    updates = make_table(
        list(range(200)),
        lambda: (
            sample_skewed(1, product_ids),
            choice([1, 2]),
            choice([1, 2]),
            choice(AMOUNTS[2:5]),
            choice([None, "plain", "plain", "Plain"]),
            choice(EXTENDED_TIMESTAMPS),
            choice(EXTENDED_TIMESTAMPS),
        ),
    )
    return {
        SALES.as_text: make_feed(
            300,
            lambda: (
                sample_name(),
                choice(TEXTS),
                sample_skewed(HOT_PRODUCT, [sample_name()]),
                choice(TEXTS),
                sample_mostly_valid(VALID_MONEY, INVALID_MONEY),
                sample_mostly_valid(VALID_INTS, INVALID_INTS),
                sample_mostly_valid(VALID_INTS, INVALID_INTS),
                sample_name(),
                sample_mostly_valid(VALID_DATES, [None, *INVALID_DATES]),
                sample_mostly_valid(VALID_MONEY, INVALID_MONEY),
                sample_mostly_valid(
                    [None, " ", "1/4/2021", *VALID_DATES], INVALID_DATES
                ),
                sample_name(),
            ),
        ),
        PARTIES.as_text: make_feed(
            90,
            lambda: (
                *(
                    sample_name(),
                    sample_name(),
                    sample_skewed(EMAILS[0], EMAILS[:5]),
                    choice(PHONES),
                    choice(TEXTS),
                ),
                *(sample_name(), choice(TEXTS), choice(TEXTS)),
                *(
                    sample_name(),
                    sample_name(),
                    sample_mostly_valid(["Clerk"], [None]),
                    choice([None, None, *EMAILS[:4]]),
                ),
            ),
        ),
        shop.CATEGORIES: make_table(
            category_ids, lambda: (choice(NAMES), choice(TEXTS))
        ),
        shop.SUPPLIERS: make_table(
            supplier_ids,
            lambda: (
                choice([" ", "plain", *NAMES]),
                choice(TEXTS),
                choice([None, "X", "x"]),
            ),
        ),
        shop.CUSTOMERS: make_table(
            customer_ids,
            lambda: (
                *(
                    choice(NAMES),
                    choice(NAMES),
                    choice([" ", f"{rng.random()}@x.org", choice(EMAILS)]),
                ),
                *(choice(PHONES), choice(TEXTS)),
            ),
        ),
        shop.EMPLOYEES: make_table(
            supplier_ids,
            lambda: (
                choice(NAMES),
                choice(NAMES),
                "Clerk",
                choice([None, None, *EMAILS]),
            ),
        ),
        shop.PRODUCTS: [
            *make_table(
                product_ids, lambda: (*make_product(), choice([0, 3, 2147483647]))
            ),
            (500, 1, 1, "Only in the shop", None, AMOUNTS[2], 0),
        ],
        shop.INVENTORY: make_table(
            order_ids,
            lambda: (
                sample_skewed(1, product_ids),
                choice([0, -3, 3, 2147483647]),
                choice(["A", "a", "B "]),
            ),
        ),
        shop.ORDERS: make_table(
            order_ids,
            lambda: (
                sample_skewed(1, customer_ids),
                sample_skewed(1, [500, *product_ids]),
                sample_date(),
                choice(AMOUNTS),
            ),
        ),
        shop.SHIPMENTS: make_table(
            list(range(700)),
            lambda: (
                sample_skewed(1, order_ids),
                choice([None, sample_date(), sample_date()]),
                choice(NAMES[:3]),
            ),
        ),
        star.PRODUCT_VERSIONS: make_table(
            list(range(-3, 130)),
            lambda: (
                *(
                    sample_skewed(1, product_ids),
                    *make_product(),
                    choice([None, *TIMESTAMPS]),
                ),
                *(
                    choice([None, star.OPEN_END_TIMESTAMP, *EXTENDED_TIMESTAMPS]),
                    choice([None, False, True, True]),
                ),
            ),
        ),
        star.PRODUCT_UPDATES: updates + updates[::7],
        MARKETPLACE_ORDERS: [(1, 1, 1, DAYS[0], AMOUNTS[2])],
        GUEST_CHECKOUTS: [(1, NAMES[0], NAMES[1], EMAILS[0], None, None)],
    }
