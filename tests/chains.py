"""Synthetic retail chain data with frequent edge cases and data quality issues.

Codes and document numbers have low cardinality to force key collisions: documents span stores,
receipts go to the wrong store, lots map to two products, and balances cross zero many times.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from stockledger.plans import defaults
from stockledger.sources import feeds
from tests.support import HUB, Shop, at, june_date

STORE_NAMES = {
    HUB: "Central",
    "100010004": "North",
    "100010006": "Market",
    "100010009": "Market",
    "100010011": "market ",
    "100010012": "Market",
}
STORES = [*list(STORE_NAMES)[:-1], "100010099"]
CATEGORIES = ["Home", "Toys", "Beauty", "toys", "", None]
SUB_CATEGORIES = ["Plush", "Storage", "Mugs", "Décor", None]
PRODUCTS = [f"0{number}" for number in range(14)]
STATUSES = [None, "OK", "OK", "", " rejected ", "REJECTED\t", "Pending", "Geprüft"]
QUANTITIES = [0, 1, 1, 2, 3, 5, 8, 0.1255, -2]


def generate_dirty_source(path: Path, seed: int) -> str:
    """Write a synthetic source folder whose data quality issues do not fail month-end refreshes."""
    rng = random.Random(seed)
    shop = Shop(path)
    _add_master_data(shop, rng)
    for fact, n_lines in zip(
        feeds.FACTS, (120, 220, 200, 25, 25, 40, 320), strict=True
    ):
        for _ in range(n_lines):
            _add_fact_line(shop, rng, fact)
    _add_users_and_requests(shop, rng)
    return shop.write()


def _random_lot(rng: random.Random) -> str:
    product = min(rng.choice(PRODUCTS), rng.choice(PRODUCTS), rng.choice(PRODUCTS))
    return f"{product}-{rng.choice('AABc')}"


def _add_master_data(shop: Shop, rng: random.Random) -> None:
    for code, name in STORE_NAMES.items():
        shop.store(code, name)
    for code, name in (
        ("100010004", "North Gate"),
        (None, "Nowhere"),
        ("100010013", None),
    ):
        shop.store(code, name, entered_at=at(40))
    for barcode in PRODUCTS[1:]:
        user_barcode = rng.choice(
            [None, "", "X3-b", "U1", f"U{barcode}", f"U{barcode}"]
        )
        category_pair = rng.choice(CATEGORIES), rng.choice(SUB_CATEGORIES)
        updated_at = at(15) if rng.random() < 0.3 else None
        shop.product(
            barcode, *category_pair, user_barcode=user_barcode, entered_at=updated_at
        )
        if updated_at:
            shop.product(
                barcode, "Clearance", item_name='An "old"\nname', removed_at=updated_at
            )
    shop.product("05", "Home", entered_at=at(10), removed_at=at(11))
    shop.product("02", "Home", "Plush", entered_at=at(41)).product(
        None, entered_at=at(41)
    )
    for _ in range(40):
        prices = (rng.choice([None, 0, 1.2345, 7, 19.99]) for _ in range(2))
        shop.price(
            _random_lot(rng),
            *prices,
            entered_at=rng.choice([None, None, at(20), at(45)]),
        )
    shop.price("01-A", 1, 2, barcode="07").price(None, 1, 2, entered_at=at(42))


def _add_fact_line(shop: Shop, rng: random.Random, fact: feeds.Fact) -> None:
    day = rng.choice([rng.randint(-400, 60), rng.randint(-40, 45), rng.randint(27, 32)])
    entered_at = at(day, 23) + timedelta(rng.choice([0, 0, 0, -2, 1, 30, 31, 100]))
    overrides = {"entered_at": entered_at, "txn_date": at(day, rng.choice([0, 12, 23]))}
    if rng.random() < 0.15:
        overrides["removed_at"] = entered_at + timedelta(rng.choice([0, 3, 45]))
    choices = {
        **dict.fromkeys(("store_code", "delivery_from", "delivery_to"), STORES),
        **dict.fromkeys(("cpu", "mrp"), [None, 1.2345, 3, 3, 10]),
        "status": STATUSES,
        fact.other_quantity: [0, 0, 0, 1, 5],
    }
    overrides |= {
        name: rng.choice(values)
        for name, values in choices.items()
        if name in fact.columns
    }
    if fact is feeds.DISPATCHES and rng.random() < 0.05:
        overrides["delivery_to"] = "100010012"
    if rng.random() < 0.03:
        overrides["txn_date"] = rng.choice([None, datetime(1999, 1, 1)])
    if rng.random() < 0.05:
        overrides |= {
            rng.choice(fact.required): None,
            "entered_at": at(44),
            "removed_at": None,
        }
    qty = rng.choice(QUANTITIES) * (4 if fact is feeds.PURCHASES else 1)
    lot = _random_lot(rng)
    doc = f"D{rng.randint(1, 5)}"
    for _ in range(rng.choice([1, 1, 1, 1, 2])):
        shop.line(fact, day, lot, qty, doc, **overrides)


def _add_users_and_requests(shop: Shop, rng: random.Random) -> None:
    def sample(values: list) -> list:
        return rng.choices(values, k=rng.choice([0, 1, 2, 3, 5]))

    def sample_or_none(values: list) -> list | None:
        return rng.choice([None, sample(values)])

    stores = [*STORE_NAMES, *STORES, None]
    categories = [*CATEGORIES, "Clearance"]
    shop.user(defaults.ADMINISTRATOR, [HUB], admin=True, email="zed@shop.example")
    shop.user(
        defaults.AREA_MANAGER,
        STORES[1:3] + ["100010012"],
        ["Toys", "Home", "Clearance"],
    )
    users = [f"user{number}" for number in range(10)]
    for user in users:
        email = rng.choice(
            [None, "ann@shop.example", "Bo@shop.example", "é@shop.example"]
        )
        shop.user(
            user,
            sample_or_none(stores) or [],
            sample_or_none(categories) or [],
            user == "user0",
            email,
        )
    user_pool = [*users, None, "stranger"]
    for _ in range(110):
        kind = rng.choices(
            ["report", "set_stores", "set_categories", "delete_user"], [9, 3, 3, 1]
        )
        shop.request(
            kind[0],
            rng.choice(
                user_pool
                if kind == ["report"]
                else [defaults.ADMINISTRATOR] * 20 + user_pool
            ),
            rng.choice(user_pool),
            day=rng.choice([35, 35, 55]),
            copies=rng.choice([1, 1, 2]),
            as_of_date=rng.choice(
                [None, june_date(30), *[june_date(rng.randint(-420, 60))] * 3]
            ),
            store_codes=rng.choice([None, sample(stores), sample(stores)]),
            categories=sample_or_none(categories),
            sub_categories=rng.choice([None, sample_or_none(SUB_CATEGORIES)]),
        )
