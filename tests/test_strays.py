"""Tests for greedy matching of unmatched receipts, including a brute-force comparison."""

import time
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from stockledger.analytics.strays import UnmatchedTransfer, match_greedily
from stockledger.plans.analytics.jobs import stray_receipt_matching
from tests.support import Shop, june_date, rows

UNMATCHED_TRANSFERS = st.lists(
    st.builds(
        UnmatchedTransfer,
        qty=st.integers(1, 5).map(Decimal),
        challan_no=st.sampled_from("ABCDEFGHé"),
        store_code=st.sampled_from("STs"),
        day=st.integers(0, 4),
    ),
    unique_by=lambda transfer: (transfer.challan_no, transfer.store_code),
    min_size=8,
)


@given(UNMATCHED_TRANSFERS)
def test_greedy_matching_agrees_with_brute_force(transfers):
    receipts = transfers[::2]
    dispatches = transfers[1::2]
    expected = {}
    candidate_pairs = sorted(
        (abs(r.qty - d.qty), r.day - d.day, r[1:3], d[1:3], r, d)
        for r in receipts
        for d in dispatches
        if 0 <= r.day - d.day <= 2 and (r.store_code == d.store_code or r[1] == d[1])
    )
    for *_, receipt, dispatch in candidate_pairs:
        if receipt not in expected and dispatch not in expected.values():
            expected[receipt] = dispatch
    assert match_greedily(receipts, dispatches, max_days=2) == expected


def test_matching_scales_when_every_pair_is_a_candidate():
    receipts = [
        UnmatchedTransfer(Decimal(n % 7), f"R{n}", "S", 9) for n in range(20_000)
    ]
    dispatches = [
        UnmatchedTransfer(Decimal(n % 5), f"D{n}", "S", n % 3) for n in range(20_000)
    ]
    start_time = time.process_time()
    assert (
        len(set(match_greedily(receipts, dispatches, max_days=60).values())) == 20_000
    )
    assert time.process_time() - start_time < 60


def test_matches_closest_quantity_first_then_remaining_dispatches(spark, tmp_path):
    shop = Shop(tmp_path).dispatch(1, "W", "S", "P-A", 10, doc="D1")
    shop.dispatch(1, "W", "T", "P-A", 9, doc="D2").receipt(
        2, "W", "T", "P-A", 6, doc="D2"
    )
    shop.receipt(2, "W", "S", "P-A", 9, doc="D2").receipt(
        9, "X", "S", "P-A", 10, doc="DI"
    )
    shop.dispatch(-60, "W", "S", "Q-A", 1, doc="old").dispatch(
        2, "W", "S", "Q-A", 1, doc="later"
    )
    shop.dispatch(1, "W", "S", "Q-A", 1, doc="void", status="rejected")
    shop.receipt(1, "W", "S", "Q-A", 1, doc="lone").receipt(
        1, "W", "S", "Q-A", 0, doc="nothing"
    )
    assert rows(stray_receipt_matching(spark, shop.write()).drop("barcode")) == [
        ("D2", "S", "P-A", june_date(2), 9, "D2", "T", 3, "wrong_store"),
        ("DI", "S", "P-A", june_date(9), 10, "D1", "S", 10, "wrong_number"),
        ("lone", "S", "Q-A", june_date(1), 1, None, None, None, None),
    ]
