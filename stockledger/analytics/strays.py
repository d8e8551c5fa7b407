"""Match orphan receipts, which have no dispatch, to their most likely open dispatches.

A mistyped document number, or a receipt booked at the wrong store, leaves an unmatched receipt and
an unmatched dispatch for the same lot. Pairs are matched greedily: by quantity difference, then by
days in transit. Each match rules out others, so each lot is processed in a single task. Before
that, lines are aggregated, and completed transfers and lots without an orphan are filtered out. The
task never enumerates all candidate pairs: each orphan looks up only its best available dispatch.
"""

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import date
from decimal import Decimal
from itertools import groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockledger.functions.amounts import QUANTITY, quantity
from stockledger.operators.ledger import LOT
from stockledger.operators.matching import skew_safe_join
from stockledger.operators.transfers import transfer_lines, transfer_totals
from stockledger.session import register_pickle_by_value
from stockledger.sources.extract import Tables
from stockledger.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_TRANSIT_DAYS = 60

_MATCH_SCHEMA = (
    "challan_no string, delivery_to string, barcode string, sal_barcode string, receive_date date, "
    f"received_qty {QUANTITY}, matched_challan_no string, matched_delivery_to string, "
    f"open_qty {QUANTITY}, reason string"
)
_ROWS_PER_BATCH = 10_000


def match_orphan_receipts(
    tables: Tables, as_of: date, max_days: int = MAX_TRANSIT_DAYS
) -> DataFrame:
    """Return one row per document, store and lot that was received but never dispatched.

    A match is a dispatch of the same lot that is not fully received, was sent up to ``max_days``
    earlier, and has the same store (``reason`` is ``wrong_number``) or document number
    (``wrong_store``). Each dispatch is matched at most once, and the match columns are null only
    if no eligible dispatch remains. Ties are broken by the receipt's document number and store,
    then by the dispatch's.
    """
    schema = to_arrow_schema(StructType.fromDDL(_MATCH_SCHEMA))

    def generate_match_rows(batches: Iterable[pyarrow.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for lot, lot_rows in groupby(rows, itemgetter(*LOT)):
            by_orphan_flag = {True: [], False: []}
            for row in lot_rows:
                by_orphan_flag[row["is_stray"]].append(
                    UnmatchedTransfer(
                        *(row[name] for name in UnmatchedTransfer._fields)
                    )
                )
            matches = match_greedily(
                by_orphan_flag[True], by_orphan_flag[False], max_days
            )
            for orphan in by_orphan_flag[True]:
                match_fields = (
                    _describe_match(orphan, matches[orphan])
                    if orphan in matches
                    else (None,) * 4
                )
                yield orphan.challan_no, orphan.store_code, *lot, orphan.day, orphan.qty, *match_fields

    def match_partition(
        batches: Iterable[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        match_rows = generate_match_rows(batches)
        while chunk := list(islice(match_rows, _ROWS_PER_BATCH)):
            yield pyarrow.RecordBatch.from_struct_array(
                pyarrow.array(chunk, pyarrow.struct(schema))
            )

    unmatched = materialize(_find_unmatched_transfers(tables, as_of), "loose-ends")
    candidates = skew_safe_join(
        unmatched, unmatched.where("is_stray").select(*LOT).distinct(), LOT, "left_semi"
    )
    return (
        candidates.repartition(*LOT)
        .sortWithinPartitions(*LOT)
        .mapInArrow(match_partition, _MATCH_SCHEMA)
    )


def _find_unmatched_transfers(tables: Tables, as_of: date) -> DataFrame:
    """Return orphan receipts and open dispatches, each with its unmatched quantity."""
    unmatched_qty = quantity(
        "coalesce(sent_qty - zeroifnull(received_qty), received_qty)"
    )
    return (
        transfer_totals(transfer_lines(tables, as_of))
        .withColumn("qty", unmatched_qty)
        .where("qty > 0")
        .selectExpr(
            *LOT,
            "sent_qty IS NULL AS is_stray",
            "qty",
            "challan_no",
            "store_code",
            "unix_date(coalesce(dispatch_date, receipt_date)) AS day",
        )
    )


class UnmatchedTransfer(NamedTuple):
    """An orphan receipt or an open dispatch. ``day`` is its earliest date in epoch days."""

    qty: Decimal
    challan_no: str
    store_code: str
    day: int

    def shelves(self, day: int) -> tuple[tuple, tuple]:
        """Return the dispatch index keys for ``day``: one by store and one by document number."""
        return (day, self.store_code, None), (day, None, self.challan_no)


def match_greedily(
    orphans: Iterable[UnmatchedTransfer],
    dispatches: Iterable[UnmatchedTransfer],
    max_days: int,
) -> dict[UnmatchedTransfer, UnmatchedTransfer]:
    """Map orphan receipts to dispatches, best pair first. Orphans without a match are omitted.

    The heap holds one candidate per orphan, which is recomputed if its dispatch is already matched.
    """
    available = set(dispatches)
    dispatch_index = defaultdict(list)
    for dispatch in sorted(available):
        for key in dispatch.shelves(dispatch.day):
            dispatch_index[key].append(dispatch)

    def push_best_candidate(orphan: UnmatchedTransfer) -> None:
        candidates = [
            (
                abs(orphan.qty - nearest.qty),
                days,
                orphan[1:3],
                nearest[1:3],
                orphan,
                nearest,
            )
            for days in range(max_days + 1)
            for key in orphan.shelves(orphan.day - days)
            if key in dispatch_index
            for nearest in _find_nearest_by_qty(dispatch_index[key], orphan.qty)
        ]
        if candidates:
            heapq.heappush(heap, min(candidates))

    heap, matches = [], {}
    for orphan in orphans if available else ():
        push_best_candidate(orphan)
    while heap and available:
        *_, orphan, dispatch = heapq.heappop(heap)
        if dispatch not in available:
            push_best_candidate(orphan)
            continue
        matches[orphan] = dispatch
        available.remove(dispatch)
        for key in dispatch.shelves(dispatch.day):
            del dispatch_index[key][bisect_left(dispatch_index[key], dispatch)]
    return matches


def _find_nearest_by_qty(
    dispatches: list[UnmatchedTransfer], qty: Decimal
) -> list[UnmatchedTransfer]:
    """Search a sorted list for the first dispatch of the nearest quantity on each side of ``qty``."""
    above = bisect_left(dispatches, qty, key=attrgetter("qty"))
    if not above:
        return dispatches[:1]
    below = bisect_left(dispatches, dispatches[above - 1].qty, key=attrgetter("qty"))
    return [dispatches[below], *dispatches[above : above + 1]]


def _describe_match(orphan: UnmatchedTransfer, dispatch: UnmatchedTransfer) -> tuple:
    reason = (
        "wrong_number" if dispatch.store_code == orphan.store_code else "wrong_store"
    )
    return dispatch.challan_no, dispatch.store_code, dispatch.qty, reason
