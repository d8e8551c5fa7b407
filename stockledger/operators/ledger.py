"""The stock ledger: seven document types mapped to a common schema of inflows and outflows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from stockledger.frames import union_all
from stockledger.functions.amounts import AMOUNT
from stockledger.functions.dates import dated_on_or_before
from stockledger.functions.predicates import Codes, is_listed, status_is_not
from stockledger.sources import feeds
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import FACTS, Fact

LOT = ("barcode", "sal_barcode")
STORE_PRODUCT = ("store_code", "barcode")
STOCK_KEY = ("store_code", "barcode", "sal_barcode")

LEDGER_SCHEMA = (
    "store_code string, barcode string, sal_barcode string, txn_date date, "
    f"in_qty {AMOUNT}, out_qty {AMOUNT}, source_type string"
)


@dataclass(frozen=True)
class PostingRule:
    """Mapping from a feed's lines to stock movements."""

    source_type: str
    in_qty: str = "0"
    out_qty: str = "0"
    store: str = "store_code"
    void_statuses: tuple[str, ...] = ()


# Each feed's source type, movement direction, store column and the statuses that void its lines.
POSTING_RULES = {
    feeds.PURCHASES: PostingRule(
        "PURCHASE", in_qty="pur_qty", void_statuses=("REJECTED", "PENDING")
    ),
    # Received goods count as stock regardless of the receipt's status.
    feeds.RECEIPTS: PostingRule(
        "DELIVERY_RECEIVE", in_qty="rcv_qty", store="delivery_to"
    ),
    feeds.SALES: PostingRule("SALE", in_qty="rtn_qty", out_qty="sale_qty"),
    feeds.ADJUSTMENTS: PostingRule(
        "ADJUSTMENT", in_qty="greatest(adj_qty, 0)", out_qty="greatest(-adj_qty, 0)"
    ),
    feeds.DISPATCHES: PostingRule(
        "DELIVERY_DISPATCH",
        out_qty="del_qty",
        store="delivery_from",
        void_statuses=("REJECTED",),
    ),
    feeds.DAMAGE: PostingRule("DAMAGE", out_qty="dml_qty", void_statuses=("REJECTED",)),
    feeds.PURCHASE_RETURNS: PostingRule(
        "PURCHASE_RETURN", out_qty="rtn_qty", void_statuses=("REJECTED",)
    ),
}


def posted_lines(tables: Tables, fact: Fact) -> DataFrame:
    """Return a feed's lines, excluding those with a void status."""
    void_statuses = POSTING_RULES[fact].void_statuses
    return (
        tables[fact].filter(status_is_not(void_statuses))
        if void_statuses
        else tables[fact]
    )


def stock_ledger(
    tables: Tables, facts: Sequence[Fact] = FACTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the stock ledger, with one row per posted line.

    Returns the stock key, ``txn_date``, ``in_qty``, ``out_qty``, ``source_type`` and any extra
    columns in ``keep``. Lines are not deduplicated or checked against master data. The inputs may
    be streaming DataFrames.
    """

    def to_ledger_entries(fact: Fact) -> DataFrame:
        rule = POSTING_RULES[fact]
        return posted_lines(tables, fact).selectExpr(
            f"{rule.store} AS store_code",
            *LOT,
            "txn_date",
            f"CAST({rule.in_qty} AS {AMOUNT}) AS in_qty",
            f"CAST({rule.out_qty} AS {AMOUNT}) AS out_qty",
            f"'{rule.source_type}' AS source_type",
            *keep,
        )

    return union_all(to_ledger_entries(fact) for fact in facts)


def lines_as_of(
    lines: DataFrame, as_of: date | None, stores: Codes = None
) -> DataFrame:
    """Filter lines to ``stores`` and to dates through ``as_of``. None disables either filter."""
    if as_of is not None:
        lines = lines.filter(dated_on_or_before(as_of))
    return lines if stores is None else lines.filter(is_listed("store_code", stores))


def movements(
    ledger: DataFrame, as_of: date | None = None, stores: Codes = None
) -> DataFrame:
    """Return the ledger through ``as_of``, with the derived columns used in stock aggregations.

    ``net_qty`` is in minus out. ``sold_qty`` is sold minus returned, and null unless the line is a
    sale. ``moved`` is true if either ``in_qty`` or ``out_qty`` is non-zero.
    """
    return lines_as_of(ledger, as_of, stores).selectExpr(
        "*",
        "in_qty - out_qty AS net_qty",
        "CASE WHEN source_type = 'SALE' THEN out_qty - in_qty END AS sold_qty",
        "in_qty <> 0 OR out_qty <> 0 AS moved",
    )
