"""Temporary views that expose the ledger, stock measures and reports to SQL users."""

from collections.abc import Iterable
from datetime import date

from stockledger.operators import balances, cycles, reports, transfers
from stockledger.operators.ledger import stock_ledger
from stockledger.operators.reports import WHOLE_CHAIN, Scope
from stockledger.sources.extract import Tables


def register_views(
    tables: Tables,
    as_of: date,
    scope: Scope = WHOLE_CHAIN,
    search: str | None = None,
    names: Iterable[str] | None = None,
) -> None:
    """Register all views, or only those in ``names``, as session-scoped temporary views.

    ``stock_ledger`` is unfiltered. Stock measure views are filtered by date and requested stores,
    and reports apply the full scope. Views are evaluated lazily, except that a report with a
    product filter or a search materializes its matching barcodes at registration.
    """
    ledger = stock_ledger(tables)
    filter_args = (as_of, scope.stores)
    view_builders = {
        "stock_ledger": lambda: ledger,
        "stock_qty": lambda: balances.stock_qty(ledger, *filter_args),
        "opening_onhand": lambda: balances.opening_onhand(ledger, *filter_args),
        "pending_stock": lambda: transfers.pending_stock(tables, *filter_args),
        "stock_cycles": lambda: cycles.stock_cycles(ledger, *filter_args),
        "lot_stock_period": lambda: cycles.lot_stock_period(
            cycles.stock_cycles(ledger, *filter_args)
        ),
        "product_stock_age": lambda: cycles.product_stock_age(ledger, *filter_args),
        "lot_report": lambda: reports.lot_report(tables, as_of, scope, search),
        "product_report": lambda: reports.product_report(tables, as_of, scope),
        "store_report": lambda: reports.store_report(tables, as_of, scope),
    }
    for name in view_builders if names is None else names:
        view_builders[name]().createOrReplaceTempView(name)
