"""All document lines in a common schema, for listing and comparing whole fact tables."""

from pyspark.sql import DataFrame

from stockledger.frames import union_all
from stockledger.functions.amounts import AMOUNT
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import FACTS, Fact


def document_lines(tables: Tables) -> DataFrame:
    """Union the seven fact tables without filtering by status.

    For transfers, ``store_code`` is the sender. ``qty`` is the feed's main quantity, and
    ``other_qty`` is a sale's returned or a receipt's expected quantity. Missing columns are null.
    """
    return union_all(
        tables[fact].selectExpr(*_document_select_exprs(fact)) for fact in FACTS
    )


def _document_select_exprs(fact: Fact) -> list[str]:
    is_transfer = "delivery_to" in fact.columns
    return [
        f"'{fact.table}' AS table_name",
        f"{fact.document} AS doc_no",
        "txn_date",
        "delivery_from AS store_code" if is_transfer else "store_code",
        "delivery_to" if is_transfer else "string(NULL) AS delivery_to",
        "barcode",
        "sal_barcode",
        "cpu",
        "mrp",
        f"{fact.quantity} AS qty",
        f"CAST({fact.other_quantity or 'NULL'} AS {AMOUNT}) AS other_qty",
        "status" if "status" in fact.columns else "string(NULL) AS status",
    ]
