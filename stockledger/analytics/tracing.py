"""Trace lots across stores and group barcodes that identify the same product."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from stockledger.frames import union_all
from stockledger.operators.graphs import connected_components, nearest_origins
from stockledger.operators.ledger import LOT, lines_as_of, posted_lines
from stockledger.operators.matching import skew_safe_join
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import PURCHASES, RECEIPTS
from stockledger.sources.scratch import materialize


def trace_lots(tables: Tables, as_of: date) -> DataFrame:
    """Return every store that handled a lot and its transfer hops from a purchase, for recalls.

    A store that sent or received the lot but is not reachable from a purchase through receipts
    has null ``hops`` and ``origin_store``. Date order along a path is ignored.
    """
    purchases = lines_as_of(posted_lines(tables, PURCHASES), as_of).filter(
        "pur_qty > 0"
    )
    receipts = lines_as_of(posted_lines(tables, RECEIPTS), as_of).filter("rcv_qty > 0")
    # A purchase is represented as an edge with a null source node.
    edges = union_all(
        [
            receipts.selectExpr(
                *LOT, "delivery_from AS node", "delivery_to AS next_node"
            ),
            purchases.selectExpr(*LOT, "store_code AS next_node"),
        ]
    )
    edges = materialize(edges.distinct(), "lot-links")
    origins = edges.filter("node IS NULL").selectExpr(*LOT, "next_node AS node")
    nodes = (
        edges.selectExpr(*LOT, "stack(2, node, next_node) AS node").dropna().distinct()
    )
    reachable = nearest_origins(origins, edges.filter("node IS NOT NULL"), LOT)
    return nodes.join(reachable, [*LOT, "node"], "left").selectExpr(
        "node AS store_code", *LOT, "hops", "origin AS origin_store"
    )


def group_product_codes(products: DataFrame, price_rows: DataFrame) -> DataFrame:
    """Group barcodes that identify the same product because they share a shelf code or a lot.

    ``price_rows`` is the price list before deduplication. Barcodes that share a code are linked
    to the minimum barcode rather than pairwise, so the edge count grows linearly instead of
    quadratically.
    """
    shelf_codes = products.filter("user_barcode <> ''").selectExpr(
        "barcode", "'shelf' AS kind", "user_barcode AS code"
    )
    lots = (
        skew_safe_join(price_rows, products, ["barcode"], "left_semi")
        .filter("sal_barcode IS NOT NULL")
        .selectExpr("barcode", "'lot' AS kind", "sal_barcode AS code")
    )
    product_codes = union_all([shelf_codes, lots]).distinct()
    shared_codes = (
        product_codes.groupBy("kind", "code")
        .agg(F.min("barcode").alias("least_barcode"), count("*").alias("barcodes"))
        .filter("barcodes > 1")
    )
    edges = skew_safe_join(product_codes, shared_codes, ["kind", "code"]).select(
        "barcode", "least_barcode"
    )
    components = connected_components(edges).toDF("barcode", "group_barcode")
    sizes = components.groupBy("group_barcode").agg(count("*").alias("others"))
    members = products.join(components, "barcode", "left").selectExpr(
        "barcode", "coalesce(group_barcode, barcode) AS group_barcode"
    )
    return skew_safe_join(members, sizes, ["group_barcode"], "left").selectExpr(
        "barcode", "group_barcode", "zeroifnull(others) + 1 AS group_size"
    )
