"""Build store reports in bulk, for every user or for an entire request log.

The ledger is pre-aggregated into cube cells keyed by store, category and sub-category, with null as
the wildcard key. Each user or request then looks up only the few cells that match its filters, so
the cost scales with ledger lines plus lookups rather than their product. Misrouted transfers (those
received at a store other than their destination) are looked up the same way, by the receiving
stores in the store filter. Tables that grow with the number of requests use shuffle joins only.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bool_or,
    col,
    explode,
    expr,
    lit,
    sort_array,
    zeroifnull,
)

from stockledger.access.entitlements import get_report_requests, get_user_entitlements
from stockledger.frames import create_small_dataframe, union_all
from stockledger.functions.amounts import (
    QUANTITY,
    VALUE,
    add_values,
    quantity,
    subtract_values,
)
from stockledger.functions.lists import (
    restrict_to_allowed,
    value_join_keys,
    filter_join_keys,
)
from stockledger.functions.windows import date_ordered_window, cumulative_frame
from stockledger.operators.matching import (
    join_on_key_list,
    skew_safe_join,
    force_sort_merge_join,
)
from stockledger.operators.positions import HUB_STORE
from stockledger.operators.reports import Scope, reported_products
from stockledger.operators.timeline import (
    TOTALS,
    change_totals,
    report_changes,
    transfer_events,
    with_pending_change,
)
from stockledger.operators.transfers import TRANSFER_KEY
from stockledger.operators.valuation import (
    MEASURES,
    PRICE_COLUMNS,
    QUANTITY_MEASURES,
    measure_totals,
)
from stockledger.sources.extract import Tables
from stockledger.sources.feeds import FIRST_BUSINESS_DAY, PRODUCTS, STORES
from stockledger.sources.scratch import materialize

# Key columns that identify a pending-stock correction. They are null on regular rows.
_CORRECTION_KEYS = ("other_receivers", "listed")
_CELL_KEYS = ("store_code", *_CORRECTION_KEYS, "category", "sub_category")
_DAILY_CHANGE_COLUMNS = {
    "day_qty": "qty",
    "day_cost_value": "cost_value",
    "day_sal_value": "sal_value",
}


def user_store_reports(
    tables: Tables, users: DataFrame, as_of: date, hub: str = HUB_STORE
) -> DataFrame:
    """Build each user's store report for one date, restricted to that user's grants."""
    cell_keys = ("store_code", "category")
    cell_totals = (
        reported_products(tables, as_of, Scope(hub=hub))
        .withColumn("category", explode(value_join_keys("category")))
        .groupBy(*cell_keys)
        .agg(*measure_totals())
    )
    entitlements = get_user_entitlements(users, tables[PRODUCTS])
    lookups = join_on_key_list(
        entitlements, "user_id", "allowed_stores", tables[STORES], "store_code"
    )
    lookups = lookups.withColumn(
        "category", explode(filter_join_keys("allowed_categories"))
    )
    return (
        skew_safe_join(lookups, cell_totals, cell_keys)
        .groupBy("user_id", "store_name")
        .agg(*measure_totals())
    )


def build_requested_store_reports(
    tables: Tables, requests: DataFrame, users: DataFrame, hub: str = HUB_STORE
) -> DataFrame:
    """Build a store report for each dated request, using its date, filters and caller's grants.

    Cells store daily deltas, so the totals for any date are a running sum. One case is not
    additive: a request's store filter excludes receipts at stores outside the filter, which affects
    only misrouted transfers. A filtered request therefore also looks up a correction cell that
    subtracts all misrouted receipts, plus cells that add back those at the stores in its filter.
    To build these, transfers are grouped by ``other_receivers`` and recomputed for each requested
    subset.
    """
    report_requests = get_report_requests(
        requests, force_sort_merge_join(get_user_entitlements(users, tables[PRODUCTS]))
    )
    report_requests = report_requests.filter(
        col("as_of_date") >= FIRST_BUSINESS_DAY
    ).select(
        "request_id",
        col("as_of_date").alias("txn_date"),
        "store_codes",
        restrict_to_allowed("store_codes", "allowed_stores").alias("shown_stores"),
        restrict_to_allowed("categories", "allowed_categories").alias("categories"),
        "sub_categories",
    )
    request_stores = materialize(
        join_on_key_list(
            report_requests, "request_id", "shown_stores", tables[STORES], "store_code"
        ),
        "request-stores",
    )
    start_date, end_date = request_stores.agg(
        F.min("txn_date"), F.max("txn_date")
    ).first()
    if start_date is None:
        measure_fields = (
            f"{name} {QUANTITY if name in QUANTITY_MEASURES else VALUE}"
            for name in MEASURES
        )
        schema = f"request_id bigint, store_name string, {', '.join(measure_fields)}"
        return create_small_dataframe(requests.sparkSession, [], schema)

    events = materialize(transfer_events(tables, end_date), "transfer-events")
    misrouted = events.filter("size(other_receivers) > 0")
    with_store_filter = request_stores.filter("store_codes IS NOT NULL")
    correction_lookups = materialize(
        _find_listed_receivers(with_store_filter, misrouted, start_date),
        "named-receivers",
    )
    pending = union_all(
        [
            events.drop("other_receivers"),
            _compute_corrections(misrouted, correction_lookups),
        ]
    )
    changes = report_changes(
        tables, pending, start_date, end_date, hub, apart=_CORRECTION_KEYS
    )

    lookups = (
        union_all(
            [
                request_stores,
                with_store_filter.withColumn("listed", _empty_store_array()),
                correction_lookups,
            ]
        )
        .withColumn("category", explode(filter_join_keys("categories")))
        .withColumn("sub_category", explode(filter_join_keys("sub_categories")))
    )
    join_keys = (*_CELL_KEYS, "txn_date")
    running_totals = _compute_running_totals(changes, lookups.select(*join_keys))
    return (
        skew_safe_join(lookups, force_sort_merge_join(running_totals), join_keys)
        .groupBy("request_id", "store_name")
        .agg(*_sum_columns(*TOTALS, *_DAILY_CHANGE_COLUMNS))
        .withColumns(_summed_measures())
        .withColumns(_derived_measures())
        .select("request_id", "store_name", *MEASURES)
    )


def _empty_store_array() -> Column:
    return array().cast("array<string>")


def _find_listed_receivers(
    request_stores: DataFrame, misrouted: DataFrame, start_date: date
) -> DataFrame:
    """Match each request and store to the ``other_receivers`` groups that overlap its store filter.

    The overlap is returned as ``listed``. A filter has no effect before a group's first transfer,
    or once all its transfers are settled counting only destination receipts and negative receipts.
    Groups settled by the earliest requested date are pruned. Each distinct filter is joined to the
    remaining groups on the stores it contains, so it is never paired with an unrelated group.
    """
    receiver_groups = (
        misrouted.filter("booked_at = store_code OR received_qty < 0")
        .groupBy(*TRANSFER_KEY, "other_receivers")
        .agg(
            F.min("txn_date").alias("first_day"),
            F.max("txn_date").alias("last_day"),
            expr("sum(sent_qty) > zeroifnull(sum(received_qty)) AS stays_open"),
        )
        .filter(col("stays_open") | (col("last_day") > start_date))
        .groupBy("store_code", "other_receivers")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            bool_or("stays_open").alias("stays_open"),
        )
    )
    filter_keys = ["store_code", "store_codes"]
    store_filters = request_stores.select(*filter_keys).dropna().distinct()
    filter_receivers = store_filters.withColumn(
        "receiver", explode(array_distinct("store_codes"))
    )
    group_members = receiver_groups.withColumn("receiver", explode("other_receivers"))
    matched_groups = (
        skew_safe_join(
            filter_receivers,
            force_sort_merge_join(group_members),
            ["store_code", "receiver"],
        )
        .withColumn(
            "listed", sort_array(array_intersect("other_receivers", "store_codes"))
        )
        .filter("receiver = array_min(listed)")
        .drop("receiver")
    )
    return skew_safe_join(
        request_stores, force_sort_merge_join(matched_groups), filter_keys
    ).filter("txn_date >= first_day AND (stays_open OR txn_date < last_day)")


def _compute_corrections(
    misrouted: DataFrame, correction_lookups: DataFrame
) -> DataFrame:
    """Compute per-event deltas that exclude all other receivers, then add back the listed ones."""
    receiver_subsets = force_sort_merge_join(
        correction_lookups.select("store_code", *_CORRECTION_KEYS).distinct()
    )
    booked = misrouted.withColumn("booked_qty", col("received_qty"))
    destination_only = _recompute_transfers(
        booked.withColumn("listed", _empty_store_array())
    )
    with_listed = _recompute_transfers(
        destination_only.drop("listed").join(
            receiver_subsets, ["store_code", "other_receivers"]
        )
    )
    return (
        union_all([destination_only.drop("other_receivers"), with_listed])
        .withColumn("pending_qty", quantity("pending_qty - former_qty"))
        .filter("pending_qty <> 0")
    )


def _recompute_transfers(events: DataFrame) -> DataFrame:
    """Recompute transfers using only receipts at the destination and the ``listed`` stores."""
    received_qty_expr = "if(booked_at = store_code OR array_contains(listed, booked_at), booked_qty, NULL)"
    updated_columns = {
        "former_qty": col("pending_qty"),
        "received_qty": expr(received_qty_expr),
    }
    return with_pending_change(events.withColumns(updated_columns), apart=["listed"])


def _compute_running_totals(changes: DataFrame, lookups: DataFrame) -> DataFrame:
    """Compute running totals and the same-day on-hand delta for each requested cell and date.

    Changes are pre-aggregated by cell and day, so the table no longer scales with the number of
    ledger lines. Requested dates are unioned in as rows with no delta, so a single running sum per
    cell covers all of them.
    """
    daily_changes = (
        changes.groupBy(*_CELL_KEYS, "kind", "txn_date")
        .agg(*_sum_columns("qty", "cost_value", "sal_value"))
        .withColumn("category", explode(value_join_keys("category")))
        .withColumn("sub_category", explode(value_join_keys("sub_category")))
    )
    same_day_aggs = (
        expr(f"sum({source_column}) FILTER (WHERE kind <> 'transit') AS {name}")
        for name, source_column in _DAILY_CHANGE_COLUMNS.items()
    )
    requested_cells = force_sort_merge_join(lookups.select(*_CELL_KEYS).distinct())
    matched_changes = skew_safe_join(
        daily_changes, requested_cells, _CELL_KEYS, "left_semi"
    )
    running_window = cumulative_frame(date_ordered_window(_CELL_KEYS))
    return (
        union_all([matched_changes, lookups.withColumn("is_wanted", lit(True))])
        .groupBy(*_CELL_KEYS, "txn_date")
        .agg(*change_totals(), *same_day_aggs, bool_or("is_wanted").alias("is_wanted"))
        .withColumns({name: F.sum(name).over(running_window) for name in TOTALS})
        .filter("is_wanted AND shown_changes > 0")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _summed_measures() -> dict[str, Column]:
    """Default measures with no changes to 0, leaving a value null if no key has its price."""
    measures = {
        name: quantity(zeroifnull(name)) for name in QUANTITY_MEASURES if name in TOTALS
    }
    for basis in PRICE_COLUMNS:
        for name in (f"on_hand_{basis}_value", f"pending_{basis}_value"):
            measures[name] = expr(f"if({basis}_changes > 0, zeroifnull({name}), NULL)")
    return measures


def _derived_measures() -> dict[str, Column]:
    """Derive opening (on hand minus same-day delta) and gross (on hand plus pending) measures."""
    measures = {
        "opening_stock_qty": quantity("on_hand_stock_qty - zeroifnull(day_qty)"),
        "gross_stock_qty": quantity("on_hand_stock_qty + pending_stock_qty"),
    }
    for basis in PRICE_COLUMNS:
        on_hand = f"on_hand_{basis}_value"
        daily_delta = f"zeroifnull(day_{basis}_value)"
        measures[f"opening_{basis}_value"] = subtract_values(on_hand, daily_delta)
        measures[f"gross_{basis}_value"] = add_values(on_hand, f"pending_{basis}_value")
    return measures
