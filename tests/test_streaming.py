"""Tests for streaming jobs with late-arriving data, restarts and replayed batches."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from stockledger.sources.extract import load_tables
from stockledger.sources.folder import FolderSource
from stockledger.sources.warehouse import Draft, Release, Warehouse
from stockledger.streaming import grants, sinks, stock
from tests.support import Shop, at, june_date, rows


@pytest.fixture
def shop(tmp_path):
    return Shop(tmp_path / "arrivals")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, shop, folder):
    """Write the shop's new rows and run a job from its checkpoint until all input is processed."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    def run_job(job):
        job(FolderSource(session, shop.write()).streaming(), folder).awaitTermination()
        return Warehouse(spark, folder).current()

    return run_job


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    shop, deliver, monkeypatch, published
):
    original_publish = Draft.publish

    def crash_on_publish(draft, **metadata):
        if published:
            original_publish(draft, **metadata)
        raise OSError("a made-up crash")

    shop.purchase(1, "S", "P-A", 10).sale(2, "S", "P-A", 4, removed_at=at(3)).sale(
        2, "S", "Q-A", 1
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", crash_on_publish)
        deliver(stock.start_balances)
    shop.sale(-300, "S", "P-A", 1).sale(-300, "S", "P-A", 1)
    assert rows(stock.BALANCES.read(deliver(stock.start_balances))) == [
        ("S", "P", "P-A", 4, 1, 8),
        ("S", "Q", "Q-A", 1, 0, -1),
    ]


def test_rejects_existing_tables_without_checkpoint(spark, shop, deliver, folder):
    shop.dispatch(1, "W", "S", "P-A", 5)
    deliver(stock.start_transfer_matching)
    copy = shutil.copytree(
        folder, f"{folder}-copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    stream_source = FolderSource(
        spark, shop.receipt(2, "W", "S", "P-A", 5).write()
    ).streaming()
    with pytest.raises(StreamingQueryException, match="does not match the tables"):
        stock.start_transfer_matching(stream_source, copy).awaitTermination()


def test_late_sales_update_daily_totals(shop, deliver):
    shop.sale(1, "S", "P-A", 2, mrp=3, entered_at=at(31)).sale(
        2, "S", "P-A", 1, mrp=None
    )
    deliver(stock.start_daily_sales)
    shop.sale(1, "S", "P-A", 5, returned=1, mrp=1, entered_at=at(32))
    assert rows(stock.DAILY_SALES.read(deliver(stock.start_daily_sales))) == [
        ("S", june_date(1), 2, 7, 1, 10, 1),
        ("S", june_date(2), 1, 1, 0, 0, 0),
    ]


def test_scheduled_stream_ingests_new_files_with_old_modification_times(
    spark, shop, folder
):
    stream_source = FolderSource(spark, shop.sale(1, "S", "P-A", 1).write()).streaming()
    archive_dir = Path(
        Shop(shop.path.parent / "archive").sale(2, "S", "P-A", 2).write()
    )
    (old_file,) = archive_dir.glob("erp_sale.parquet/*")
    os.utime(old_file, (1e9, 1e9))
    query = stock.start_ledger(stream_source, folder, every="100 milliseconds")
    try:
        query.processAllAvailable()
        os.link(old_file, shop.path / old_file.relative_to(archive_dir))
        query.processAllAvailable()
        query.processAllAvailable()  # The first call may return on a trigger already in progress
    finally:
        query.stop()
    assert rows(stock.read_ledger(spark, folder), "out_qty") == [(1,), (2,)]


def test_transfers_close_and_reopen_regardless_of_arrival_order(shop, deliver):
    def refresh_open_transfers():
        release = deliver(stock.start_transfer_matching)
        return rows(stock.OPEN_TRANSFERS.read(release), "challan_no", "pending_qty")

    shop.receipt(3, "W", "S", "P-A", 4, doc="early").dispatch(
        1, "W", "S", "P-A", 5, doc="usual"
    )
    assert refresh_open_transfers() == [("usual", 5)]
    shop.dispatch(1, "W", "S", "P-A", 7, doc="early").receipt(
        2, "W", "X", "P-A", 5, doc="usual"
    )
    assert refresh_open_transfers() == [("early", 3)]
    shop.receipt(4, "W", "S", "P-A", -1, doc="usual")
    assert refresh_open_transfers() == [("early", 3), ("usual", 1)]


def test_backdated_lines_update_and_retract_alerts_across_compaction(
    shop, deliver, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_APPENDED_BATCHES", 2)

    def refresh_alerts():
        release = deliver(stock.start_stock_out_alerts)
        assert all(len(partitions) <= 2 for partitions in release.folders.values())
        return rows(stock.STOCK_OUT_ALERTS.read(release).drop("store_code", "barcode"))

    unchanged_alert = ("Q-A", june_date(2), 0, None)
    shop.purchase(1, "S", "Q-A", 1).sale(2, "S", "Q-A", 1)
    shop.purchase(1, "S", "P-A", 5).sale(9, "S", "P-A", 5)
    assert refresh_alerts() == [("P-A", june_date(9), 0, None), unchanged_alert]
    shop.damage(4, "S", "P-A", 6).purchase(12, "S", "P-A", 9)
    assert refresh_alerts() == [
        ("P-A", june_date(4), -1, june_date(12)),
        unchanged_alert,
    ]
    shop.receipt(2, "W", "S", "P-A", 20)
    assert refresh_alerts() == [unchanged_alert]


@pytest.mark.parametrize(
    "job", [stock.start_transfer_matching, stock.start_stock_out_alerts]
)
def test_single_row_batch_updates_one_state_key_without_reading_tables(
    spark, shop, folder, job, monkeypatch
):
    def run_job():
        query = job(FolderSource(spark, shop.write()).streaming(), folder)
        query.awaitTermination()
        return query.lastProgress

    for n in range(300):
        shop.dispatch(1, "W", "S", f"P{n}-A", 5)
    run_job()
    shop.dispatch(2, "W", "S", "P0-A", 1)
    read, tables_read = Release.read, []
    monkeypatch.setattr(
        Release, "read", lambda *a, **k: tables_read.append(a[1]) or read(*a, **k)
    )
    progress = run_job()
    (state,) = progress["stateOperators"]
    assert (
        progress["numInputRows"],
        state["numRowsUpdated"],
        state["numRowsTotal"],
    ) == (1, 1, 300)
    assert tables_read == []


def test_grant_upsert_keeps_latest_request_regardless_of_arrival_order(
    spark, shop, deliver
):
    def start_job(stream_source, folder):
        batch_source = FolderSource(stream_source.spark, stream_source.folder)
        requests = stream_source.requests()
        master_tables = load_tables(batch_source)
        return grants.start_grant_upserts(
            requests, batch_source.users(), master_tables, folder
        )

    shop.store("S1", "One").store("S2", "Two")
    shop.user("admin", ["S9", None, "S9"], admin=True).user("clerk", ["S1"], ["Toys"])
    shop.request(
        "set_stores", "admin", "clerk", day=40, store_codes=["S2", "S1"], copies=2
    )
    deliver(start_job)
    shop.request("set_stores", "admin", "clerk", day=35, store_codes=["S2"])
    shop.request("set_stores", "clerk", "clerk", day=45).request(
        "set_categories", "admin", "clerk"
    )
    assert rows(grants.read_grants(deliver(start_job))) == [
        ("admin", ["S9"], [], None, None),
        ("clerk", ["S1", "S2"], [], 1, 4),
    ]
