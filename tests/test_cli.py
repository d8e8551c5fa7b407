"""End-to-end CLI tests, from a source directory to report output."""

import csv

import pytest

from stockledger.cli import main
from tests.support import Shop, at, rows


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("source"))
    shop.store("S1", "One").store("S2", "Two").price("P-A", 1, 2)
    shop.product("P", "Toys", item_name='12" bear, red ')
    shop.purchase(1, "S1", "P-A", 5).purchase(1, "S2", "P-A", 7).sale(
        20, "S1", "P-A", None
    )
    shop.user("admin", admin=True).user("clerk", ["S1"]).user("leaver", ["S1"])
    shop.request("set_stores", "admin", "clerk", store_codes=["S2"])
    shop.user("temp").request("set_categories", "admin", "temp", categories=["Toys"])
    shop.product("Q", "Home", "Cups").request("delete_user", "admin", "leaver")
    return shop.write()


@pytest.fixture(scope="module")
def run(spark, source, tmp_path_factory):
    """Return a CLI runner for a warehouse loaded with grants and source data as of 10 June."""
    paths = {"source": source, "warehouse": tmp_path_factory.mktemp("warehouse")}

    def run_command(command, *extra_args):
        return main(
            [*(arg.format(**paths) for arg in command.split()), *map(str, extra_args)],
            spark,
        )

    assert (
        run_command("refresh --source {source} --warehouse {warehouse} --at", at(10))
        == 0
    )
    assert run_command("grants --accounts {source} --warehouse {warehouse}") == 0
    return run_command


def test_report_enforces_published_grants(spark, run, tmp_path):
    command = (
        "report store --warehouse {warehouse} --as-of 2025-06-10 --accounts {source}"
    )
    assert run(command, "--user", "clerk", "--output", tmp_path / "out") == 0
    report_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(report_df, "store_name", "on_hand_stock_qty") == [("Two", 7)]
    assert run(command, "--user", "leaver") == 1


def test_report_rejects_unknown_user(run):
    assert run("run user_product_report --source {source} --user nobody") == 1


def test_single_grant_survives_log_replay_and_restricts_choices(run, capsys):
    path_options = "--accounts {source} --warehouse {warehouse}"
    assert (
        run(f"grant categories {path_options} --caller clerk --user temp --to Home")
        == 1
    )
    assert (
        run(f"grant categories {path_options} --caller admin --user temp --to Hme") == 1
    )
    assert (
        run(f"grant categories {path_options} --caller admin --user temp --to Home")
        == 0
    )
    assert run(f"grants {path_options}") == 0
    capsys.readouterr()
    assert run(f"choices categories {path_options} --user temp") == 0
    stdout = capsys.readouterr().out
    assert "Home" in stdout and "Toys" not in stdout


def test_csv_output_is_spreadsheet_compatible(run, tmp_path):
    command = "report lot --warehouse {warehouse} --stores S1 --search p_a --format csv --output"
    assert run(command, tmp_path / "out") == 0
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    (row,) = csv.DictReader(csv_path.read_text().splitlines())
    assert (row["item_name"], row["pending_cost_value"]) == (
        '12" bear, red ',
        "0.00000000",
    )


def test_sql_command_can_query_views(run, capsys):
    query = "SELECT sum(stock_qty) AS total FROM stock_qty"
    assert run("sql --warehouse {warehouse} --as-of 2025-06-10", query) == 0
    assert "12.0000" in capsys.readouterr().out


def test_invalid_data_returns_nonzero_exit_code(run):
    assert run("check --source {source}") == 1
    assert run("refresh --source {source} --warehouse {warehouse} --at", at(25)) == 1


def test_admin_request_is_rejected_after_account_deletion(spark, run, tmp_path):
    shop = Shop(tmp_path / "source").store("S1", "One").store("S2", "Two").user("clerk")
    shop.user("old", admin=True).request(
        "set_stores", "old", "clerk", store_codes=["S1"]
    )
    shop.user("new", admin=True).request("delete_user", "new", "old")
    source = shop.request("set_stores", "old", "clerk", store_codes=["S2"]).write()
    assert run("refresh --source", source, "--warehouse", tmp_path) == 0
    for output in (tmp_path / "first", tmp_path / "again"):
        assert (
            run(
                "grants --accounts", source, "--warehouse", tmp_path, "--output", output
            )
            == 0
        )
        grants = rows(spark.read.parquet(str(output)), "user_id", "granted")
        assert grants == [("clerk", "S1"), ("new", "")]


def test_refresh_writes_snapshots_when_enabled(run, tmp_path, capsys):
    source = Shop(tmp_path / "source").purchase(1, "S1", "P-A", 5).write()
    assert (
        run(
            "refresh --snapshots --source",
            source,
            "--warehouse",
            tmp_path,
            "--at",
            at(31),
        )
        == 0
    )
    for option, column in (("", "stock_qty"), ("--changes", "qty_after")):
        assert run(f"snapshots {option} --warehouse", tmp_path) == 0
        stdout = capsys.readouterr().out
        assert column in stdout and "2025-06-30" in stdout and "5.0000" in stdout


def test_runs_job_by_name(run, capsys):
    assert run("run stock_qty --source {source} --as-of 2025-06-01 --stores S2") == 0
    stdout = capsys.readouterr().out
    assert "7.0000" in stdout and "5.0000" not in stdout


def test_status_shows_last_successful_refresh(run, capsys):
    assert run("status --warehouse {warehouse}") == 0
    assert f"last refreshed: {at(10)}" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(run, tmp_path, capsys):
    assert run("stream balances --arrivals {source} --folder", tmp_path) == 0
    assert run("live balances --folder", tmp_path) == 0
    assert "7.0000" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command",
    [
        "refresh --source {source} --warehouse {warehouse} --overlap-days 366",
        "run price_master --source {source} --as-of 2025-06-01",
        "report store --warehouse {source}",
        "snapshots --warehouse {warehouse}",
    ],
)
def test_rejects_invalid_options(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)
