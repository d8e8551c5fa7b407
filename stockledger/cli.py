"""Command-line interface: refresh a warehouse, check a source, report, stream, or run a named job.

The exit code is 0 on success, 1 on a data quality error, permission error or write conflict, and
2 on a usage error, so a scheduler can detect failures from the exit code alone.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockledger.access import lookups
from stockledger.access.entitlements import NotAuthorized, require_user, scope_for_user
from stockledger.access.grants import CATEGORY_GRANTS, STORE_GRANTS
from stockledger.access.replay import validate_requests_in_order
from stockledger.access.tables import (
    GrantRejected,
    apply_validated_requests,
    set_one_users_grants,
    read_stored_permissions,
    with_stored_grants,
)
from stockledger.operators import reports
from stockledger.operators.positions import HUB_STORE
from stockledger.operators.views import register_views
from stockledger.plans.catalog import ready_made_jobs
from stockledger.quality import constraints
from stockledger.refresh.bookmarks import (
    DEFAULT_OVERLAP_DAYS,
    MAX_OVERLAP_DAYS,
    MIN_OVERLAP_DAYS,
    read_sync_log,
)
from stockledger.refresh.delivery import ReportingDatabase, refresh_database
from stockledger.refresh.job import refresh, refreshed_at
from stockledger.refresh.layout import published_tables
from stockledger.refresh.snapshots import (
    has_snapshots,
    month_end_stock,
    snapshot_changes,
)
from stockledger.session import build_session
from stockledger.sources.bulk_load import export_table
from stockledger.sources.database import DatabaseSource
from stockledger.sources.extract import Source, Tables, load_tables
from stockledger.sources.feeds import PRODUCTS, STORES
from stockledger.sources.folder import FolderSource
from stockledger.sources.scratch import scratch_space
from stockledger.sources.warehouse import PublishConflict, Release, Warehouse
from stockledger.streaming import extracts, grants, stock

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

LINE_STREAMS = {
    "ledger": stock.start_ledger,
    "balances": stock.start_balances,
    "daily-sales": stock.start_daily_sales,
    "transfers": stock.start_transfer_matching,
    "stock-outs": stock.start_stock_out_alerts,
}
LIVE_TABLES = {
    "balances": stock.BALANCES.read,
    "daily-sales": stock.DAILY_SALES.read,
    "transfers": stock.OPEN_TRANSFERS.read,
    "stock-outs": stock.STOCK_OUT_ALERTS.read,
    "grants": grants.read_grants,
}
GRANTS = {"stores": STORE_GRANTS, "categories": CATEGORY_GRANTS}
CHOICES = {
    "categories": lookups.categories_in,
    "sub-categories": lookups.sub_categories_in,
}


class UsageError(Exception):
    """Raised when options are valid individually but not in combination."""


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockledger").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_space(spark):
            args.command(spark, args)
    except UsageError as error:
        parser.error(str(error))
    except (
        constraints.DataQualityError,
        NotAuthorized,
        GrantRejected,
        PublishConflict,
    ) as error:
        log.error("Stopped: %s", error)
        return 1
    return 0


def run_refresh(spark: SparkSession, args: Arguments) -> None:
    """Atomically refresh all ten warehouse tables from a source."""
    source = _open_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    run_at = args.at or datetime.now()
    result = refresh(source, warehouse, run_at, args.overlap_days, args.snapshots)
    if not result.succeeded:
        raise constraints.DataQualityError(result.error)
    for feed, row_count in result.rows_staged.items():
        since = f" from {result.cutoffs[feed]} on" if feed in result.cutoffs else ""
        print(f"{feed.table}: {row_count} rows{since}")


def run_snapshots(spark: SparkSession, args: Arguments) -> None:
    """Show a warehouse's month-end stock snapshots or their change log."""
    release = Warehouse(spark, args.warehouse).current()
    if not has_snapshots(release):
        raise UsageError(
            f"{args.warehouse} has no snapshots: refresh it once with --snapshots"
        )
    _write_output(
        snapshot_changes(release) if args.changes else month_end_stock(release), args
    )


def run_deliver(spark: SparkSession, args: Arguments) -> None:
    """Atomically refresh all ten tables of a reporting database from a source."""
    database = ReportingDatabase(spark, **json.loads(args.into.read_text()))
    database.create_missing_tables()
    run_at = args.at or datetime.now()
    rows_staged = refresh_database(
        _open_source(spark, args), database, run_at, args.overlap_days
    )
    for feed, row_count in rows_staged.items():
        print(f"{feed.table}: {row_count} rows")


def run_status(spark: SparkSession, args: Arguments) -> None:
    """Show when a warehouse was last refreshed, its bookmarks, and its unused folders."""
    warehouse = Warehouse(spark, args.warehouse)
    release = warehouse.current()
    print(
        f"Release {release.number}, last refreshed: {refreshed_at(release) or 'never'}"
    )
    read_sync_log(release).orderBy("table_name").show(truncate=False)
    for folder in warehouse.unused_folders():
        print(f"unused: {folder}")


def run_check(spark: SparkSession, args: Arguments) -> None:
    """Fail if a full load of a source would violate a key or not-null constraint."""
    source = _open_source(spark, args)
    constraints.require_unique_source_keys(source)
    constraints.require_no_violations(source)
    print("The source passes all checks.")


def run_report(spark: SparkSession, args: Arguments) -> None:
    """Generate a stock report from a warehouse."""
    if args.search and args.level != "lot":
        raise UsageError("--search applies to the lot report only")
    tables, scope = _load_scoped_tables(spark, args)
    report_builders = {
        "store": reports.store_report,
        "product": reports.product_report,
        "lot": lambda *report_args: reports.lot_report(
            *report_args, search=args.search
        ),
        "category": reports.category_rollup,
    }
    _write_output(report_builders[args.level](tables, args.as_of, scope), args)


def run_sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query against a warehouse's ledger, stock and report views."""
    tables, scope = _load_scoped_tables(spark, args, prune=False)
    register_views(tables, args.as_of, scope, args.search)
    _write_output(spark.sql(args.query), args)


def run_grants(spark: SparkSession, args: Arguments) -> None:
    """Replay grant and deletion requests in time order, using point-in-time permissions."""
    accounts = FolderSource(spark, args.accounts)
    warehouse = Warehouse(spark, args.warehouse)
    release = _require_release(warehouse)
    users = with_stored_grants(accounts.users(), release)
    validated = validate_requests_in_order(
        accounts.requests(), users, published_tables(release)
    )
    _write_output(
        read_stored_permissions(
            apply_validated_requests(warehouse, validated, accounts.users())
        ),
        args,
    )


def run_grant(spark: SparkSession, args: Arguments) -> None:
    """Replace a user's store or category grants now. An empty list removes the restriction."""
    users = FolderSource(spark, args.accounts).users()
    warehouse = Warehouse(spark, args.warehouse)
    master_tables = published_tables(_require_release(warehouse))
    request = {"caller_id": args.caller, "user_id": args.user, "items": args.to}
    set_one_users_grants(warehouse, users, master_tables, GRANTS[args.kind], **request)
    print(f"{args.user} may see these {args.kind}: {', '.join(args.to) or 'all'}")


def run_choices(spark: SparkSession, args: Arguments) -> None:
    """List the categories or sub-categories that a user may filter a report by."""
    tables, scope = _load_scoped_tables(spark, args)
    _write_output(CHOICES[args.kind](tables[PRODUCTS], scope), args)


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Stream incoming files into live tables, resuming from the last checkpoint."""
    batch_source = FolderSource(spark, args.arrivals)
    stream_source = batch_source.streaming(maxFilesPerTrigger=str(args.batch_files))
    if args.job == "refresh":
        query = extracts.start_refresh_stream(
            args.arrivals, Warehouse(spark, args.folder), args.every
        )
    elif args.job == "grants":
        query = grants.start_grant_upserts(
            stream_source.requests(),
            batch_source.users(),
            load_tables(batch_source),
            args.folder,
            args.every,
        )
    else:
        query = LINE_STREAMS[args.job](stream_source, args.folder, args.every)
    query.awaitTermination()


def run_live(spark: SparkSession, args: Arguments) -> None:
    """Read a streaming job's output table."""
    if args.job == "ledger":
        _write_output(stock.read_ledger(spark, args.folder), args)
    else:
        _write_output(
            LIVE_TABLES[args.job](Warehouse(spark, args.folder).current()), args
        )


def run_job(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job directly on a source folder."""
    job = ready_made_jobs()[args.job]
    names = (
        "as_of",
        "first_day",
        "last_day",
        "stores",
        "search",
        "user_id",
        "warehouse_dir",
    )
    options = {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(f"{args.job} takes no {', '.join(sorted(unknown))}")
    if args.user_id is not None:
        require_user(FolderSource(spark, args.source).users(), args.user_id)
    _write_output(job(spark, args.source, **options), args)


def _open_source(spark: SparkSession, args: Arguments) -> Source:
    if args.database:
        return DatabaseSource(spark, **json.loads(args.database.read_text()))
    return FolderSource(spark, args.source, moment=args.at)


def _require_release(warehouse: Warehouse) -> Release:
    release = warehouse.current()
    if STORES.table not in release.schemas:
        raise UsageError(f"nothing has been loaded into {warehouse.files.folder}")
    return release


def _load_scoped_tables(
    spark: SparkSession, args: Arguments, prune: bool = True
) -> tuple[Tables, reports.Scope]:
    if args.user and not args.accounts:
        raise UsageError("--user needs --accounts")
    release = _require_release(Warehouse(spark, args.warehouse))
    tables = published_tables(release, through=args.as_of if prune else None)
    scope = reports.Scope(
        args.stores, args.categories, args.sub_categories, hub=args.hub
    )
    if args.user:
        users = with_stored_grants(FolderSource(spark, args.accounts).users(), release)
        require_user(users, args.user)
        scope = scope_for_user(users, tables[PRODUCTS], args.user, scope)
    return tables, scope


def _write_output(df: DataFrame, args: Arguments) -> None:
    if args.export:
        config_path, table = args.export
        export_table(
            df, table, replace=args.replace, **json.loads(Path(config_path).read_text())
        )
    elif args.output and args.format == "csv":
        # Cast to string so that arrays can be written and decimals avoid scientific notation.
        # Whitespace in codes must be preserved.
        string_df = df.selectExpr(
            *(f"string(`{name}`) AS `{name}`" for name in df.columns)
        )
        no_trim_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        string_df.write.csv(args.output, header=True, escape='"', **no_trim_options)
    elif args.output:
        df.write.save(args.output, args.format)
    else:
        df.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add = add_command(
        "refresh", run_refresh, _add_source_options, _add_overlap_option
    ).add_argument
    add("--warehouse", required=True, help="the warehouse folder")
    add(
        "--snapshots", action="store_true", help="keep month-end stock from this run on"
    )

    add = add_command("snapshots", run_snapshots, _add_output_options).add_argument
    add("--warehouse", required=True, help="the warehouse folder")
    add("--changes", action="store_true", help="show what each refresh changed instead")

    add = add_command(
        "deliver", run_deliver, _add_source_options, _add_overlap_option
    ).add_argument
    add(
        "--into",
        type=Path,
        required=True,
        help="a JSON file with the database's url and options",
    )

    add = add_command("status", run_status).add_argument
    add("--warehouse", required=True, help="the warehouse folder")

    add_command("check", run_check, _add_source_options)

    add = add_command(
        "report", run_report, _add_scope_options, _add_output_options
    ).add_argument
    add("level", choices=["store", "product", "lot", "category"])

    add_command("sql", run_sql, _add_scope_options, _add_output_options).add_argument(
        "query"
    )

    add = add_command("grants", run_grants, _add_output_options).add_argument
    add(
        "--accounts", required=True, help="the folder with the users and their requests"
    )
    add("--warehouse", required=True, help="the warehouse folder")

    add = add_command("grant", run_grant).add_argument
    add("kind", choices=GRANTS)
    add("--accounts", required=True, help="the folder with the users")
    add("--warehouse", required=True, help="the warehouse folder")
    add("--caller", required=True, help="the administrator who makes the change")
    add("--user", required=True, help="whose grants to replace")
    add("--to", required=True, nargs="*", metavar="NAME", help="the new list")

    add = add_command(
        "choices", run_choices, _add_scope_options, _add_output_options
    ).add_argument
    add("kind", choices=CHOICES)

    add = add_command("stream", run_stream).add_argument
    add("job", choices=[*LINE_STREAMS, "grants", "refresh"])
    add(
        "--arrivals",
        required=True,
        help="a growing source folder; for refresh, a notice folder",
    )
    add(
        "--folder",
        required=True,
        help="the job's own folder, for its tables and progress",
    )
    add("--every", help="keep running at this interval, such as '30 minutes'")
    add(
        "--batch-files",
        type=int,
        default=10_000,
        help="the most files per feed in one batch",
    )

    add = add_command("live", run_live, _add_output_options).add_argument
    add("job", choices=["ledger", *LIVE_TABLES])
    add("--folder", required=True, help="the stream's folder")

    add = add_command("run", run_job, _add_output_options).add_argument
    add("job", choices=ready_made_jobs(), metavar="JOB", help="one of: %(choices)s")
    add("--source", required=True, help="the source folder")
    for flag in ("--as-of", "--first-day", "--last-day"):
        add(flag, type=date.fromisoformat, metavar="DATE")
    add("--stores", nargs="*", metavar="CODE")
    add("--search", metavar="TEXT")
    add("--user", dest="user_id")
    add("--warehouse", dest="warehouse_dir")
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group(required=True).add_argument
    add("--source", help="a source folder of Parquet tables")
    add(
        "--database",
        type=Path,
        help="a JSON file with a source database's url and options",
    )
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        metavar="TIME",
        help="run as of this time, not now",
    )


def _add_overlap_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--overlap-days",
        type=int,
        choices=range(MIN_OVERLAP_DAYS, MAX_OVERLAP_DAYS + 1),
        default=DEFAULT_OVERLAP_DAYS,
        metavar="DAYS",
        help="how far before the last run to read again (default: %(default)s)",
    )


def _add_scope_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--warehouse", required=True, help="the warehouse folder")
    add("--as-of", type=date.fromisoformat, default=date.today(), help="default: today")
    for flag in ("--stores", "--categories", "--sub-categories"):
        add(flag, nargs="*", metavar="NAME", help="default: all")
    add("--search", metavar="TEXT", help="part of a product, lot or shelf code")
    add("--user", help="limit the reports to this user's grants")
    add("--accounts", help="the folder with the users, for --user")
    add("--hub", default=HUB_STORE, help="the central warehouse (default: %(default)s)")


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_mutually_exclusive_group().add_argument
    add("--output", help="write the whole result to this new folder")
    add(
        "--export",
        nargs=2,
        metavar=("JSON", "TABLE"),
        help="or load it into a new database table",
    )
    add = parser.add_argument
    add(
        "--replace",
        action="store_true",
        help="let --export empty and refill an existing table",
    )
    add("--format", choices=["parquet", "csv", "json", "orc"], default="parquet")
    add(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --output",
    )
