"""The command line: ``python -m gridspread <command> --help``."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import cached_property
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspread import config
from gridspread.functions.times import ALL_TIME, Span, epoch_micros
from gridspread.jobs import ingest
from gridspread.jobs.account import RunAccount
from gridspread.jobs.backfill import backfill
from gridspread.jobs.derive import Derivation
from gridspread.jobs.measurements import MeasurementTable, load_intraday_prices
from gridspread.jobs.publish import export_zone_series, publish_report
from gridspread.jobs.setup import (
    compact_table,
    describe_store,
    open_store_from_table,
    set_up_store,
)
from gridspread.jobs.strict import strict_load
from gridspread.market import Market
from gridspread.operators.fundamentals import CAPACITY, FLOWS, GENERATION
from gridspread.operators.prices import get_latest_rows, two_zone_spread
from gridspread.operators.signals import build_alert_message
from gridspread.plans.catalog import QUERIES
from gridspread.plans.defaults import AS_OF
from gridspread.session import build_session
from gridspread.sources import schemas
from gridspread.sources.datasets import MarketData
from gridspread.sources.scratch import scratch_scope
from gridspread.sources.store import Store
from gridspread.streaming.inbox import Inbox
from gridspread.streaming.service import LiveService


class Commands:
    """One method per command. What a method returns is shown, or written to ``--output``."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args

    @cached_property
    def _data(self) -> MarketData:
        return MarketData(self.spark, self.args.data)

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.args.store)

    @cached_property
    def _market(self) -> Market:
        zones, pairs = self.args.zones, self.args.pairs
        usual = (
            self._data.market
            if self.args.data and not (zones and pairs)
            else Market.of(self.spark)
        )
        return usual.overridden(zones, pairs)

    @cached_property
    def _derivation(self) -> Derivation:
        chosen = {
            field.name: getattr(self.args, field.name)
            for field in dataclasses.fields(config.SignalSettings)
        }
        calendar = config.ZoneStatsSettings(
            self.args.time_zone, self.args.week_alignment
        )
        return Derivation(
            self._store,
            self._market,
            config.SignalSettings(**chosen),
            calendar,
            self.args.full_history,
        )

    def setup(self) -> DataFrame:
        """Create the store's missing tables. Prices are loaded from --data, or read in place from --prices-table."""
        if self.args.prices_table:
            open_store_from_table(self.spark, self.args.store, self.args.prices_table)
        elif self.args.data:
            set_up_store(self.spark, self.args.store, self._data.prices)
        return describe_store(self._store)

    def compact(self) -> None:
        """Merge the small files of the store's tables, and list the folders that can then be expired."""
        for name in self.args.tables:
            done = compact_table(self.spark, self.args.store, name)
            print(
                f"{name}: {done.files_before} files before, {done.files_after} after",
                *done.unused_folders,
                sep="\n",
            )

    def poll(self) -> DataFrame:
        """Store the feed's latest prices, and report per zone what was offered and inserted."""
        polled = ingest.ingest_recent(
            self._store,
            self._data.feed,
            self._market,
            self.args.as_of,
            self.args.poll_hours,
        )
        return polled.report()

    def backfill(self) -> DataFrame:
        """Store the feed's prices for a range, in local calendar months."""
        return backfill(
            self._store, self._data.feed, self._market, self.args.start, self.args.end
        )

    def load_range(self) -> DataFrame:
        """Store each zone's trial batch for a range whole, or not at all."""
        data, args = self._data, self.args
        return strict_load(
            self._store, data.feed, data.requests, self._market, args.start, args.end
        )

    def load_files(self) -> DataFrame:
        """Store the prices in a landing folder of CSV and JSON files."""
        return ingest.load_landed_files(self._store, self.args.folder, self._market)

    def load_xml(self) -> DataFrame:
        """Store the prices in a landing folder of the price source's XML responses."""
        return ingest.load_responses(self._store, self.args.folder, self._market)

    def load_reports(self) -> None:
        """Store the intraday prices, flows, capacity and generation."""
        load_intraday_prices(self.spark, self.args.store, self._data.intraday)
        for measurement in (FLOWS, CAPACITY, GENERATION):
            reports = self._data.read(measurement.name, measurement.schema)
            MeasurementTable(self.spark, self.args.store, measurement).load(reports)

    def signals(self) -> None:
        """Derive the missing signals from all stored prices."""
        self._derivation.store_signals()

    def zone_stats(self) -> None:
        """Derive the missing zone statistics from all stored prices."""
        self._derivation.store_zone_stats()

    def repair(self) -> DataFrame:
        """Replace the signals that backfilled prices made stale."""
        span = Span(epoch_micros(self.args.since)) if self.args.since else None
        return self._derivation.repair_signals(span).drop("before")

    def tick(self) -> DataFrame:
        """Poll, then refresh signals and zone statistics, once. Reports each zone's records and each table's gains."""
        tick = self._derivation.tick(
            self._data.feed,
            self.args.as_of,
            self.args.poll_hours,
            self.args.refresh_hours,
        )
        per_zone = publish_report(
            tick.polled.report(), self.args.store, "poll_report", ("zone",)
        )
        per_zone.orderBy(F.desc("n_rejected"), "zone").show(
            self.args.rows, truncate=False
        )
        return tick.gains

    def serve(self) -> None:
        """Keep the store and its account current from the Parquet feed files that arrive in a folder."""
        feed = Inbox(self.spark, self.args.folder, schemas.PRICE_FEED).stream
        service = LiveService(
            self._derivation, self.args.refresh_hours, RunAccount(self._store)
        )
        service.start(
            feed, None if self.args.drain else config.TICK_INTERVAL
        ).awaitTermination()

    def account(self) -> DataFrame:
        """Show the service's runs per zone, newest first, after entering the request log in --data if given."""
        account = RunAccount(self._store)
        span = (
            Span(epoch_micros(self.args.since)).widened_to(config.TICK_INTERVAL)
            if self.args.since
            else ALL_TIME
        )
        if self.args.data:
            account.enter_requests(
                self._data.requests.filter(span.holds("requested_at"))
            )
        return account.read(span).orderBy(F.desc("run"), "zone")

    def spread(self) -> DataFrame:
        """Show the latest stored prices of two zones and their spread."""
        return get_latest_rows(
            two_zone_spread(self._store.prices.read(), *self.args.pair), self.args.rows
        )

    def alert(self) -> DataFrame:
        """Show the latest significant stored signal."""
        return build_alert_message(self._store.signals.read(), self.args.z_threshold)

    def export(self) -> None:
        """Write each zone's stored prices to its own subfolder of a new edition, and print that edition's path."""
        print(
            export_zone_series(
                self._store.prices.read(), self._market, self.args.folder
            )
        )

    def sql(self) -> DataFrame:
        """Query the tables prices, signals and zone_stats."""
        self._store.expose()
        return self.spark.sql(self.args.statement)

    def query(self) -> DataFrame:
        """Run a ready-made query on a dataset folder, as of now unless --as-of is given."""
        query = QUERIES[self.args.name]
        parameters = inspect.signature(query).parameters
        chosen = {
            name: self.args.as_of
            for name, parameter in parameters.items()
            if parameter.default is AS_OF
        }
        if self.args.store:
            if "location" not in parameters:
                raise ValueError(f"{self.args.name} does not work on a store")
            chosen["location"] = self.args.store
        return query(self.spark, self.args.data, **chosen)


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment
        if moment.tzinfo
        else moment.replace(tzinfo=ZoneInfo(config.MARKET_TIME_ZONE))
    )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _pair(text: str) -> tuple[str, str]:
    zone_a, _, zone_b = text.partition(":")
    if not (zone_a and zone_b):
        raise argparse.ArgumentTypeError(
            f"expected two zones such as DE_LU:FR, got {text!r}"
        )
    return zone_a, zone_b


def _build_parser() -> argparse.ArgumentParser:
    def options(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    now = datetime.now(UTC)
    when = f"ISO time, in {config.MARKET_TIME_ZONE} unless it has an offset"
    output, store, data, optional_data, market, as_of, since, period, folder = (
        options() for _ in range(9)
    )
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")
    store.add_argument("--store", required=True, help="folder of the stored tables")
    data.add_argument("--data", required=True, help="folder of the input datasets")
    optional_data.add_argument("--data", help="folder of the input datasets")
    market.add_argument(
        "--zones",
        nargs="+",
        help="default: those in --data, or else five European zones",
    )
    market.add_argument(
        "--pairs",
        nargs="+",
        type=_pair,
        metavar="A:B",
        help="default: those in --data, or else six",
    )
    as_of.add_argument("--as-of", type=_moment, default=now, help=when)
    since.add_argument("--since", type=_moment, help=when)
    polling = options(as_of)
    polling.add_argument("--poll-hours", type=_hours, default=config.POLL_LOOKBACK)
    period.add_argument(
        "--start", type=_moment, default=config.HISTORY_START, help=when
    )
    period.add_argument("--end", type=_moment, default=now, help=when)
    folder.add_argument("folder")

    deriving = options(store, market)
    refreshing = options()
    for field in dataclasses.fields(config.SignalSettings):
        deriving.add_argument(
            f"--{field.name.replace('_', '-')}", type=field.type, default=field.default
        )
    deriving.add_argument(
        "--time-zone", default="UTC", help="calendar of the zone statistics"
    )
    deriving.add_argument(
        "--week-alignment", choices=("last_sunday", "containing"), default="last_sunday"
    )
    deriving.add_argument(
        "--full-history",
        action="store_true",
        help="give refreshed rows their batch values",
    )
    refreshing.add_argument(
        "--refresh-hours", type=_hours, default=config.REFRESH_LOOKBACK
    )

    parser = argparse.ArgumentParser(
        prog="gridspread", description="Electricity-market analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.replace("_", "-"), parents=parents, help=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    add(Commands.setup, store, optional_data, output).add_argument(
        "--prices-table", help="a table of the catalog"
    )
    add(Commands.compact, store).add_argument(
        "tables", nargs="*", default=["prices", "signals", "zone_stats"]
    )
    add(Commands.poll, store, data, market, polling, output)
    add(Commands.backfill, store, data, market, period, output)
    add(Commands.load_range, store, data, market, period, output)
    add(Commands.load_files, folder, store, optional_data, market, output)
    add(Commands.load_xml, folder, store, optional_data, market, output)
    add(Commands.load_reports, store, data)
    add(Commands.signals, deriving, optional_data)
    add(Commands.zone_stats, deriving, optional_data)
    add(Commands.repair, deriving, optional_data, since, output)
    add(Commands.tick, deriving, data, polling, refreshing, output)
    serve = add(Commands.serve, folder, deriving, optional_data, refreshing)
    serve.add_argument(
        "--drain", action="store_true", help="stop once the folder is drained"
    )
    add(Commands.account, store, optional_data, since, output)
    add(Commands.spread, store, output).add_argument("pair", type=_pair, metavar="A:B")
    alert = add(Commands.alert, store, output)
    alert.add_argument(
        "--z-threshold", type=float, default=config.SignalSettings.z_threshold
    )
    add(Commands.export, folder, store, optional_data, market)
    add(Commands.sql, store, output).add_argument("statement")
    query = add(Commands.query, data, as_of, output)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--store",
        help="where a query that writes keeps its tables; by default they are discarded",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gridspread").setLevel(logging.INFO)
    spark = spark or build_session()
    with scratch_scope(spark):
        result = args.run(Commands(spark, args))
        if result is None:
            return
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
