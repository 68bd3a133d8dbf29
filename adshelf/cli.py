"""Run the recommendation jobs, look up lists, or run a predefined query."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from adshelf.functions.dates import days_between
from adshelf.functions.lists import json_object
from adshelf.operators import lookups
from adshelf.operators.logs import filter_by_dates, union_logs
from adshelf.plans import daily, exports, late_rows, publishing
from adshelf.queries.catalog import Query, all_queries
from adshelf.schemas import ADS_LOG, CTR_MODEL, LIST_LENGTH, LOOKBACK_DAYS, VIEWS_LOG
from adshelf.session import build_session
from adshelf.sources.database import DatabaseTable
from adshelf.sources.day_tables import ListStore
from adshelf.sources.formats import CSV, PARQUET, write_table
from adshelf.sources.inputs import InputReader, MissingColumnError
from adshelf.sources.staged_logs import StagedLogs
from adshelf.sources.workspace import Workspace

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PATH_OPTION = {"required": True, "metavar": "PATH"}

_OPTIONS: dict[str, dict[str, Any]] = {
    "ads": {**_PATH_OPTION, "help": "the log of ad impressions and clicks"},
    "views": {**_PATH_OPTION, "help": "the log of product views"},
    "active": {**_PATH_OPTION, "help": "the list of active advertisers"},
    "export": {**_PATH_OPTION, "help": "an exported consolidated table"},
    "input-format": {
        "choices": [PARQUET, CSV],
        "help": "default: CSV for paths named like CSV files",
    },
    "multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "output": {
        "metavar": "PATH",
        "help": "the folder that holds the staged logs and the recommendations",
    },
    "output-format": {
        "choices": [PARQUET, CSV],
        "help": "of the recommendations; default: as stored, else Parquet",
    },
    "staging-format": {
        "choices": [PARQUET, CSV],
        "default": CSV,
        "help": "format of the staged logs",
    },
    "list-length": {
        "dest": "k",
        "type": int,
        "default": LIST_LENGTH,
        "help": "products per list",
    },
    "run-date": {
        **_DATE_OPTION,
        "help": "the day after the one to process; default: today",
    },
    "resume": {
        "action": "store_true",
        "help": "do not stage again a day that is staged completely",
    },
    "day": {**_DATE_OPTION, "help": "default: today"},
    "first": {**_DATE_OPTION, "required": True},
    "last": {**_DATE_OPTION, "required": True},
    "received-from": {
        **_DATE_OPTION,
        "help": "look for late rows only in the deliveries from this day on",
    },
    "jdbc-url": {"required": True, "metavar": "URL"},
    "table": {"required": True, "help": "the database table to replace"},
    "properties": {
        "type": Path,
        "metavar": "FILE",
        "help": "a local JSON file of JDBC options, such as credentials",
    },
    "database": {
        "nargs": 2,
        "metavar": ("URL", "TABLE"),
        "help": "answer from a database table instead of OUTPUT",
    },
    "advertiser": {"required": True},
    "model": {"default": CTR_MODEL},
}
_LOG_INPUT_OPTIONS = ("ads", "views", "active", "input-format", "multiline")
_LOOKUP_OPTIONS = ("advertiser", "day", "properties", "database")

# Maps the type annotation of a query's keyword argument to its argparse options.
_QUERY_OPTIONS = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: _DATE_OPTION,
    date | None: _DATE_OPTION,
    Sequence[str]: {"nargs": "+"},
}


def cli_command(*options: str) -> Callable[[Callable], Callable]:
    """Register a :class:`Commands` method as a subcommand with these options plus the output options."""

    def decorator(method: Callable) -> Callable:
        method.options = (*options, "output", "output-format")
        return method

    return decorator


class Commands:
    """Job and lookup handlers for one CLI invocation. The current date is read once, and only here."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.today = date.today()
        self.workspace = Workspace(spark, args.output)
        self.store = self.workspace.store(args.output_format)

    @cli_command(
        *_LOG_INPUT_OPTIONS, "run-date", "staging-format", "list-length", "resume"
    )
    def daily(self) -> None:
        """Stage yesterday's events and publish both models' lists."""
        run_date = self.args.run_date or self.today
        args = self.args
        daily.run_daily(
            *self._inputs(), run_date, self._staging(), self.store, args.k, args.resume
        )

    @cli_command(*_LOG_INPUT_OPTIONS, "run-date", "staging-format")
    def stage(self) -> None:
        """Stage yesterday's events without publishing."""
        daily.stage_day(
            *self._inputs(), self.args.run_date or self.today, self._staging()
        )

    @cli_command(*_LOG_INPUT_OPTIONS, "staging-format")
    def stage_all(self) -> None:
        """Stage every day of the logs in one pass and write a manifest to OUTPUT/staged_days."""
        write_table(
            daily.stage_history(*self._inputs(), self._staging()),
            self.workspace.path("staged_days"),
            CSV,
        )

    @cli_command("run-date", "staging-format", "list-length")
    def score(self) -> None:
        """Publish the lists for an already staged day."""
        daily.score_day(
            self.args.run_date or self.today, self._staging(), self.store, self.args.k
        )

    @cli_command(*_LOG_INPUT_OPTIONS, "list-length")
    def backfill(self) -> None:
        """Rebuild the lists for every day in the logs, overwriting all recommendations."""
        publishing.backfill(
            *self._inputs(), self.workspace, self.args.k, self.store.fmt
        )

    @cli_command(*_LOG_INPUT_OPTIONS, "run-date", "list-length")
    def republish(self) -> None:
        """Overwrite yesterday's lists directly from the logs, without staging."""
        day = daily.get_data_date(self.args.run_date or self.today)
        publishing.republish_day(*self._inputs(), day, self.store, self.args.k)

    @cli_command(*_LOG_INPUT_OPTIONS, "first", "last", "list-length")
    def catch_up(self) -> None:
        """Publish lists for the missing days and models in a date range."""
        publishing.publish_missing_days(
            *self._inputs(), self.args.first, self.args.last, self.store, self.args.k
        )

    @cli_command(*_LOG_INPUT_OPTIONS, "received-from", "list-length")
    def refresh(self) -> None:
        """Reprocess days with late-arriving rows and write the changed list positions to OUTPUT/changes."""
        logs, active = self._inputs()
        events = filter_by_dates(
            logs, late_rows.find_days_with_late_rows(logs, self.args.received_from)
        )
        changes = late_rows.refresh_late_days(
            late_rows.count_by_arrival(events, active), self.store, self.args.k
        )
        write_table(changes, self.workspace.path("changes"), self.store.fmt)

    @cli_command("export", "input-format", "multiline")
    def import_lists(self) -> None:
        """Overwrite all recommendations with an export, using its row numbers as ranks."""
        export = self._reader().list_export(self.args.export)
        publishing.import_lists(export.withColumnRenamed("row_no", "rank"), self.store)

    @cli_command()
    def export_lists(self) -> None:
        """Write the stored recommendations to OUTPUT/serving as the two CSV tables that the service loads."""
        paths = [
            self.workspace.path("serving", name)
            for name in ("consolidated.csv", "overlap.csv")
        ]
        exports.export_serving_files(self._filled_store().read(), *paths)

    @cli_command("jdbc-url", "table", "properties")
    def export_database(self) -> None:
        """Overwrite a database table with the stored recommendations."""
        self._database(self.args.jdbc_url, self.args.table).replace(
            self._filled_store().read()
        )

    @cli_command("model", *_LOOKUP_OPTIONS)
    def recommendation(self) -> None:
        """Print an advertiser's list for a given day as JSON."""
        _print_json(lookups.lookup_list(*self._question(), self.args.model))

    @cli_command(*_LOOKUP_OPTIONS)
    def overlap(self) -> None:
        """Print the products recommended by both models for an advertiser and day as JSON."""
        _print_json(lookups.lookup_overlap(*self._question()))

    @cli_command(*_LOOKUP_OPTIONS)
    def sorted_overlap(self) -> None:
        """Print the products recommended by exactly the two models for an advertiser and day as JSON, sorted by ID."""
        _print_json(lookups.lookup_sorted_overlap(*self._question()))

    @cli_command("model", *_LOOKUP_OPTIONS)
    def history(self) -> None:
        """Print an advertiser's lists for a given day and the previous seven days as JSON."""
        _print_json(
            lookups.lookup_history(*self._question(LOOKBACK_DAYS), self.args.model)
        )

    def _filled_store(self) -> ListStore:
        if not self.store.days():
            raise FileNotFoundError(f"{self.workspace.root} holds no recommendations")
        return self.store

    def _database(self, url: str, table: str) -> DatabaseTable:
        return DatabaseTable(
            url,
            table,
            (
                json.loads(self.args.properties.read_text())
                if self.args.properties
                else {}
            ),
        )

    def _staging(self) -> StagedLogs:
        return self.workspace.staging(self.args.staging_format)

    def _reader(self) -> InputReader:
        return InputReader(self.spark, self.args.input_format, self.args.multiline)

    def _inputs(self) -> tuple[DataFrame, DataFrame]:
        reader = self._reader()
        logs = union_logs(
            reader.traced_log(self.args.ads, ADS_LOG),
            reader.traced_log(self.args.views, VIEWS_LOG),
        )
        return logs, reader.active_advertisers(self.args.active)

    def _question(self, lookback_days: int = 0) -> tuple[DataFrame, str, date]:
        advertiser = self.args.advertiser
        day = self.args.day or self.today
        start = day - timedelta(days=lookback_days)
        if self.args.database:
            return (
                self._database(*self.args.database).read_key(
                    self.spark, advertiser, start, day
                ),
                advertiser,
                day,
            )
        return self._filled_store().read(days_between(start, day)), advertiser, day


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and lookup, plus ``query NAME`` with per-query options."""
    parser = argparse.ArgumentParser(prog="adshelf", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            command = commands.add_parser(
                name.replace("_", "-"), help=method.__doc__, description=method.__doc__
            )
            command.set_defaults(
                run=lambda spark, args, method=method: method(Commands(spark, args))
            )
            source_group = command.add_mutually_exclusive_group(required=True)
            for option in method.options:
                group = source_group if option in ("output", "database") else command
                group.add_argument(f"--{option}", **_OPTIONS[option])

    query_command = commands.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    queries = query_command.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        summary = inspect.getdoc(query).splitlines()[0]
        _configure_query_parser(
            queries.add_parser(
                name, help=summary.replace("%", "%%"), description=summary
            ),
            query,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("adshelf").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (MissingColumnError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"adshelf: {error}") from error


def _configure_query_parser(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument(
        "--data", **_PATH_OPTION, help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="a new folder for the result; default: show its first rows",
    )
    parameters = [
        parameter
        for parameter in inspect.signature(query).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY
        and parameter.annotation in _QUERY_OPTIONS
    ]
    for parameter in parameters:
        # Dates and ID lists are required because no default suits every dataset.
        is_required = isinstance(parameter.default, date | tuple)
        kwargs = (
            {"required": True}
            if is_required
            else {"default": parameter.default, "help": "default: %(default)s"}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **kwargs,
            **_QUERY_OPTIONS[parameter.annotation],
        )

    def run(spark: SparkSession, args: argparse.Namespace) -> None:
        result = query(
            spark,
            args.data,
            **{
                parameter.name: getattr(args, parameter.name)
                for parameter in parameters
            },
        )
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show()

    parser.set_defaults(run=run)


def _print_json(df: DataFrame) -> None:
    print(df.select(json_object(**{name: df[name] for name in df.columns})).first()[0])
