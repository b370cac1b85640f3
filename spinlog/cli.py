"""Load, repair, publish and query a listening history."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from spinlog.functions.clock import Clock
from spinlog.history import History
from spinlog.operators import (
    constraints,
    loading,
    missing_durations,
    search,
    track_page,
)
from spinlog.plans import exports, ingest, maintenance, publish, repair
from spinlog.plans.refresh import refresh
from spinlog.queries import all_queries
from spinlog.session import build_session
from spinlog.sources.data_folder import read_history
from spinlog.sources.inputs import (
    BYTES_PER_BATCH,
    read_export_folder,
    read_landed,
    stream_landed,
)
from spinlog.sources.sinks import Publication, vacuum_all
from spinlog.sources.warehouse import Warehouse
from spinlog.streaming import plays, totals
from spinlog.streaming.warehouse import stream_duration_fixes, stream_refresh

MAX_DISPLAY_ROWS = 50

# Display sort keys, in priority order. Missing columns are skipped; a leading "-" means descending.
DISPLAY_ORDER = """
    request_id page repair_round -year -chart_date section dimension position rank -day -week -month
    -ts_local hour_number hour day_number -scrobbles -total_scrobbles -plays
""".split()

# Option definitions shared by all commands. Each command declares its required and optional ones.
OPTIONS = {
    "warehouse": {"help": "folder of the warehouse to change; created if absent"},
    "data": {
        "help": "folder to read: a warehouse, or one with a <table>.parquet per table"
    },
    "input": {"help": "landed files to read"},
    "lookups": {"help": "landed responses of the metadata service"},
    "fixes": {"help": "landed hand-typed lengths"},
    "staged": {
        "action": "store_true",
        "help": "the input is flat plays, not history responses",
    },
    "out": {"help": "folder to write"},
    "format": {"choices": ["parquet", "orc", "json", "csv"], "default": "parquet"},
    "raw": {
        "action": "store_true",
        "help": "the input is a folder of the JSON files themselves",
    },
    "username": {
        "help": "owner of the raw files; by default the name of each file's folder"
    },
    "bytes_per_batch": {"type": int, "default": BYTES_PER_BATCH},
    "from_ts": {"type": int, "help": "first play time to load, in epoch seconds"},
    "to_ts": {"type": int, "help": "last play time to load, in epoch seconds"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "ISO time that stands in for now",
    },
    "utc_offset": {
        "type": int,
        "default": Clock().utc_offset_seconds,
        "help": "in seconds",
    },
    "artist": {"help": "exact name of an artist"},
    "track": {"help": "exact title of a track"},
    "album": {"help": "exact name of an album"},
    "rank_by": {"choices": missing_durations.RANKINGS},
    "limit": {"type": int, "help": "tracks per artist"},
    "years": {"type": int, "nargs": "+"},
    "track_id": {"type": int},
    "k": {"type": int, "help": "length of a top list"},
    "page": {"type": int},
    "page_size": {"type": int},
    "sort": {"nargs": "+", "metavar": "COLUMN", "help": "columns to order the rows by"},
    "descending": {"action": "store_true"},
    "text": {"help": "text to look for in titles, artists and albums"},
    "statement": {"help": "a Spark SQL statement"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}

QUERY_PARAMETERS = (
    "as_of years k track_id artist rank_by limit page page_size from_ts to_ts"
)


def command(required: str, optional: str = "") -> Callable:
    """Register a `Commands` method as a subcommand with the given required and optional options."""

    def register(method: Callable) -> Callable:
        method.options = {
            name: name in required.split() for name in f"{required} {optional}".split()
        }
        return method

    return register


class Commands:
    """CLI subcommands. Each returns the result to print: tables, a summary, or None."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args
        self.clock = Clock(args.utc_offset) if "utc_offset" in args else Clock()
        self.as_of = getattr(args, "as_of", None) or datetime.now(timezone.utc)

    @command("data warehouse")
    def copy(self):
        """Initialize a warehouse from existing artists, tracks and scrobbles files."""
        Warehouse.copy_of(self.spark, self.args.data, self.args.warehouse)

    @command("warehouse input", "lookups format from_ts to_ts")
    def ingest(self):
        """Load landed history responses, starting from the latest stored play by default."""
        bounds = self._given("from_ts to_ts")
        pages = self._input("play_pages")
        return ingest.ingest(
            self._warehouse(), pages, self._lookups(), **bounds
        ).counts()

    @command("warehouse input from_ts to_ts", "lookups format utc_offset")
    def backfill(self):
        """Backfill a time range from landed history responses, and summarize it by month."""
        bounds = self._given("from_ts to_ts")
        pages = self._input("play_pages")
        return ingest.backfill(self._warehouse(), pages, self._lookups(), **bounds)

    @command("warehouse input", "lookups format")
    def load_staged(self):
        """Load staged plays regardless of their timestamps."""
        batch = loading.staged_batch(self._input("staged_plays"))
        return ingest.load_plays(self._warehouse(), batch, self._lookups()).counts()

    @command("warehouse input out", "lookups fixes staged format as_of utc_offset")
    def refresh(self):
        """Load new plays, repair one artist's durations if given fixes, and rebuild the models."""
        landed = self._input("staged_plays" if self.args.staged else "play_pages")
        fixes = self._optional_input(self.args.fixes, "duration_fixes")
        result = refresh(
            self._warehouse(), landed, self._lookups(), self._out(), self.as_of, fixes
        )
        if result.repair:
            _print_result(result.repair._asdict())
        return result.load.counts()

    @command("warehouse input", "format")
    def fix_durations(self):
        """Merge manual duration fixes into the track table."""
        return repair.apply_duration_fixes(
            self._warehouse(), self._input("duration_fixes")
        )

    @command("warehouse input", "format artist rank_by limit")
    def repair_artist(self):
        """Apply manual fixes to one artist's most played tracks with missing durations."""
        selection = self._given("artist rank_by limit")
        result = repair.repair_artist(
            self._warehouse(), self._input("duration_fixes"), **selection
        )
        _print_result(result.invalid_answers)
        return result.tracks

    @command("warehouse input", "format raw username")
    def load_exports(self):
        """Load records from new history exports into the typed playbacks table."""
        return {
            "playbacks": exports.load_exports(
                self._warehouse(), self._export_files()
            ).count()
        }

    @command("warehouse input", "lookups format raw username")
    def merge_exports(self):
        """Insert plays that appear only in history exports."""
        files = self._export_files()
        return exports.merge_export_plays(
            self._warehouse(), files, self._lookups()
        ).counts()

    @command("warehouse lookups", "format")
    def backfill_metadata(self):
        """Backfill missing albums, durations and global play counts from landed lookups."""
        return {
            "tracks": maintenance.backfill_metadata(
                self._warehouse(), self._lookups()
            ).count()
        }

    @command("warehouse")
    def merge_artists(self):
        """Merge artists stored under several spellings, with their tracks and plays."""
        return maintenance.merge_duplicate_artists(self._warehouse())

    @command("warehouse")
    def compact(self):
        """Compact each table into one directory, and mark superseded directories for expiry."""
        return {"obsolete": self._warehouse().compact()}

    @command("out")
    def retire(self):
        """Mark the superseded directories of a warehouse or any other output for expiry."""
        return {"obsolete": vacuum_all(self.spark, self.args.out)}

    @command("data")
    def check(self):
        """Audit keys and foreign keys. Exits with status 1 if there is an error."""
        audit = constraints.check_constraints(self._history())
        violated_rules = [
            rule.asDict() for rule in audit.filter("violations > 0").collect()
        ]
        _print_result(violated_rules)
        if any(rule["severity"] == "error" for rule in violated_rules):
            raise SystemExit(1)

    @command("data out", "as_of utc_offset")
    def publish_models(self):
        """Materialize the five models."""
        return list(
            publish.materialize_models(self._history(), self._out(), self.as_of)
        )

    @command("data out", "years utc_offset")
    def publish_overview(self):
        """Publish the tables for the overview page and for the selected years."""
        return publish.publish_overview(self._history(), self._out(), self.args.years)[
            "headline"
        ]

    @command("data out", "utc_offset")
    def publish_year_selector(self):
        """Publish summary tables that can serve any selection of years."""
        return list(publish.publish_year_selector(self._history(), self._out()))

    @command("input", "years")
    def select_years(self):
        """Show the overview for the given years (default: all), using only the summary tables."""
        summaries = Publication(self.spark, self.args.input)
        return publish.read_year_selection(summaries, self.args.years)

    @command("data out", "as_of utc_offset")
    def publish_track_pages(self):
        """Publish the tables for all track pages."""
        return list(
            publish.publish_track_pages(self._history(), self._out(), self.as_of)
        )

    @command("warehouse input out", "lookups format bytes_per_batch as_of utc_offset")
    def stream_refresh(self):
        """Load the history responses landed since the last run, then rebuild the models."""
        pages = self._stream("play_pages")
        stream_refresh(
            self._warehouse(), pages, self._lookups(), self._out(), self.as_of
        )

    @command("warehouse input", "format bytes_per_batch")
    def stream_fixes(self):
        """Apply the manual duration fixes landed since the last run."""
        stream_duration_fixes(self._warehouse(), self._stream("duration_fixes"))

    @command("data input out", "format bytes_per_batch")
    def stream_new_plays(self):
        """Deduplicate newly landed staged plays, and write those not already stored."""
        plays.stream_new_plays(
            self._history(), self._stream("staged_plays"), self.args.out
        )

    @command("input out", "format bytes_per_batch")
    def stream_sessions(self):
        """Add newly landed staged plays to a table of listening sessions."""
        plays.stream_listening_sessions(self._stream("staged_plays"), self.args.out)

    @command("data input out", "format bytes_per_batch utc_offset")
    def stream_daily_listening(self):
        """Add newly landed scrobbles to a table of plays and hours per day."""
        totals.stream_daily_listening(
            self._history(), self._stream("scrobbles"), self.args.out
        )

    @command("input out", "format bytes_per_batch utc_offset")
    def stream_track_totals(self):
        """Add newly landed scrobbles to a table of lifetime totals per track."""
        totals.stream_track_totals(self._stream("scrobbles"), self.args.out, self.clock)

    @command("data input out", "format bytes_per_batch utc_offset")
    def stream_trailing_artist_plays(self):
        """Add newly landed scrobbles to a table of trailing four-week plays per artist."""
        scrobbles = self._stream("scrobbles")
        totals.stream_trailing_artist_plays(self._history(), scrobbles, self.args.out)

    @command("data text", "k")
    def search(self):
        """Show the most played tracks that match a search term."""
        return search.search(self._history(), self.args.text, **self._given("k"))

    @command("data", "track_id track artist album as_of utc_offset")
    def track_page(self):
        """Show the full page for a track, selected by id or by track, artist and album name."""
        selection = self._given("track_id track artist album")
        return track_page.build_track_page(self._history(), self.as_of, **selection)

    @command("data statement", "out as_of utc_offset")
    def sql(self):
        """Run a SQL statement with the five models registered by name as temporary views."""
        for name, df in publish.models(self._history(), self.as_of).items():
            df.createOrReplaceTempView(name)
        return self._written_or_shown(self.spark.sql(self.args.statement))

    @command("name data", f"out sort descending {QUERY_PARAMETERS}")
    def query(self):
        """Run a named query, and show its first rows or write the full result."""
        query = all_queries()[self.args.name]
        parameters = self._given(QUERY_PARAMETERS)
        if (
            unsupported := parameters.keys()
            - inspect.signature(query).parameters.keys()
        ):
            raise SystemExit(
                f"{self.args.name} doesn't take: {', '.join(sorted(unsupported))}"
            )
        df = query(self.spark, self.args.data, **parameters)
        if self.args.sort:
            df = df.orderBy(self.args.sort, ascending=not self.args.descending)
        elif not self.args.out:
            df = _sort_for_display(df)
        return self._written_or_shown(df)

    def _given(self, option_names: str) -> dict:
        values = {name: getattr(self.args, name) for name in option_names.split()}
        return {name: value for name, value in values.items() if value is not None}

    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse, self.clock)

    def _history(self) -> History:
        return read_history(self.spark, self.args.data, self.clock)

    def _out(self) -> Publication:
        return Publication(self.spark, self.args.out)

    def _input(self, table: str) -> DataFrame:
        return read_landed(self.spark, self.args.input, table, self.args.format)

    def _stream(self, table: str) -> DataFrame:
        args = self.args
        return stream_landed(
            self.spark, args.input, table, args.format, args.bytes_per_batch
        )

    def _lookups(self) -> DataFrame | None:
        return self._optional_input(self.args.lookups, "track_lookups")

    def _optional_input(self, path: str | None, table: str) -> DataFrame | None:
        return read_landed(self.spark, path, table, self.args.format) if path else None

    def _export_files(self) -> DataFrame:
        if self.args.raw:
            return read_export_folder(self.spark, self.args.input, self.args.username)
        return self._input("export_files")

    def _written_or_shown(self, df: DataFrame) -> DataFrame | None:
        return df.write.parquet(self.args.out) if self.args.out else df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spinlog", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            doc = method.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc, description=doc
            )
            subparser.set_defaults(run=method)
            for option, required in method.options.items():
                flag = f"--{option.replace('_', '-')}"
                subparser.add_argument(flag, required=required, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spinlog").setLevel(logging.INFO)
    _print_result(
        args.run(Commands(SparkSession.getActiveSession() or build_session(), args))
    )
    return 0


def _sort_for_display(df: DataFrame) -> DataFrame:
    """Sort by `DISPLAY_ORDER`. Only the top rows are displayed, so Spark avoids a full sort."""
    sort_keys = [key for key in DISPLAY_ORDER if key.lstrip("-") in df.columns]
    sort_exprs = [
        desc(key[1:]) if key.startswith("-") else asc(key) for key in sort_keys
    ]
    return df.orderBy(*sort_exprs, df.columns[0])


def _print_result(result: object) -> None:
    if isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=60)
    elif isinstance(result, dict) and any(
        isinstance(df, DataFrame) for df in result.values()
    ):
        for name, df in result.items():
            print(name)
            _print_result(_sort_for_display(df))
    elif result is not None:
        print(json.dumps(result))
