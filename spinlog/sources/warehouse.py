"""The writable star schema and its quarantine tables for rejected input."""

from __future__ import annotations

from pyspark.sql import SparkSession

from spinlog.functions.clock import Clock
from spinlog.history import History
from spinlog.sources import files, schemas
from spinlog.sources.inputs import table_path
from spinlog.sources.sinks import Table

_ORIGIN_FILE = "_ORIGIN"


class Warehouse:
    """The tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str, clock: Clock = Clock()):
        self.spark = spark
        self.root = root
        self.clock = clock
        origin = files.read_text(spark, f"{root}/{_ORIGIN_FILE}")

        def build_star_table(name: str, by_time: bool = False) -> Table:
            base_path = table_path(origin, name) if origin else None
            schema = schemas.SCHEMAS_BY_TABLE[name]
            return Table(
                spark, f"{root}/{name}", schema, ["id"], by_time=by_time, base=base_path
            )

        self.artists = build_star_table("artists")
        self.tracks = build_star_table("tracks")
        self.scrobbles = build_star_table("scrobbles", by_time=True)
        self.rejected_fetches = Table(
            spark,
            f"{root}/quarantine/fetches",
            "page_id bigint, pos bigint, reason string, content string",
            key=["page_id", "pos"],
        )
        self.rejected_fixes = Table(
            spark,
            f"{root}/quarantine/fixes",
            f"{schemas.DURATION_FIXES}, reason string",
            ["seq"],
        )
        self.rejected_exports = Table(
            spark,
            f"{root}/quarantine/exports",
            f"{schemas.EXPORT_FILES}, reason string",
            key=["file_id"],
        )
        self.playbacks = Table(
            spark,
            f"{root}/playbacks",
            f"file_id bigint, pos bigint, username string, {schemas.EXPORT_RECORD}",
        )
        # The rows removed from each table by deduplication, with the ids of the surviving rows.
        self.merged = {
            name: Table(
                spark,
                f"{root}/merged/{name}",
                f"{table.schema}, kept_id bigint",
                ["id"],
            )
            for name, table in self.star().items()
        }

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, root: str, clock: Clock = Clock()
    ) -> Warehouse:
        """Open a writable shallow clone of the star schema tables in a data folder.

        The source files are read in place and only changes are written under `root`, so the cost
        of cloning is independent of the data size. The source files are never modified, but must
        stay in place until `compact` has been run.
        """
        origin = files.qualify_path(spark, data_dir)
        if files.read_text(spark, f"{root}/{_ORIGIN_FILE}") != origin:
            if files.find(spark, root, "*"):
                raise FileExistsError(f"{root} is neither empty nor a copy of {origin}")
            files.create_text(spark, f"{root}/{_ORIGIN_FILE}", origin)
        return cls(spark, root, clock)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether `root` contains a warehouse that has been cloned or loaded."""
        return bool(files.find(spark, root, f"{{{_ORIGIN_FILE},artists/version=*}}"))

    def star(self) -> dict[str, Table]:
        return {
            "artists": self.artists,
            "tracks": self.tracks,
            "scrobbles": self.scrobbles,
        }

    def history(self) -> History:
        """Return a snapshot of the star schema tables, unaffected by later writes."""
        # Loads write parent tables first, so reading child tables first avoids orphaned rows.
        scrobbles = self.scrobbles.read()
        tracks = self.tracks.read()
        return History(self.artists.read(), tracks, scrobbles, self.clock)

    def high_water_mark(self) -> int | None:
        """Return the timestamp of the latest stored play, or None if there is none."""
        return self.scrobbles.latest_time()

    def compact(self) -> list[str]:
        """Compact each star schema table, then retire and return the superseded folders."""
        for table in self.star().values():
            table.compact()
        return [folder for table in self.star().values() for folder in table.retire()]
