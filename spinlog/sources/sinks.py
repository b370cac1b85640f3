"""Versioned Parquet sinks with atomic commits.

Every write goes to a new version folder and is committed by adding a marker file. Readers
therefore see either the old state or the new one, even on object stores, and nothing is ever
overwritten or deleted. Superseded folders are marked as retired so that the storage retention
policy can expire them. Concurrent writers to the same output are not supported.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    row_number,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import StructType

from spinlog.functions.clock import UTC_CLOCK, TimeRange
from spinlog.history import YEAR_PARTITION, filter_by_time_ranges
from spinlog.session import run_concurrently
from spinlog.sources import files

MARKER = "_COMPLETE"
RETIRED_MARKER = "_RETIRED"
SCHEMAS_FILE = "_schemas.json"

# Upserts are merged on read. The table is compacted once this many have accumulated.
UPSERTS_BEFORE_COMPACTION = 16

_FOLDER_NAME = re.compile(rf"(.*/version=(\d+)-([a-z]+)(?:-(\d+))?)(?:/{MARKER})?")


class _Version(NamedTuple):
    path: str
    number: int
    action: str
    batch_id: int | None


@dataclass(frozen=True)
class _VersionedOutput:
    spark: SparkSession
    root: str

    def obsolete_folders(self) -> list[str]:
        """Return the version folders that new readers no longer use."""
        # Keep the last micro-batch's folder, which is needed to detect a replay of that batch.
        batch_versions = [
            v for v in self._complete_versions() if v.batch_id is not None
        ]
        in_use = self._current_versions() + batch_versions[-1:]
        latest = max((v.number for v in in_use), default=0)
        return [
            v.path
            for v in self._find("version=*")
            if v.number < latest and v not in in_use
        ]

    def retire(self) -> list[str]:
        """Mark the `obsolete_folders` as retired and return the newly marked ones."""
        markers = files.find(self.spark, self.root, f"version=*/{RETIRED_MARKER}")
        retired = {path.removesuffix(f"/{RETIRED_MARKER}") for path in markers}
        folders = [
            folder for folder in self.obsolete_folders() if folder not in retired
        ]
        for folder in folders:
            files.create_text(self.spark, f"{folder}/{RETIRED_MARKER}")
        return folders

    def _complete_versions(self) -> list[_Version]:
        return self._find(f"version=*/{MARKER}")

    def _current_versions(self) -> list[_Version]:
        """Return the latest committed replacement and all versions committed after it."""
        versions = self._complete_versions()
        start = max((v.number for v in versions if v.action == "replace"), default=0)
        return [v for v in versions if v.number >= start]

    def _next_folder(self, action: str, batch_id: int | None = None) -> str:
        number = 1 + max((v.number for v in self._find("version=*")), default=0)
        suffix = action if batch_id is None else f"{action}-{batch_id}"
        return f"{self.root}/version={number:010d}-{suffix}"

    def _mark_complete(self, folder: str) -> None:
        files.create_text(self.spark, f"{folder}/{MARKER}")

    def _find(self, pattern: str) -> list[_Version]:
        matches = map(
            _FOLDER_NAME.fullmatch, files.find(self.spark, self.root, pattern)
        )
        return [
            _Version(path, int(number), action, int(batch_id) if batch_id else None)
            for path, number, action, batch_id in (
                match.groups() for match in matches if match
            )
        ]


def vacuum_all(spark: SparkSession, folder: str) -> list[str]:
    """Retire and return the superseded folders of a warehouse, publication or streaming output."""
    version_paths = files.find(spark, folder, "{version=*,*/version=*,*/*/version=*}")
    roots = sorted({path.rpartition("/")[0] for path in version_paths})
    return [
        retired for root in roots for retired in _VersionedOutput(spark, root).retire()
    ]


@dataclass(frozen=True)
class Publication(_VersionedOutput):
    """A set of tables, each in its own folder, that are replaced in one atomic commit."""

    def replace(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently, commit them atomically, and return the published tables.

        Each table is partitioned by the `partition_by` columns present in its schema.
        """
        folder = self._next_folder("replace")

        def write_table(name: str) -> None:
            partition_cols = [
                column for column in partition_by if column in tables[name].columns
            ]
            tables[name].write.partitionBy(*partition_cols).parquet(f"{folder}/{name}")

        run_concurrently(self.spark, write_table, tables)
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        files.create_text(self.spark, f"{folder}/{SCHEMAS_FILE}", json.dumps(schemas))
        self._mark_complete(folder)
        return self.read()

    def read(self) -> dict[str, DataFrame]:
        """Return the tables of the latest published version, keyed by name."""
        versions = self._current_versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        folder = versions[-1].path
        schemas = json.loads(files.read_text(self.spark, f"{folder}/{SCHEMAS_FILE}"))
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{folder}/{name}"
            )
            for name, schema in schemas.items()
        }


@dataclass(frozen=True)
class Table(_VersionedOutput):
    """A table that supports append, upsert and replace. Each operation returns the rows written.

    Writes with a streaming `batch_id` are idempotent: replaying a batch skips the write and
    returns the rows originally committed.

    Attributes:
        schema: The schema as a DDL string. Input columns are resolved by name.
        key: The key columns that upserts match on.
        by_time: Partition by the UTC year of `uts` and sort the files by `uts`, enabling data
            skipping for time range queries. Reads then include the partition column.
        deleted_when: A SQL predicate that marks an upserted row as a tombstone for its key.
        base: Parquet files with the table's initial rows. They are read in place, never modified.
    """

    schema: str
    key: Sequence[str] = ()
    by_time: bool = False
    deleted_when: str | None = None
    base: str | None = None

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes."""
        versions = self._current_versions()
        insert_paths = [v.path for v in versions if v.action != "upsert"]
        upsert_paths = [v.path for v in versions if v.action == "upsert"]
        if not self.base or any(v.action == "replace" for v in versions):
            rows = self._scan(insert_paths)
        elif insert_paths:
            rows = self._scan_base().unionByName(self._scan(insert_paths))
        else:
            rows = self._scan_base()
        return self._merge(rows, upsert_paths) if upsert_paths else rows

    def last_inserted(self) -> DataFrame:
        """Return the rows of the latest append or replacement, falling back to the base rows."""
        paths = [v.path for v in self._current_versions() if v.action != "upsert"]
        return self._scan_base() if self.base and not paths else self._scan(paths[-1:])

    def latest_time(self) -> int | None:
        """Return the maximum `uts`, or None if there is none.

        The maximum of the last insert serves as a lower bound that prunes nearly all files.
        """
        lower_bound = self.last_inserted().agg(F.max("uts")).first()[0]
        if self.piece_count() <= 1:
            return lower_bound
        return (
            filter_by_time_ranges(self.read(), TimeRange(first=lower_bound))
            .agg(F.max("uts"))
            .first()[0]
        )

    def piece_count(self) -> int:
        """Return the number of folders a read combines, including the base if still in use."""
        versions = self._current_versions()
        return len(versions) + bool(
            self.base and all(v.action != "replace" for v in versions)
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        return self._write("append", rows, batch_id)

    def append_unseen(self, rows: DataFrame) -> DataFrame:
        """Append the rows whose key isn't in the table yet."""
        existing = self.read()
        join_condition = [
            rows[column].eqNullSafe(existing[column]) for column in self.key
        ]
        return self.append(rows.join(existing, join_condition, "left_anti"))

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert rows by key. Only the given rows are written, unless compaction is triggered."""
        written = self._write("upsert", rows, batch_id)
        if (
            sum(v.action == "upsert" for v in self._current_versions())
            >= UPSERTS_BEFORE_COMPACTION
        ):
            self.compact()
        return written

    def replace(self, rows: DataFrame) -> DataFrame:
        return self._write("replace", rows)

    def compact(self) -> None:
        """Rewrite the table into a single version that doesn't depend on earlier files.

        The new version is committed only if its row count and checksum match the current data.
        """
        if [version.action for version in self._current_versions()] == ["replace"]:
            return
        rows = self.read()
        folder = self._next_folder("replace")
        self._write_files(rows, folder)
        if self._checksum(self._scan([folder])) != self._checksum(rows):
            raise RuntimeError(
                f"{folder} doesn't hold the rows of {self.root}, so it isn't used."
            )
        self._mark_complete(folder)

    def no_rows(self) -> DataFrame:
        return self._scan([])

    def _write(
        self, action: str, rows: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        if batch_id is not None:
            committed_paths = [
                v.path for v in self._complete_versions() if v.batch_id == batch_id
            ]
            if committed_paths:
                return self._scan(committed_paths)
        folder = self._next_folder(action, batch_id)
        self._write_files(rows, folder)
        written = self._scan([folder])
        if action == "replace" or not written.isEmpty():
            self._mark_complete(folder)
        return written

    def _write_files(self, rows: DataFrame, folder: str) -> None:
        schema = StructType.fromDDL(self.schema)
        rows = rows.select(schema.names).to(schema)
        if self.by_time:
            # The hash spreads a skewed `uts` value, such as that of undated plays, across files.
            partitioned = self._with_year(
                rows.repartitionByRange("uts", xxhash64(*schema.names))
            )
            writer = partitioned.sortWithinPartitions(YEAR_PARTITION, "uts").write
            writer.partitionBy(YEAR_PARTITION).parquet(folder)
        else:
            rows.write.parquet(folder)

    def _checksum(self, rows: DataFrame) -> Row:
        columns = StructType.fromDDL(self.schema).names
        hashes = rows.select(xxhash64(*columns, *map(isnull, columns)).alias("hash"))
        # Sums of 16-bit chunks fit in a long for 2^47 rows and are much cheaper than a decimal sum.
        chunks = (
            shiftright("hash", shift).bitwiseAND(0xFFFF) for shift in range(0, 64, 16)
        )
        return hashes.agg(count("*"), *map(F.sum, chunks)).first()

    def _merge(self, rows: DataFrame, upsert_paths: list[str]) -> DataFrame:
        changes = self._scan_with_version(upsert_paths)
        join_condition = [
            rows[column].eqNullSafe(changes[column]) for column in self.key
        ]
        row_num = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("version"))
        )
        latest = (
            changes.withColumn("version", row_num)
            .filter(col("version") == 1)
            .drop("version")
        )
        if self.deleted_when:
            latest = latest.filter(~expr(self.deleted_when).eqNullSafe(True))
        return rows.join(changes, join_condition, "left_anti").unionByName(latest)

    def _scan(self, folders: list[str]) -> DataFrame:
        return self._scan_with_version(folders).drop("version")

    def _scan_with_version(self, folders: list[str]) -> DataFrame:
        year_ddl = f", {YEAR_PARTITION} bigint" if self.by_time else ""
        reader = self.spark.read.schema(f"{self.schema}, version string{year_ddl}")
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.root).parquet(*folders)

    def _scan_base(self) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.base)
        return self._with_year(rows) if self.by_time else rows

    @staticmethod
    def _with_year(rows: DataFrame) -> DataFrame:
        return rows.withColumn(YEAR_PARTITION, UTC_CLOCK.year())
