"""Parse streaming service history exports: JSON arrays with one record per playback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    length,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from spinlog.functions.durations import MS_PER_SECOND, is_duration_missing
from spinlog.functions.json_text import with_pushdown_barrier, read_array, read_objects
from spinlog.history import History
from spinlog.operators.catalog import tracks_with_artists
from spinlog.operators.joins import lookup_join
from spinlog.operators.loading import NAMES
from spinlog.operators.ordering import lower_median
from spinlog.sources import schemas

ARTIST_FIELD = "master_metadata_album_artist_name"
TRACK_FIELD = "master_metadata_track_name"
ALBUM_FIELD = "master_metadata_album_album_name"

# An ISO 8601 timestamp in basic or extended format. Seconds, fraction and offset are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)"
    r"(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_export_records(
    files: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse each record into a typed row with all or selected `fields` and a zero-based `pos`.

    Files that aren't a single complete JSON array yield no rows, even if only truncated.
    """
    dtypes = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(schemas.EXPORT_RECORD)
    }
    dtypes["ts"] = "string"
    schema = ", ".join(f"{name} {dtypes[name]}" for name in fields or dtypes)
    elements = posexplode_outer(read_objects(col("body"), schema)).alias(
        "pos", "record"
    )
    exploded = files.select("file_id", "username", elements).filter(isnotnull("record"))
    records = exploded.select(
        "file_id", col("pos").cast("long"), "username", "record.*"
    )
    return records.withColumn("ts", _parse_iso_timestamp(col("ts")))


def unreadable_files(files: DataFrame) -> DataFrame:
    """Return files that aren't a single complete JSON array, with the rejection `reason`."""
    reason = when(length("body") > 0, "not_a_json_array").otherwise("empty")
    if "unread" in files.columns:
        reason = coalesce("unread", reason)
    flagged = files.withColumn(
        "broken", with_pushdown_barrier(read_array(col("body")).isNull())
    )
    return flagged.filter("broken").select(*files.columns, reason.alias("reason"))


def timestamped_playbacks(
    files: DataFrame, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return records with a valid `ts`, without deduplicating files or records."""
    return parse_export_records(files, fields).filter(isnotnull("ts"))


def export_batch(files: DataFrame) -> DataFrame:
    """Build a deduplicated batch from exported tracks that were played and not skipped.

    Exports record the end time while plays use the start time, so the time played is subtracted.
    """
    fields = ["ts", "ms_played", "skipped", ARTIST_FIELD, TRACK_FIELD, ALBUM_FIELD]
    valid_playbacks = timestamped_playbacks(files, fields).filter(
        (col("ms_played") > 0)
        & ~col("skipped").eqNullSafe(True)
        & (col(ARTIST_FIELD) != "")
        & (col(TRACK_FIELD) != "")
    )
    start_uts = unix_seconds("ts") - expr(f"ms_played div {MS_PER_SECOND}")
    arrival = struct("file_id", "pos")
    by_play = valid_playbacks.groupBy(*_name_columns(), start_uts.alias("uts"))
    return by_play.agg(
        min_by(ALBUM_FIELD, when(col(ALBUM_FIELD) != "", arrival)).alias("album"),
        lit(False).alias("is_loved"),
        F.min(arrival).alias("arrival"),
    )


def durations_from_exports(history: History, files: DataFrame) -> DataFrame:
    """Estimate each missing track duration as the median of the track's completed playbacks."""
    fields = ["ts", "ms_played", "reason_end", ARTIST_FIELD, TRACK_FIELD]
    is_completed = (col("reason_end") == "trackdone") & (col("ms_played") > 0)
    playbacks = timestamped_playbacks(files, fields).filter(is_completed)
    deduped = (
        playbacks.select("username", "ts", "ms_played", *_name_columns())
        .dropna()
        .distinct()
    )
    medians = lower_median(deduped, NAMES, "ms_played")
    tracks_without_duration = tracks_with_artists(history).filter(is_duration_missing())
    return lookup_join(
        tracks_without_duration, medians, NAMES, spread_by="track_id"
    ).select(
        col("track_id").alias("id"),
        "track",
        "artist",
        col("size").alias("playbacks"),
        col("median").alias("proposed_ms"),
    )


def _name_columns() -> list[Column]:
    return [col(ARTIST_FIELD).alias("artist"), col(TRACK_FIELD).alias("track")]


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""

    def extract(group: int, default: str) -> Column:
        value = regexp_extract(text, _ISO_TIMESTAMP_PATTERN, group)
        return when(value == "", default).otherwise(value)

    is_canonical = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    prefix = regexp_replace(text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:")
    extended = concat(
        prefix, extract(6, "00"), lit("."), extract(7, "0"), extract(8, "Z")
    )
    normalized = when(text.rlike(_ISO_TIMESTAMP_PATTERN), extended)
    return when(is_canonical, text).otherwise(normalized).try_cast("timestamp")
