"""Parse raw metadata API responses into track metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    max_by,
    min_by,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from spinlog.functions.json_text import JsonObject, read_object
from spinlog.functions.text import whole_number

# Response fields to parse. `error` is a variant so that it is detected even when it is JSON null.
RESPONSE_SCHEMA = """
    error variant,
    track struct<album: struct<title: string, `#text`: string>, duration: string, playcount: string>
"""


def read_track_info(lookups: DataFrame) -> DataFrame:
    """Return the first `response` per requested artist and track, with its parsed `payload`.

    Only the first lookup counts: if it failed, the payload is null regardless of later responses.
    Rows are keyed by the requested names, since the API may return a different spelling.
    """
    first_lookups = lookups.groupBy("artist", "track").agg(
        F.min("lookup_id").alias("lookup_id"),
        min_by("response", "lookup_id").alias("response"),
    )
    return _with_payload(first_lookups)


def normalize_track_info(lookups: DataFrame) -> DataFrame:
    """Return album, duration and global play count per requested track. Missing numbers are 0."""
    track_info = read_track_info(lookups).withColumns(_metadata_columns())
    return track_info.select(
        "artist",
        "track",
        col("album_name").alias("album"),
        *(zeroifnull(name).alias(name) for name in ("duration_ms", "global_playcount")),
    )


def get_latest_metadata(lookups: DataFrame) -> DataFrame:
    """Return the latest non-null value of each metadata column per requested track."""
    metadata = _with_payload(lookups).withColumns(_metadata_columns())
    latest_values = (
        max_by(name, when(isnotnull(name), col("lookup_id"))).alias(name)
        for name in _metadata_columns()
    )
    return metadata.groupBy("artist", "track").agg(*latest_values)


def _with_payload(lookups: DataFrame) -> DataFrame:
    parsed = lookups.withColumn(
        "payload", read_object(col("response"), RESPONSE_SCHEMA)
    )
    succeeded = isnull("payload.error") & isnotnull("payload.track")
    return parsed.withColumn("payload", when(succeeded, struct("payload.track")))


def _metadata_columns() -> dict[str, Column]:
    """Map each metadata column to an expression over `response` and `payload`; null if unknown."""
    response = JsonObject(col("response"), col("payload"))

    def parse_number(key: str) -> Column:
        return nullifzero(whole_number(response.field("track", key), signed=False))

    return {
        "album_name": coalesce(
            *(response.name("track", "album", k) for k in ("title", "#text"))
        ),
        "duration_ms": parse_number("duration"),
        "global_playcount": parse_number("playcount"),
    }
