"""Parse raw history API responses into validated plays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from spinlog.functions.json_text import (
    JsonObject,
    with_pushdown_barrier,
    parse,
    read_object,
)
from spinlog.functions.text import strip, whole_number

PLAY_COLUMNS = ["artist", "track", "album", "uts", "is_loved"]

# Response fields to parse. `error` is a variant so that it is detected even when it is JSON null.
RESPONSE_SCHEMA = """
    error variant,
    recenttracks struct<track: array<string>, `@attr`: struct<page: string, totalPages: string>>
"""

# Item fields to parse. An artist or album may also be a plain string.
ITEM_SCHEMA = """
    name string, `#text` string,
    artist struct<name: string, `#text`: string>, album struct<`#text`: string, title: string>,
    date struct<uts: string>, loved string, `@attr` struct<nowplaying: string>
"""


def read_play_pages(pages: DataFrame) -> DataFrame:
    """Return each response's `status`, pagination fields and item count.

    The status is "ok", "unreadable" (not a single JSON object), "error" or "no_history".
    """
    return _parse_pages(pages).select(
        "page_id",
        "username",
        "status",
        whole_number(col("paging.page")).alias("page"),
        whole_number(col("paging.totalPages")).alias("total_pages"),
        zeroifnull(array_size("items")).cast("long").alias("item_count"),
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Validate pages in a single pass, returning one row per item and per invalid response.

    Valid plays have a null `reason`. Rejected rows have a rejection reason and keep their raw
    `content`. Rows that represent a whole response have a null `pos`.
    """
    parsed_pages = _parse_pages(pages).select(
        "page_id",
        "status",
        when(col("status") != "ok", col("body")).alias("body"),
        "items",
    )
    records = (
        parsed_pages.select("*", posexplode_outer("items").alias("pos", "item"))
        .filter(isnotnull("pos") | (col("status") != "ok"))
        .withColumn("fields", with_pushdown_barrier(parse(col("item"), ITEM_SCHEMA)))
        .withColumn(
            "play",
            with_pushdown_barrier(
                _extract_play(JsonObject(col("item"), col("fields")))
            ),
        )
        .select("page_id", col("pos").cast("long"), "status", "body", "item", "play.*")
        .withColumn("album", nullif(col("album"), lit("")))
    )
    reason = (
        when(col("status") != "ok", col("status"))
        .when(col("now_playing"), "now_playing")
        .when(col("artist") == "", "no_artist")
        .when(col("track") == "", "no_track")
        .when(isnull("uts"), "bad_time")
    )
    content = when(reason.isNotNull(), coalesce("item", "body")).alias("content")
    return records.select(
        "page_id", "pos", *PLAY_COLUMNS, reason.alias("reason"), content
    )


def get_valid_plays(validated: DataFrame) -> DataFrame:
    """Return the valid plays from `validate_pages` output, without deduplicating them."""
    return validated.filter(isnull("reason")).select("page_id", "pos", *PLAY_COLUMNS)


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the rejected items and invalid responses from `validate_pages` output."""
    return validated.filter(isnotnull("reason")).select(
        "page_id", "pos", "reason", "content"
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate by `page_id` and add `status`, plus `paging` and `items` for "ok" pages."""
    response = JsonObject(col("body"), col("response"))
    status = (
        when(response.fields.isNull(), "unreadable")
        .when(response.field("error").isNotNull(), "error")
        .when(response.field("recenttracks").isNull(), "no_history")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return (
        pages.dropDuplicates(["page_id"])
        .withColumn("response", read_object(col("body"), RESPONSE_SCHEMA))
        .withColumn("status", status)
        .withColumn("paging", when(is_ok, response.field("recenttracks", "@attr")))
        .withColumn("items", when(is_ok, response.items("recenttracks", "track")))
    )


def _extract_play(item: JsonObject) -> Column:
    """Extract a play's fields as a struct. Missing or blank names become empty strings."""
    artist = (
        item.name("artist", "name"),
        item.name("artist", "#text"),
        item.bare_name("artist"),
    )
    track = (item.name("name"), item.name("#text"))
    album = (
        item.name("album", "#text"),
        item.name("album", "title"),
        item.bare_name("album"),
    )
    # Coalesce runs before strip, so a whitespace-only value takes precedence over its fallbacks.
    return struct(
        strip(coalesce(*artist, lit(""))).alias("artist"),
        strip(coalesce(*track, lit(""))).alias("track"),
        strip(coalesce(*album, lit(""))).alias("album"),
        whole_number(coalesce(item.field("date", "uts"), lit("0"))).alias("uts"),
        item.holds_string("1", "loved").alias("is_loved"),
        item.holds_string("true", "@attr", "nowplaying").alias("now_playing"),
    )
