"""Reports on actual listening time and skip rates from history exports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    substring,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from spinlog.functions.clock import Clock, weekday_name
from spinlog.functions.durations import MS_PER_MINUTE, total_ms
from spinlog.operators.exports import ARTIST_FIELD, TRACK_FIELD, timestamped_playbacks
from spinlog.operators.ordering import top_k_per_group
from spinlog.sources.scratch import materialize

# Profile sections with one row per name. Only their top k rows are reported.
TOP_LIST_SECTIONS = ("artist", "track", "show")


def export_listening_summary(files: DataFrame, clock: Clock = Clock()) -> DataFrame:
    """Aggregate playback count, minutes and skip rate by user, local year and content type."""
    year = clock.year(unix_seconds("ts")).alias("year")
    grouped = _distinct_playbacks(files).groupBy(
        "username", year, _content_type().alias("kind")
    )
    return grouped.agg(*_playback_aggregates())


def export_profile(files: DataFrame, clock: Clock = Clock(), k: int = 10) -> DataFrame:
    """Build an exploratory profile of all exports by time, playback context and content.

    Each `section`, such as "hour" or "platform", has one row per `value`, ranked by minutes in
    `position`. The artist, track and show sections are limited to the top `k`. `share` is the
    row's fraction of total minutes. User and connection identifiers are excluded.
    """
    uts = unix_seconds("ts")
    sections = {
        "overall": lit("all"),
        "kind": _content_type(),
        "year": clock.year(uts),
        "month": substring(clock.month(uts).cast("string"), 1, 7),
        "weekday": weekday_name(clock.weekday(uts)),
        "hour": clock.hour(uts),
        "platform": col("platform"),
        "country": col("conn_country"),
        "reason_start": col("reason_start"),
        "reason_end": col("reason_end"),
        "shuffle": col("shuffle"),
        "offline": col("offline"),
        "artist": col(ARTIST_FIELD),
        "track": concat(ARTIST_FIELD, lit(" \N{EM DASH} "), TRACK_FIELD),
        "show": col("episode_show_name"),
    }
    pairs = [
        struct(lit(section).alias("section"), value.cast("string").alias("value"))
        for section, value in sections.items()
    ]
    unpivoted = _distinct_playbacks(files).select(
        inline(array(*pairs)), "ms_played", "skipped"
    )
    by_value = unpivoted.dropna(subset="value").groupBy("section", "value")
    profile = materialize(by_value.agg(*_playback_aggregates()))

    sort_cols = [desc("minutes"), "value"]
    is_top_list = col("section").isin(*TOP_LIST_SECTIONS)
    position = (
        row_number()
        .over(Window.partitionBy("section").orderBy(*sort_cols))
        .cast("long")
    )
    breakdowns = profile.filter(~is_top_list).withColumn("position", position)
    top_lists = top_k_per_group(profile.filter(is_top_list), ["section"], sort_cols, k)
    total_minutes = (
        profile.filter(col("section") == "overall").select("minutes").scalar()
    )
    share = try_divide("minutes", total_minutes).alias("share")
    return breakdowns.unionByName(top_lists).select(
        "section", "position", "value", "playbacks", "minutes", share, "skip_rate"
    )


def _distinct_playbacks(files: DataFrame) -> DataFrame:
    """Deduplicate each user's identical records, both within and across files."""
    return timestamped_playbacks(files).drop("file_id", "pos").distinct()


def _content_type() -> Column:
    return (
        when(isnotnull(TRACK_FIELD), "track")
        .when(isnotnull("episode_name"), "episode")
        .when(isnotnull("audiobook_title"), "audiobook")
        .otherwise("unknown")
    )


def _playback_aggregates() -> list[Column]:
    return [
        count("*").alias("playbacks"),
        (zeroifnull(total_ms("ms_played")) / MS_PER_MINUTE).alias("minutes"),
        avg(col("skipped").cast("int")).alias("skip_rate"),
    ]
