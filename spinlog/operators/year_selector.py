"""Pre-aggregated summaries that give an exact overview for any selection of years.

Plays, minutes and plays per name are additive across years. Distinct artist counts are not, so
artists are grouped by the set of years they were played in. A query sums the groups whose years
overlap the selection.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    exists,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from spinlog.history import History
from spinlog.operators.catalog import tracks_with_artists
from spinlog.operators.ordering import top_k_per_group
from spinlog.operators.rankings import DIMENSIONS
from spinlog.operators.summaries import summary_aggregates
from spinlog.operators.timeline import daily_totals, listen_time_by_day

SPAN_COLUMNS = ["from_year", "to_year"]

Summaries = Mapping[str, DataFrame]


def build_summaries(history: History, daily_counts: DataFrame) -> dict[str, DataFrame]:
    """Aggregate daily totals, yearly plays per name, and artist counts per set of years."""
    daily_counts = daily_counts.dropna(subset="day")
    by_year = daily_counts.groupBy("track_id", F.year("day").alias("year"))
    yearly_plays = by_year.agg(F.sum("scrobbles").alias("plays"))
    yearly_plays = yearly_plays.join(tracks_with_artists(history, "left"), "track_id")
    names = yearly_plays.unpivot(
        ["year", "plays"], list(DIMENSIONS), "dimension", "name"
    )
    by_name = names.dropna(subset="name").groupBy("year", "dimension", "name")
    by_artist = yearly_plays.dropna(subset="artist").groupBy("artist_id")
    artist_years = by_artist.agg(sort_array(collect_set("year")).alias("years"))
    return {
        "days": daily_totals(history, daily_counts).withColumn("year", F.year("day")),
        "names": by_name.agg(F.sum("plays").alias("scrobbles")),
        "artists": artist_years.groupBy("years").agg(count("*").alias("artists")),
    }


def query_year_selection(
    summaries: Summaries, years: Iterable[int] | None = None, k: int = 10
) -> dict[str, DataFrame]:
    """Return the summary row, three top lists and two daily series for `years` (all if None)."""
    days, names, artists = (summaries[table] for table in ("days", "names", "artists"))
    if years is not None:
        years = list(years)
        days, names = (df.filter(col("year").isin(years)) for df in (days, names))
        artists = artists.filter(exists("years", lambda year: year.isin(years)))
    total_artists = (
        artists.agg(zeroifnull(F.sum("artists"))).scalar().alias("total_artists")
    )
    metrics = days.agg(*summary_aggregates())
    top_names = _get_top_names(names, [], k)
    top_lists = {
        f"top_{dimension}s": top_names.filter(col("dimension") == dimension).select(
            "position", col("name").alias(dimension), "scrobbles"
        )
        for dimension in DIMENSIONS
    }
    return {
        "summary": metrics.select(
            metrics.columns[0], total_artists, *metrics.columns[1:]
        ),
        **top_lists,
        "daily_scrobbles": days.select("day", "scrobbles"),
        "daily_listen_time": listen_time_by_day(days),
    }


def query_all_year_spans(summaries: Summaries, k: int = 10) -> DataFrame:
    """Return the metrics and top lists for every span whose first and last years have plays."""
    played_years = [
        row.year for row in summaries["days"].select("year").distinct().collect()
    ]
    endpoints = lit(played_years).cast("array<long>")

    def explode_spans(
        df: DataFrame, min_year: str = "year", max_year: str = "year"
    ) -> DataFrame:
        """Repeat each row for every span that overlaps its range from `min_year` to `max_year`."""
        from_year = explode(F.filter(endpoints, lambda year: year <= expr(max_year)))
        to_year = explode(F.filter(endpoints, lambda year: year >= expr(min_year)))
        return df.withColumn("from_year", from_year).withColumn("to_year", to_year)

    metrics = (
        explode_spans(summaries["days"])
        .groupBy(SPAN_COLUMNS)
        .agg(*summary_aggregates())
    )
    artists = (
        explode_spans(summaries["artists"], "array_min(years)", "array_max(years)")
        .filter(exists("years", lambda year: year.between(*map(col, SPAN_COLUMNS))))
        .groupBy(SPAN_COLUMNS)
        .agg(F.sum("artists").alias("artists"))
    )
    entries = sort_array(collect_list(struct("position", "dimension", "name")))
    top_lists = (
        _get_top_names(explode_spans(summaries["names"]), SPAN_COLUMNS, k)
        .groupBy(SPAN_COLUMNS)
        .agg(entries.alias("top"))
    )

    def extract_top_names(dimension: str):
        names = F.filter("top", lambda entry: entry["dimension"] == dimension)["name"]
        return coalesce(names, array()).alias(f"top_{dimension}s")

    return (
        metrics.join(artists, SPAN_COLUMNS, "left")
        .join(top_lists, SPAN_COLUMNS, "left")
        .select(
            *metrics.columns[:3],
            zeroifnull("artists").alias("total_artists"),
            *metrics.columns[3:],
            *map(extract_top_names, DIMENSIONS),
        )
    )


def _get_top_names(names: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    totals = names.groupBy(*group_cols, "dimension", "name").agg(
        F.sum("scrobbles").alias("scrobbles")
    )
    return top_k_per_group(
        totals, [*group_cols, "dimension"], [desc("scrobbles"), "name"], k
    )
