"""Track search by free text or facet filters, for a single request or a batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_set,
    concat_ws,
    explode,
    explode_outer,
    length,
    lit,
    lower,
    split,
    struct,
    transform,
)

from spinlog.functions.json_text import with_pushdown_barrier
from spinlog.functions.text import contains_term, normalize_search_term
from spinlog.history import History
from spinlog.operators.catalog import all_tracks, play_count_order
from spinlog.operators.charts import unpivot_charts
from spinlog.operators.joins import lookup_join
from spinlog.operators.ordering import top_k, top_k_per_group

FACETS = ("track", "artist", "album")


def search(history: History, text: str | None, k: int = 10) -> DataFrame:
    """Return the `k` most played tracks whose title, artist or album contains `text`.

    Matching is case-insensitive and ignores leading and trailing spaces. Blank text matches
    everything. `%` matches any sequence of characters and `_` matches any single character.
    """
    catalog = all_tracks(history)
    term = normalize_search_term(lit(text).cast("string"))
    matches = (
        _with_lowercase_facets(catalog)
        .filter(_matches_term(term))
        .select(catalog.columns)
    )
    return top_k(matches, play_count_order(), k)


def search_tracks(history: History, requests: DataFrame, k: int = 10) -> DataFrame:
    """Run `search` for each `request_id` and its `search_text`, in one pass over the catalog.

    Requests are recent user queries, so there are few enough distinct terms to send to every task.
    The full pattern is only evaluated on tracks that contain its longest literal fragment.
    """
    catalog = all_tracks(history)
    requests = requests.select(
        "request_id", normalize_search_term(col("search_text")).alias("term")
    )
    matches = _candidates(_with_lowercase_facets(catalog), requests).filter(
        _matches_term(col("term"))
    )
    top_matches = top_k_per_group(
        matches.select("term", *catalog.columns), ["term"], play_count_order(), k
    )
    return requests.join(top_matches, "term").select(
        "request_id", "position", *catalog.columns
    )


def search_facets(results: DataFrame) -> DataFrame:
    """Sum the plays in each request's `search_tracks` results by title, artist and album."""
    values = results.unpivot(
        ["request_id", "scrobbles"], list(FACETS), "dimension", "value"
    )
    by_value = values.dropna(subset=["value"]).groupBy(
        "request_id", "dimension", "value"
    )
    return by_value.agg(F.sum("scrobbles").alias("scrobbles"))


def select_track(
    history: History,
    track: str | None = None,
    artist: str | None = None,
    album: str | None = None,
) -> DataFrame:
    """Return the most played track that exactly matches the given names; empty if none does."""
    catalog = all_tracks(history)
    for facet, value in zip(FACETS, (track, artist, album)):
        if value is not None:
            catalog = catalog.filter(col(facet) == value)
    return catalog.orderBy(*play_count_order()).limit(1)


def select_tracks(history: History, requests: DataFrame) -> DataFrame:
    """Run `select_track` for each request's `pick_track`, `pick_artist` and `pick_album`.

    A null filter matches any value. Each track is exploded into up to eight join keys, one per
    combination of set and null filters, which turns the match into an equi-join.
    """
    catalog = all_tracks(history)
    join_key = struct(*(f"pick_{facet}" for facet in FACETS)).alias("picks")
    requests = requests.select("request_id", join_key)
    exploded = catalog
    for facet in FACETS:
        filter_values = array_distinct(array(facet, lit(None)))
        exploded = exploded.withColumn(f"pick_{facet}", explode(filter_values))
    requested_keys = requests.select("picks").distinct()
    exploded = exploded.select(join_key, *catalog.columns)
    matches = lookup_join(exploded, requested_keys, "picks", spread_by="track_id")
    top_matches = top_k_per_group(matches, ["picks"], play_count_order(), 1)
    return requests.join(top_matches, "picks").select("request_id", *catalog.columns)


def selected_track_details(selected: DataFrame, details: DataFrame) -> DataFrame:
    """Add page header metrics to each `select_tracks` row; null if `details` lacks the track."""
    metric_cols = [
        "scrobbles",
        "first_scrobble",
        "last_scrobble",
        "scrobbles_last_month",
    ]
    header = details.select(
        col("id").alias("track_id"), *metric_cols, "pct_global_plays"
    )
    tracks = selected.drop("scrobbles")
    return tracks.join(header, "track_id", "left").select(
        *tracks.columns, *header.columns[1:]
    )


def selected_track_rank(selected: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return each `select_tracks` row's rank in both charts, if played in their time range."""
    ranked = selected.join(ranks.withColumnRenamed("id", "track_id"), "track_id")
    return unpivot_charts(ranked, "request_id", "track_id").select(
        "request_id",
        "period",
        "track_id",
        "play_count",
        "prev_play_count",
        "rank",
        "prev_rank",
        "rank_delta",
    )


def _with_lowercase_facets(catalog: DataFrame) -> DataFrame:
    return catalog.withColumns({f"lower_{facet}": lower(facet) for facet in FACETS})


def _matches_term(term: Column) -> Column:
    in_track, in_artist, in_album = (
        contains_term(col(f"lower_{facet}"), term) for facet in FACETS
    )
    return in_track | in_artist | in_album


def _candidates(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Pair each distinct `term` with the tracks that contain its longest literal fragment."""
    fragments = transform(
        split("term", "[%_]"), lambda x: struct(length(x), x.alias("s"))
    )
    terms = requests.agg(
        collect_set(struct("term", array_max(fragments)["s"].alias("fragment")))
    )
    all_names = concat_ws(" ", *(f"lower_{facet}" for facet in FACETS))
    candidate_terms = F.filter(
        "sought", lambda term: col("all_names").contains(term["fragment"])
    )
    return (
        catalog.withColumn("all_names", with_pushdown_barrier(all_names))
        .withColumn("sought", terms.scalar())
        .withColumn("held", candidate_terms)
        .withColumn("term", explode_outer("held.term"))
    )
