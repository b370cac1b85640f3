"""Publish the models and the tables that back the pages.

Each job reads one snapshot of the tables and atomically replaces its previous output.
"""

from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, pmod, year

from spinlog.history import History
from spinlog.operators import (
    charts,
    details,
    plays,
    rankings,
    summaries,
    timeline,
    year_selector,
)
from spinlog.operators.catalog import aggregate_by_track
from spinlog.operators.joins import estimated_bytes
from spinlog.operators.sizing import estimate_partition_count
from spinlog.session import run_concurrently
from spinlog.sources.scratch import working_tables
from spinlog.sources.sinks import Publication

PLAY_BYTES_PER_SHARD = 16 * 2**20


def models(
    history: History, as_of: datetime, totals: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Build the five models that the pages read at `as_of`, reusing per-track `totals` if given."""
    return {
        "artists": history.artists,
        "tracks": history.tracks,
        "scrobbles": plays.local_time_scrobbles(history),
        "track_details": details.track_details(history, as_of, totals=totals),
        "track_ranks": charts.track_ranks(history, as_of, totals),
    }


def materialize_models(
    history: History, output: Publication, as_of: datetime
) -> dict[str, DataFrame]:
    """Write each of the `models` to its own directory, partitioning the plays by `listen_year`.

    The plays are scanned once for their own model and once for the other two that need them.
    """
    aggregates = details.detail_aggregates(history, as_of) | charts.period_aggregates(
        as_of
    )
    # A partitioned write sorts all of a task's plays, so repartition to limit the rows per task.
    repartitioned = history.scrobbles.repartition(
        estimate_partition_count(history.scrobbles), "id", "uts"
    )
    with working_tables(output.spark) as save:
        tables = models(
            replace(history, scrobbles=repartitioned),
            as_of,
            save(aggregate_by_track(history, aggregates)),
        )
        tables["scrobbles"] = tables["scrobbles"].withColumn(
            "listen_year", year("listen_date")
        )
        written = output.replace(tables, partition_by=["listen_year"])
    return {name: df.drop("listen_year") for name, df in written.items()}


def publish_overview(
    history: History, output: Publication, years: Iterable[int] | None = None
) -> dict[str, DataFrame]:
    """Write the overview page's headline metrics, series, year list and top lists for all years.

    If `years` is given, the `read_year_selection` tables are also written, prefixed "selected_".
    The plays are aggregated once by hour and once by track and day. All tables share the results.
    """
    with working_tables(output.spark) as save:
        counts = save(timeline.daily_track_counts(history))
        reports = (timeline.daily_totals, rankings.played_tracks)
        totals, played_tracks = run_concurrently(
            output.spark, save, [report(history, counts) for report in reports]
        )
        top_names = [
            rankings.get_top_names(
                rankings.plays_by_name(history, played_tracks, dimension), dimension
            )
            for dimension in rankings.DIMENSIONS
        ]
        top_lists = dict(
            zip(rankings.DIMENSIONS, run_concurrently(output.spark, save, top_names))
        )
        days = totals.filter(isnotnull("day"))
        tables = {
            "headline": summaries.headline(history, totals, top_lists),
            "daily_scrobbles": days.select("day", "scrobbles"),
            "daily_listen_time": timeline.listen_time_by_day(totals),
            "weekly_trend": timeline.smoothed_weeks(totals),
            "hours_of_day": timeline.hours_of_day(history),
            "available_years": days.select(
                year("day").cast("long").alias("year")
            ).distinct(),
            **{
                f"top_{dimension}s": top_list
                for dimension, top_list in top_lists.items()
            },
        }
        if years is not None:
            selected = year_selector.query_year_selection(
                year_selector.build_summaries(history, counts), years
            )
            tables |= {f"selected_{name}": df for name, df in selected.items()}
        return output.replace(tables)


def publish_year_selector(
    history: History, output: Publication
) -> dict[str, DataFrame]:
    """Write the summaries used to query any selection of years, scanning the plays once."""
    with working_tables(output.spark) as save:
        return output.replace(
            year_selector.build_summaries(
                history, save(timeline.daily_track_counts(history))
            )
        )


def read_year_selection(
    publication: Publication, years: Iterable[int] | None = None
) -> dict[str, DataFrame]:
    """Query the published summaries for metrics, top lists and daily series, optionally by year."""
    return year_selector.query_year_selection(publication.read(), years)


def publish_track_pages(
    history: History, output: Publication, as_of: datetime
) -> dict[str, DataFrame]:
    """Write every track's page record, details, chart movement and daily history.

    The plays are scanned once for the daily history and once for the rest. Each table is sharded
    into directories by a hash of the track id and sorted by id within each shard, so
    `read_track_page` reads one row group.
    """
    aggregates = details.detail_aggregates(history, as_of) | charts.period_aggregates(
        as_of
    )
    num_shards = _shard_count(history.scrobbles)
    partition_cols = {
        "shards": lit(num_shards),
        "shard": pmod(F.hash("id"), lit(num_shards)),
    }
    with working_tables(output.spark) as save:
        totals = save(
            aggregate_by_track(
                history, aggregates | details.profile_aggregates(history)
            )
        )
        daily_history = details.track_daily_history(history)
        tables = {
            "pages": details.track_pages(history, totals),
            "details": details.track_details(history, as_of, totals=totals),
            "ranks": charts.track_ranks(history, as_of, totals),
            "daily_history": daily_history.withColumnRenamed("track_id", "id"),
        }
        for name, df in tables.items():
            sharded = df.repartition(num_shards, "id").withColumns(partition_cols)
            tables[name] = sharded.sortWithinPartitions(*partition_cols, "id")
        written = output.replace(tables, list(partition_cols))
    return {name: df.drop(*partition_cols) for name, df in written.items()}


def read_track_page(publication: Publication, track_id: int) -> dict[str, DataFrame]:
    """Read one track's rows from each table written by `publish_track_pages`."""
    target_id = lit(track_id).cast("long")
    predicate = (col("shard") == pmod(F.hash(target_id), "shards")) & (
        col("id") == target_id
    )
    tables = publication.read().items()
    return {name: df.filter(predicate).drop("shards", "shard") for name, df in tables}


def _shard_count(scrobbles: DataFrame) -> int:
    """Return the shuffle partition count, which saves a shuffle, capped to avoid tiny shards."""
    spark = scrobbles.sparkSession
    shards_by_size = estimated_bytes(scrobbles) // PLAY_BYTES_PER_SHARD
    max_shards = max(shards_by_size, spark.sparkContext.defaultParallelism)
    return min(max_shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
