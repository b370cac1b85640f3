"""Streaming aggregations over stored plays. Each micro-batch upserts only the changed rows."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from spinlog.functions.clock import Clock
from spinlog.functions.durations import MS_PER_HOUR
from spinlog.history import History
from spinlog.operators.charts import trailing_artist_plays
from spinlog.operators.timeline import daily_totals
from spinlog.sources.scratch import working_tables
from spinlog.sources.sinks import Table
from spinlog.streaming.runner import run_available_now


def track_totals_table(spark: SparkSession, out: str) -> Table:
    """Return the output table of `stream_track_totals`."""
    schema = """
        track_id bigint, scrobbles bigint, loved_scrobbles bigint,
        first_scrobble timestamp_ntz, last_scrobble timestamp_ntz
    """
    return Table(spark, out, schema, key=["track_id"])


def daily_listening_table(spark: SparkSession, out: str) -> Table:
    """Return the output table of `stream_daily_listening`, with the schema of `daily_totals`."""
    schema = "day date, scrobbles bigint, known_scrobbles bigint, listen_ms double"
    return Table(spark, out, schema, key=["day"])


def trailing_artist_plays_table(spark: SparkSession, out: str) -> Table:
    """Return the output table of `stream_trailing_artist_plays`."""
    schema = "period_start date, artist string, plays bigint"
    return Table(spark, out, schema, key=["period_start", "artist"])


def stream_track_totals(
    scrobbles: DataFrame, out: str, clock: Clock = Clock()
) -> DataFrame:
    """Maintain each track's play count, loved play count, and first and last play times."""
    by_track = scrobbles.dropna(subset=["track_id", "uts"]).groupBy("track_id")
    totals = by_track.agg(
        count("*").alias("scrobbles"),
        count_if("is_loved").alias("loved_scrobbles"),
        clock.time(F.min("uts")).alias("first_scrobble"),
        clock.time(F.max("uts")).alias("last_scrobble"),
    )
    table = track_totals_table(scrobbles.sparkSession, out)
    # No batch id is passed: a replayed batch must rerun to restore state. The upsert is idempotent.
    run_available_now(totals, out, lambda batch, _: table.upsert(batch), "update")
    return table.read()


def stream_daily_listening(
    history: History, scrobbles: DataFrame, out: str
) -> DataFrame:
    """Maintain daily play counts and listening hours, using the tracks in `history`."""
    table = daily_listening_table(scrobbles.sparkSession, out)
    _maintain_running_totals(
        history, scrobbles, table, lambda batch: daily_totals(batch.dated())
    )
    hours = (col("listen_ms") / MS_PER_HOUR).alias("hours")
    return table.read().select("day", "scrobbles", hours)


def stream_trailing_artist_plays(
    history: History, scrobbles: DataFrame, out: str
) -> DataFrame:
    """Maintain play counts per artist over four-week sliding windows starting each Monday."""
    table = trailing_artist_plays_table(scrobbles.sparkSession, out)
    _maintain_running_totals(history, scrobbles, table, trailing_artist_plays)
    return table.read()


def _maintain_running_totals(
    history: History,
    scrobbles: DataFrame,
    table: Table,
    aggregate: Callable[[History], DataFrame],
) -> None:
    """Add each micro-batch's sums to the running totals in `table`.

    The aggregation joins to the catalogue, and a stateful query couldn't handle skewed track keys
    in that join. Each micro-batch is therefore aggregated by the batch operator, with the output
    table holding the state.
    """
    key = list(table.key)

    def update_totals(batch: DataFrame, batch_id: int) -> None:
        with working_tables(table.spark) as save:
            increments = save(aggregate(replace(history, scrobbles=batch)))
            existing = table.read().join(increments, key, "left_semi")
            sum_exprs = [
                F.sum(name).alias(name)
                for name in increments.columns
                if name not in key
            ]
            table.upsert(
                existing.unionByName(increments).groupBy(key).agg(*sum_exprs), batch_id
            )

    run_available_now(scrobbles, table.root, update_totals)
