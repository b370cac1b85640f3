"""Streaming jobs over fetched plays, whose duplicates can arrive arbitrarily late.

Tracking every play would outgrow a state store, so deduplication uses a time-partitioned table of
processed plays. Each micro-batch reads only the days for which it has late-arriving plays.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull

from spinlog.history import History
from spinlog.operators import loading, sessions
from spinlog.operators.joins import lookup_join
from spinlog.operators.lateness import late_slices, find_duplicate_candidates
from spinlog.sources.scratch import materialize, working_tables
from spinlog.sources.sinks import Table
from spinlog.streaming.runner import run_available_now


def new_plays_table(spark: SparkSession, out: str) -> Table:
    """Return the output table of `stream_new_plays`."""
    schema = "artist string, track string, uts bigint, track_id bigint"
    return Table(spark, out, schema, by_time=True)


def sessions_table(spark: SparkSession, out: str) -> Table:
    """Return the output table of `stream_listening_sessions`."""
    return Table(
        spark,
        f"{out}/sessions",
        "username string, start_uts bigint, end_uts bigint, plays bigint",
        key=["username", "start_uts"],
        deleted_when="plays IS NULL",
    )


def stream_new_plays(history: History, staged: DataFrame, out: str) -> DataFrame:
    """Deduplicate incoming plays and append those not in `history` to the output table.

    `track_id` is looked up by artist and track name, and is null if no stored track matches.
    """
    spark = staged.sparkSession
    play_key = [*loading.NAMES, "uts"]
    table = new_plays_table(spark, out)
    track_index = materialize(loading.track_index(history))
    track_ids = track_index.drop("copies")
    stored = loading.stored_plays(history, track_index)
    high_water_mark = loading.high_water_mark(history.scrobbles).first().uts

    def append_new_plays(batch: DataFrame, batch_id: int) -> None:
        with working_tables(spark) as save:
            deduped = batch.select(play_key).distinct()
            plays = save(
                lookup_join(deduped, track_ids, loading.NAMES, "left", spread_by="uts")
            )
            matched = plays.dropna(subset="track_id")
            unmatched = plays.filter(isnull("track_id"))
            slices = late_slices(matched, high_water_mark)
            new_plays = loading.filter_new_plays(
                matched, stored, slices, save
            ).unionByName(unmatched)
            slices = late_slices(plays, table.latest_time())
            existing = find_duplicate_candidates(
                table.read(), plays, play_key, slices, save
            )
            table.append(new_plays.join(existing, play_key, "left_anti"), batch_id)

    run_available_now(staged, out, append_new_plays)
    return table.read().select(*play_key, "track_id")


def stream_listening_sessions(staged: DataFrame, out: str) -> DataFrame:
    """Incrementally sessionize each listener's plays. A late play can merge two sessions."""
    spark = staged.sparkSession
    plays_schema = "username string, uts bigint, artist string, track string"
    plays_table = Table(spark, f"{out}/plays", plays_schema, by_time=True)
    table = sessions_table(spark, out)

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        with working_tables(spark) as save:
            plays = save(sessions.listener_plays(batch))
            slices = late_slices(plays, plays_table.latest_time())
            new_plays = loading.anti_join_stored(
                plays, plays_table.read(), sessions.LISTENER_PLAY, slices, save
            )
            # On replay, `append` returns this batch's original plays, which are already stored.
            appended = plays_table.append(new_plays, batch_id)
        existing = _get_nearby_sessions(table.read(), appended)
        updated = sessions.merge_partial_sessions(
            existing.unionByName(sessions.build_partial_sessions(appended))
        )
        table.upsert(_changed_sessions(existing, updated, table.key), batch_id)

    run_available_now(staged, out, update_sessions)
    return table.read()


def _get_nearby_sessions(existing: DataFrame, plays: DataFrame) -> DataFrame:
    """Return existing sessions within the session gap of their listener's time range in `plays`."""
    ranges = plays.groupBy("username").agg(
        F.min("uts").alias("first"), F.max("uts").alias("last")
    )
    gap = greatest(col("start_uts") - col("last"), col("first") - col("end_uts"))
    nearby = existing.join(ranges, "username").filter(
        gap <= sessions.SESSION_GAP_SECONDS
    )
    return nearby.select(existing.columns)


def _changed_sessions(
    existing: DataFrame, updated: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return new and updated sessions, plus tombstones (null `plays`) for those merged away."""
    previous_counts = existing.select(*key, col("plays").alias("plays_before"))
    joined = updated.join(previous_counts, list(key), "full")
    return joined.filter(~col("plays").eqNullSafe(col("plays_before")))
