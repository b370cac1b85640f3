"""Per-listener play sequences: sessionization, artist transitions and track co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    nullif,
    sequence,
    struct,
    when,
)

from spinlog.operators.graphs import pagerank
from spinlog.operators.ordering import numbered
from spinlog.sources.scratch import materialize

# Maximum gap between consecutive plays in the same session.
SESSION_GAP_SECONDS = 1_800

# Ordered plays are processed in chunks of this size, so one listener can span many tasks.
PLAYS_PER_STRETCH = 1_000

LISTENER_PLAY = ["username", "uts", "artist", "track"]


def listener_plays(staged: DataFrame) -> DataFrame:
    """Return each listener's deduplicated plays that have a known timestamp."""
    return staged.filter(col("uts") > 0).select(LISTENER_PLAY).distinct()


def build_partial_sessions(plays: DataFrame) -> DataFrame:
    """Pre-aggregate each listener's plays into half-hour buckets, which never span sessions.

    The number of partial sessions per listener is bounded by the time range, not the play count.
    """
    time_bucket = floor(col("uts") / SESSION_GAP_SECONDS).alias("slot")
    partial_sessions = plays.groupBy("username", time_bucket).agg(
        F.min("uts").alias("start_uts"),
        F.max("uts").alias("end_uts"),
        count("*").alias("plays"),
    )
    return partial_sessions.drop("slot")


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge a listener's partial or existing sessions that overlap or are within the session gap."""
    window = Window.partitionBy("username").orderBy("start_uts", "end_uts")
    prev_end = F.max("end_uts").over(window.rowsBetween(Window.unboundedPreceding, -1))
    sessions = (
        partial_sessions.withColumn(
            "after_gap", col("start_uts") - prev_end > SESSION_GAP_SECONDS
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy("username", "session")
        .agg(
            F.min("start_uts").alias("start_uts"),
            F.max("end_uts").alias("end_uts"),
            F.sum("plays").alias("plays"),
        )
    )
    return sessions.drop("session")


def listening_sessions(staged: DataFrame) -> DataFrame:
    """Return each listener's sessions with their start time, end time and play count."""
    return merge_partial_sessions(build_partial_sessions(listener_plays(staged)))


def with_next_plays(plays: DataFrame, reach: int) -> DataFrame:
    """Add a `next_plays` array of the listener's next `reach` plays to `listener_plays` output.

    Each element holds a play's columns except `username` and `uts`, or is null if there is no such
    play within the session gap. Timestamp ties are broken by artist, then track.
    """
    row_num = col("place")
    chunk_id = floor(row_num / PLAYS_PER_STRETCH)
    # Copy each chunk's first plays into the previous chunk so that lead() works across boundaries.
    chunk_ids = sequence(floor((row_num - reach) / PLAYS_PER_STRETCH), chunk_id)
    window = Window.partitionBy("stretch").orderBy(row_num)
    lead_cols = {
        f"_{n}": F.lead(struct(plays.columns), n + 1).over(window) for n in range(reach)
    }
    next_plays = []
    for lead in map(col, lead_cols):
        is_same_listener = lead["username"] == col("username")
        is_within_gap = lead["uts"] - col("uts") <= SESSION_GAP_SECONDS
        next_plays.append(
            when(is_same_listener & is_within_gap, lead.dropFields("username", "uts"))
        )
    return (
        numbered(plays, LISTENER_PLAY, "place")
        .withColumn("stretch", explode(chunk_ids))
        .withColumns(lead_cols)
        .filter(col("stretch") == chunk_id)
        .select(*plays.columns, array(*next_plays).alias("next_plays"))
    )


def artist_flow_rank(staged: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank artists by PageRank over listeners' direct transitions from one artist to another."""
    next_artist = nullif(col("next_plays")[0]["artist"], col("artist"))
    transitions = with_next_plays(listener_plays(staged), reach=1).select(
        col("artist").alias("source"), next_artist.alias("target")
    )
    transitions = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    edges = transitions.dropna(subset="target")
    targets = edges.select(col("target").alias("node"), "weight")
    all_artists = transitions.select(
        col("source").alias("node"), lit(0).alias("weight")
    )
    nodes = (
        targets.unionByName(all_artists)
        .groupBy("node")
        .agg(F.sum("weight").alias("moves_in"))
    )
    return pagerank(nodes, edges, iterations).withColumnRenamed("node", "artist")
