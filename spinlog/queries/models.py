"""Queries for the dashboard models, the charts built on them, and table constraint checks."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from spinlog.operators import charts, constraints, details, plays
from spinlog.plans import publish
from spinlog.queries.common import AS_OF, SELECTED_YEARS, create_publication
from spinlog.queries.sql_parts import (
    CATALOG_CTE,
    IN_SELECTED_YEARS,
    LOCAL_AS_OF,
    PLAYS_CTE,
    UTC_AS_OF,
)
from spinlog.sources.data_folder import read_history


def local_time_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the play model: every stored play with its local time and calendar fields."""
    return plays.local_time_scrobbles(read_history(spark, data_dir))


LOCAL_TIME_SCROBBLES_SQL = f"""
WITH {PLAYS_CTE}
SELECT id, track_id, is_loved, uts AS ts_utc, ts_local, day AS listen_date,
       hour(ts_local) AS listen_hour, dayname(day) AS day_of_week,
       make_date(year(day), month(day), 1) AS listen_month
FROM plays
"""


def filter_years(
    spark: SparkSession, data_dir: str, years: Iterable[int] | None = SELECTED_YEARS
) -> DataFrame:
    """Return the play model filtered to the selected years in local time."""
    return plays.local_time_scrobbles(read_history(spark, data_dir).in_years(years))


FILTER_YEARS_SQL = f"{LOCAL_TIME_SCROBBLES_SQL} WHERE {IN_SELECTED_YEARS}"


def track_details(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    track_id: int | None = None,
) -> DataFrame:
    """Build the track-details model: metadata, lifetime and recent play counts per played track."""
    return details.track_details(read_history(spark, data_dir), as_of, track_id)


_PERIOD_STARTS = {
    "week": "2025-08-24 16:00:00",
    "month": "2025-07-31 16:00:00",
    "quarter": "2025-05-31 16:00:00",
    "half_year": "2025-02-28 16:00:00",
    "year": "2024-08-31 16:00:00",
}
_RECENT_COUNTS = ", ".join(
    f"count(*) FILTER (ts_local >= TIMESTAMP '{start}') AS scrobbles_last_{period}"
    for period, start in _PERIOD_STARTS.items()
)
TRACK_DETAILS_SQL = f"""
WITH {PLAYS_CTE}
SELECT track_id AS id, track AS name, artist, album, global_playcount,
       duration_ms / 86400000 AS duration,
       count(*) / nullif(global_playcount, 0) AS pct_global_plays, count(*) AS scrobbles,
       min(ts_local) AS first_scrobble, max(ts_local) AS last_scrobble, {_RECENT_COUNTS}
FROM plays WHERE artist IS NOT NULL AND ts_local <= {LOCAL_AS_OF}
GROUP BY track_id, track, artist, album, global_playcount, duration_ms
"""


def recent_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the shortest lookback period containing a play for each played track."""
    return details.recent_activity(read_history(spark, data_dir), as_of)


_PERIOD_ROWS = ", ".join(
    f"('{name}', TIMESTAMP '{ts}')" for name, ts in _PERIOD_STARTS.items()
)
RECENT_ACTIVITY_SQL = f"""
WITH {PLAYS_CTE}, periods(period, period_start) AS (VALUES {_PERIOD_ROWS})
SELECT d.id, d.scrobbles, period, period_start,
       nullif((SELECT count(*) FROM plays
               WHERE track_id = d.id AND ts_local BETWEEN period_start AND {LOCAL_AS_OF}), 0)
           AS period_scrobbles
FROM ({TRACK_DETAILS_SQL}) d ASOF LEFT JOIN periods ON d.last_scrobble >= period_start
"""


def _standings_sql(group_key: str, condition: str) -> str:
    """Build the CTEs for `standings`, which has one row per group key and chart period."""
    return f"""
{PLAYS_CTE}, bounds(period, prev_start, start) AS (
    VALUES ('4w', TIMESTAMP '2025-07-06 12:00:00', TIMESTAMP '2025-08-03 12:00:00'),
           ('6m', TIMESTAMP '2024-08-31 12:00:00', TIMESTAMP '2025-02-28 12:00:00')
), counts AS (
    SELECT {group_key}, period, count(*) FILTER (uts >= epoch(start)) AS play_count,
           count(*) FILTER (uts >= epoch(prev_start) AND uts < epoch(start)) AS prev_play_count
    FROM plays, bounds
    WHERE {condition}
      AND uts BETWEEN (SELECT epoch(min(prev_start)) FROM bounds) AND epoch({UTC_AS_OF})
    GROUP BY {group_key}, period
), ranked AS (
    SELECT *,
           if(play_count > 0, rank() OVER (PARTITION BY period ORDER BY play_count DESC), NULL)
               AS rank,
           if(prev_play_count > 0,
              rank() OVER (PARTITION BY period ORDER BY prev_play_count DESC), NULL) AS prev_rank
    FROM counts
), standings AS (
    SELECT {group_key}, period, play_count, prev_play_count,
           play_count - prev_play_count AS play_delta,
           play_delta / nullif(prev_play_count, 0) AS play_pct_delta,
           rank, prev_rank, prev_rank - rank AS rank_delta,
           CASE WHEN rank IS NULL AND prev_rank IS NULL THEN 'not ranked'
                WHEN prev_rank IS NULL THEN 'new entry'
                WHEN rank IS NULL THEN 'dropped out'
                WHEN rank < prev_rank THEN 'improved'
                WHEN rank > prev_rank THEN 'declined'
                ELSE 'unchanged' END AS rank_status,
           rank_delta IS NOT NULL AS has_rank_delta
    FROM ranked
)"""


TRACK_STANDINGS = _standings_sql("track_id", "track IS NOT NULL")


def track_ranks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the chart model: four-week and six-month play count, rank and rank change per track."""
    return charts.track_ranks(read_history(spark, data_dir), as_of)


TRACK_RANKS_SQL = rf"""
WITH {TRACK_STANDINGS}
SELECT *
FROM (SELECT track_id AS id, COLUMNS('(.*(play|rank).*)') AS "\1_4w"
      FROM standings WHERE period = '4w')
JOIN (SELECT track_id AS id, COLUMNS('(.*(play|rank).*)') AS "\1_6m"
      FROM standings WHERE period = '6m') USING (id)
"""


def period_play_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return play counts in all four chart periods for tracks played in any of them."""
    return charts.period_play_counts(read_history(spark, data_dir), as_of)


def charted_track_ids(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ids of the tracks played in any chart period."""
    return period_play_counts(spark, data_dir, as_of).select("id")


def period_ranks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return play counts and ranks in all four chart periods for tracks played in any of them."""
    return charts.period_ranks(read_history(spark, data_dir), as_of)


def track_rank_lookup(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    track_id: int | None = None,
) -> DataFrame:
    """Return the chart metrics shown on track pages, optionally filtered to one track."""
    return charts.track_rank_lookup(track_ranks(spark, data_dir, as_of), track_id)


CHARTED_TRACK_IDS_SQL = f"SELECT id FROM ({TRACK_RANKS_SQL})"
PERIOD_PLAY_COUNTS_SQL = f"SELECT id, COLUMNS('play_count') FROM ({TRACK_RANKS_SQL})"
PERIOD_RANKS_SQL = f"""
SELECT id, play_count_4w, rank_4w, prev_play_count_4w, prev_rank_4w,
       play_count_6m, rank_6m, prev_play_count_6m, prev_rank_6m
FROM ({TRACK_RANKS_SQL})
"""
TRACK_RANK_LOOKUP_SQL = f"""
SELECT * EXCLUDE (play_pct_delta_4w, play_pct_delta_6m) FROM ({TRACK_RANKS_SQL})
"""


def artist_ranks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return artist ranks and rank changes, using the track charts' periods and rules."""
    return charts.artist_ranks(read_history(spark, data_dir), as_of)


ARTIST_RANKS_SQL = f"""
WITH {_standings_sql("artist", "artist IS NOT NULL")}
SELECT * EXCLUDE (play_delta, play_pct_delta, has_rank_delta) FROM standings
"""


def chart_movers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, k: int = 10
) -> DataFrame:
    """Return the four-week chart's top k rank gains, rank losses, new entries and drop-outs."""
    return charts.chart_movers(read_history(spark, data_dir), as_of, "4w", k)


CHART_MOVERS_SQL = f"""
WITH {TRACK_STANDINGS}, {CATALOG_CTE}
SELECT rank_status,
       row_number() OVER (
           PARTITION BY rank_status
           ORDER BY abs(rank_delta) DESC, if(has_rank_delta, 0, coalesce(rank, prev_rank)), track_id
       ) AS position,
       track_id, track, artist, rank, prev_rank
FROM standings JOIN catalog USING (track_id)
WHERE period = '4w' AND rank_status NOT IN ('unchanged', 'not ranked') QUALIFY position <= 10
"""


def weekly_chart_history(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return weekly snapshots of the four-week track chart, with weeks on chart and peak rank."""
    return charts.weekly_chart_history(read_history(spark, data_dir), k)


WEEKLY_CHART_HISTORY_SQL = f"""
WITH {PLAYS_CTE}, charts AS (
    SELECT day + n::INTEGER AS chart_date, track_id, count(*) AS play_count,
           rank() OVER (PARTITION BY chart_date ORDER BY count(*) DESC) AS rank
    FROM plays, range(1, 29) AS later(n)
    WHERE uts > 0 AND track IS NOT NULL AND isodow(day + n::INTEGER) = 1
    GROUP BY chart_date, track_id
)
SELECT c.*, p.rank AS prev_rank, count(*) OVER run AS weeks_on_chart,
       min(c.rank) OVER run AS peak_rank
FROM charts c LEFT JOIN charts p ON p.track_id = c.track_id AND p.chart_date = c.chart_date - 28
WHERE c.rank <= 100
WINDOW run AS (PARTITION BY c.track_id ORDER BY c.chart_date)
"""


def materialize_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the five models, read them back, and return their row and play counts."""
    history = read_history(spark, data_dir)
    models = publish.materialize_models(history, create_publication(spark), as_of)
    play_count_exprs = {
        "scrobbles": count("*"),
        "track_details": zeroifnull(F.sum("scrobbles")),
        "track_ranks": zeroifnull(
            F.sum(col("play_count_6m") + col("prev_play_count_6m"))
        ),
    }
    summary_dfs = (
        model_df.agg(
            lit(model_name).alias("model"),
            count("*").alias("row_count"),
            play_count_exprs.get(model_name, lit(None).cast("long")).alias("plays"),
        )
        for model_name, model_df in models.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)


MATERIALIZE_MODELS_SQL = f"""
SELECT 'artists' AS model, count(*) AS row_count, NULL::BIGINT AS plays FROM artists
UNION ALL SELECT 'tracks', count(*), NULL FROM tracks
UNION ALL SELECT 'scrobbles', count(*), count(*) FROM scrobbles
UNION ALL SELECT 'track_details', count(*), coalesce(sum(scrobbles), 0)::BIGINT
          FROM ({TRACK_DETAILS_SQL})
UNION ALL SELECT 'track_ranks', count(*),
                 coalesce(sum(play_count_6m + prev_play_count_6m), 0)::BIGINT
          FROM ({TRACK_RANKS_SQL})
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the three stored tables for uniqueness, not-null and foreign-key violations."""
    return constraints.check_constraints(read_history(spark, data_dir))


def _audit_sql(table: str, key: list[str], parent_table: str | None = None) -> str:
    def count_duplicates_sql(*columns: str) -> str:
        not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        key_expr = f"row({', '.join(columns)})"
        return f"count(*) FILTER ({not_null}) - count(DISTINCT {key_expr}) FILTER ({not_null})"

    rules = {
        "id_null": "count(*) - count(id)",
        "id_repeated": count_duplicates_sql("id"),
        "key_repeated": count_duplicates_sql(*key),
        f"{key[-1]}_null": f"count(*) - count({key[-1]})",
    }
    if parent_table:
        parent_ids_sql = f"SELECT id FROM {parent_table} WHERE id IS NOT NULL"
        rules["parent_null"] = f"count(*) - count({key[0]})"
        rules["parent_unknown"] = (
            f"count({key[0]}) FILTER ({key[0]} NOT IN ({parent_ids_sql}))"
        )
    queries = (
        f"SELECT '{table}', '{rule}', {expr} FROM {table}"
        for rule, expr in rules.items()
    )
    return "\nUNION ALL ".join(queries)


CHECK_CONSTRAINTS_SQL = f"""
SELECT table_name, rule, if(rule IN ('parent_null', 'uts_null'), 'warning', 'error') AS severity,
       violations
FROM ({_audit_sql("artists", ["name"])}
      UNION ALL {_audit_sql("tracks", ["artist_id", "name"], "artists")}
      UNION ALL {_audit_sql("scrobbles", ["track_id", "uts"], "tracks")}
     ) AS audit(table_name, rule, violations)
"""
