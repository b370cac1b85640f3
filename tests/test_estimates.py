"""Test that sketches meet their error bounds and models beat their baselines on holdout data."""

import json
import math
from collections import defaultdict
from datetime import datetime
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import expr

from spinlog import History
from spinlog.learning.durations import impute_durations
from spinlog.learning.forecast import forecast_track_plays
from spinlog.learning.hour_clusters import cluster_hour_profiles
from spinlog.learning.skips import predict_skips
from spinlog.operators.exports import timestamped_playbacks
from spinlog.queries import estimates
from spinlog.queries.common import AS_OF
from spinlog.queries.sql_parts import PLAYS_CTE
from spinlog.sources.data_folder import read_history, read_table
from tests.support import (
    assert_matches_sql,
    export_file,
    local,
    playback,
    plays,
    rows,
    run_sql,
    track,
    utc,
)

NEW_YEAR = datetime(2025, 1, 1)


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def track_plays_by_year(data_dir):
    query = f"""
        WITH {PLAYS_CTE} SELECT year(day), track_id, count(*) FROM plays
        WHERE uts > 0 AND track_id IS NOT NULL GROUP BY ALL
    """
    counts_by_year = defaultdict(dict)
    for year, track_id, count in rows(run_sql(data_dir, query)):
        counts_by_year[year][track_id] = count
    return counts_by_year


@pytest.fixture
def several_merges(configure, monkeypatch):
    configure("spark.sql.files.maxPartitionBytes", "1m")
    monkeypatch.setattr("spinlog.operators.sketches.TASKS_PER_MERGE", 1)


def test_approx_distinct_counts_are_within_five_percent(
    spark, data_dir, several_merges
):
    query = f"""
        WITH {PLAYS_CTE}
        SELECT period, count(*), count(DISTINCT artist_id), count(DISTINCT track_id)
        FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
              FROM plays WHERE artist IS NOT NULL AND uts IS NOT NULL) GROUP BY period
    """
    approx_rows = rows(estimates.approx_active_catalog(spark, data_dir))
    for estimate, exact in zip(
        approx_rows, rows(run_sql(data_dir, query)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_heavy_hitters_have_full_recall_and_bounded_error(
    spark, data_dir, several_merges
):
    counts_by_year = track_plays_by_year(data_dir)
    totals = {year: sum(counts.values()) for year, counts in counts_by_year.items()}
    actual = rows(estimates.approx_heavy_tracks(spark, data_dir))
    for year, track_id, year_plays, estimate in actual:
        assert year_plays == totals[year]
        assert counts_by_year[year][track_id] >= 0.002 * year_plays
        assert abs(estimate - counts_by_year[year][track_id]) <= 0.001 * year_plays
    heavy_hitters = {
        (y, t)
        for y in counts_by_year
        for t, n in counts_by_year[y].items()
        if n > 0.003 * totals[y]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    counts_by_year = track_plays_by_year(data_dir)
    quantiles = rows(estimates.approx_play_count_quantiles(spark, data_dir))
    assert [row[:2] for row in quantiles] == [
        (y, p) for y in sorted(counts_by_year) for p in (50, 75, 90, 99)
    ]
    for year, percentile, played_tracks, quantile in quantiles:
        counts = list(counts_by_year[year].values())
        assert played_tracks == len(counts) and quantile in counts
        assert (
            sum(n < quantile for n in counts)
            <= (percentile + 1) / 100 * len(counts) + 1
        )
        assert (
            sum(n <= quantile for n in counts)
            >= (percentile - 1) / 100 * len(counts) - 1
        )


def test_duration_imputation_beats_artist_median_baseline(spark, medium_dir):
    tracks_df = read_table(spark, medium_dir, "tracks")
    artist_by_track = {}
    train_durations = defaultdict(list)
    for track_id, artist_id, duration_ms in rows(
        tracks_df, "id", "artist_id", "duration_ms"
    ):
        artist_by_track[track_id] = artist_id
        if (duration_ms or 0) > 0 and track_id % 5:
            train_durations[artist_id].append(duration_ms)
    global_median = median(
        ms for durations in train_durations.values() for ms in durations
    )
    medians = {
        artist: median(durations) for artist, durations in train_durations.items()
    } | {None: global_median}

    fit = impute_durations(tracks_df)
    holdout = rows(fit.predictions.filter("role = 'holdout'").drop("role"))
    model_error = fmean(
        abs(math.log(predicted / actual)) for _, actual, predicted in holdout
    )
    baseline_error = fmean(
        abs(math.log(medians.get(artist_by_track[i], global_median) / ms))
        for i, ms, _ in holdout
    )
    assert model_error < 0.95 * baseline_error
    assert fit.errors == (
        len(holdout),
        pytest.approx(model_error),
        pytest.approx(baseline_error, rel=0.02),
    )


def test_holdout_durations_do_not_leak_into_predictions(spark, odd_dir, as_if_large):
    tracks_df = read_table(spark, odd_dir, "tracks")
    perturbed_df = tracks_df.withColumn(
        "duration_ms", expr("duration_ms * if(id % 5 = 0, 9, 1)")
    )
    predictions_df = impute_durations(tracks_df).predictions
    query = """
        SELECT id, if(duration_ms > 0, 'holdout', 'missing') AS role, duration_ms FROM tracks
        WHERE coalesce(duration_ms, 0) = 0 OR (duration_ms > 0 AND id % 5 = 0)
    """
    assert_matches_sql(predictions_df.drop("predicted_ms"), odd_dir, query)
    predictions = rows(predictions_df, "id", "predicted_ms")
    assert all(0 < predicted_ms < math.inf for _, predicted_ms in predictions)
    assert (
        rows(impute_durations(perturbed_df).predictions, "id", "predicted_ms")
        == predictions
    )


def test_imputed_durations_are_null_without_training_data(table_of):
    fit = impute_durations(table_of("tracks", [track(1), track(5, duration_ms=9)]))
    assert rows(fit.predictions) == [
        (1, "missing", None, None),
        (5, "holdout", 9, None),
    ]


def test_forecast_beats_previous_period_baseline(spark, medium_dir):
    fit = forecast_track_plays(read_history(spark, medium_dir), AS_OF)
    previous, actual, predicted = np.log1p(rows(fit.predictions.drop("track_id"))).T
    model_error = np.mean((predicted - actual) ** 2)
    baseline_error = np.mean((previous - actual) ** 2)
    assert model_error < 0.8 * baseline_error
    assert fit.errors == pytest.approx((len(actual), model_error, baseline_error))


def test_forecast_period_does_not_leak_into_predictions(spark, odd_dir):
    history = read_history(spark, odd_dir)
    cutoff = utc("2025-08-03 12:00")
    predictions_df = forecast_track_plays(history, AS_OF).predictions
    query = f"""
        SELECT track_id, count(*) FILTER (uts - {cutoff} BETWEEN -28 * 86400 AND -1) AS prev_plays,
               count(*) FILTER (uts - {cutoff} BETWEEN 0 AND 28 * 86400) AS actual_plays
        FROM scrobbles WHERE track_id IN (SELECT id FROM tracks)
        GROUP BY track_id HAVING min(uts) < {cutoff}
    """
    assert_matches_sql(predictions_df.drop("predicted_plays"), odd_dir, query)
    train_history = History(
        history.artists, history.tracks, history.scrobbles.filter(f"uts < {cutoff}")
    )
    expected = dict(
        rows(
            forecast_track_plays(train_history, AS_OF).predictions,
            "track_id",
            "predicted_plays",
        )
    )
    assert all(0 <= prediction < math.inf for prediction in expected.values())
    assert dict(rows(predictions_df, "track_id", "predicted_plays")) == pytest.approx(
        expected
    )


def test_forecast_falls_back_to_previous_period_with_insufficient_history(history_of):
    history = history_of(
        tracks=[track(1)], scrobbles=plays(*[(1, utc("2025-07-20"))] * 3)
    )
    assert rows(forecast_track_plays(history, AS_OF).predictions) == [
        (1, 3, 0, pytest.approx(3))
    ]


def test_artists_are_assigned_to_nearest_centroid(spark, data_dir):
    query = f"""
        WITH {PLAYS_CTE} SELECT artist, list(hour(ts_local)) FROM plays
        WHERE uts > 0 AND artist IS NOT NULL GROUP BY artist HAVING count(*) >= 50
    """
    histograms = {
        name: np.bincount(h, minlength=24) for name, h in rows(run_sql(data_dir, query))
    }
    actual = rows(estimates.cluster_hour_profiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (name, n.sum(), n.argmax()) for name, n in histograms.items()
    ]

    shares = np.array([counts / counts.sum() for counts in histograms.values()])
    labels = np.array([row[3] for row in actual])
    clusters = range(min(4, len(shares)))
    assert set(labels) == set(clusters)
    centroids = np.array(
        [shares[labels == cluster].mean(axis=0) for cluster in clusters]
    )
    nearest = np.linalg.norm(shares[:, None] - centroids, axis=2).argmin(axis=1)
    assert np.mean(nearest != labels) <= 0.05


@pytest.mark.parametrize("profiles", [1, 4])
def test_rare_profile_gets_own_cluster_among_duplicate_profiles(history_of, profiles):
    hours = [0] * 200 + list(range(1, profiles))
    history = history_of(
        artists=[(n, f"Artist {n}") for n in range(len(hours))],
        tracks=[track(n, n) for n in range(len(hours))],
        scrobbles=plays(
            *((n, local("2024-01-01") + hour * 3_600) for n, hour in enumerate(hours))
        ),
    )
    clusters = set(
        rows(cluster_hour_profiles(history, min_plays=1), "cluster", "peak_hour")
    )
    assert sorted(cluster for cluster, _ in clusters) == list(range(profiles))


def test_skip_model_beats_start_reason_baseline(spark, large_dir):
    fit = predict_skips(read_table(spark, large_dir, "export_files"), NEW_YEAR)
    predictions = rows(fit.predictions, "skipped", "skip_probability")
    assert fit.errors.tested == len(predictions) > 1_000
    assert fit.errors.model == pytest.approx(
        fmean((p - skipped) ** 2 for skipped, p in predictions)
    )

    files_df = read_table(spark, large_dir, "export_files").distinct()
    playbacks_df = timestamped_playbacks(files_df).dropna(subset="skipped")
    train_labels, test_rows = defaultdict(list), []
    for ended_at, reason, skipped in rows(
        playbacks_df, "ts", "reason_start", "skipped"
    ):
        if ended_at < NEW_YEAR:
            train_labels[reason].append(skipped)
        else:
            test_rows.append((reason, skipped))
    base_rate = fmean(skipped for labels in train_labels.values() for skipped in labels)
    rates = {
        reason: fmean(labels)
        for reason, labels in train_labels.items()
        if reason is not None
    }
    baseline_error = fmean(
        (rates.get(reason, base_rate) - skipped) ** 2 for reason, skipped in test_rows
    )
    assert fit.errors.baseline == pytest.approx(baseline_error)
    assert fit.errors.model < 0.98 * baseline_error


def test_playback_outcomes_do_not_leak_into_skip_predictions(spark, odd_dir, table_of):
    def perturb_outcomes(file_id, listener, _name, body):
        try:
            records = json.loads(body or "")
        except ValueError:
            return export_file(file_id, body, listener)
        for record in records if isinstance(records, list) else []:
            if isinstance(record, dict) and (record["ts"] or "") > "2025":
                skipped = None if record["skipped"] is None else not record["skipped"]
                record |= {"skipped": skipped, "ms_played": 1, "reason_end": "other"}
        return export_file(file_id, json.dumps(records), listener)

    files_df = read_table(spark, odd_dir, "export_files")
    perturbed_df = table_of(
        "export_files", [perturb_outcomes(*file) for file in rows(files_df)]
    )
    original, perturbed = (
        rows(predict_skips(df, NEW_YEAR).predictions) for df in (files_df, perturbed_df)
    )
    assert len({row[:2] for row in original}) == len(original) > 100
    assert all(0 < row[3] < 1 for row in original)
    assert perturbed == [
        (f, pos, not skipped, pytest.approx(p)) for f, pos, skipped, p in original
    ]


@pytest.mark.parametrize(
    ("earlier", "probability"), [([], 0.5), ([True], 1.0), ([False], 0.0)]
)
def test_skip_model_falls_back_to_base_rate_with_insufficient_data(
    table_of, earlier, probability
):
    records = [playback("North", "Tide", utc("2025-01-01"), 5, skipped=False)]
    records += [
        playback("North", "Tide", utc("2024-12-31"), 5, skipped=s) for s in earlier
    ]
    fit = predict_skips(table_of("export_files", [export_file(1, records)]), NEW_YEAR)
    assert rows(fit.predictions) == [(1, 0, False, probability)]
