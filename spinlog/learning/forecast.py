"""Forecast each track's plays in a four-week chart period."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from spinlog.functions.clock import DAY, WEEK, TimeRange
from spinlog.functions.periods import chart_periods
from spinlog.history import History
from spinlog.learning.evaluation import FitResult, evaluate_losses
from spinlog.operators.catalog import track_attributes
from spinlog.sources.scratch import materialize

LOOKBACK_WEEKS = (1, 2, 4, 8, 16, 52)


def forecast_track_plays(history: History, as_of: datetime) -> FitResult:
    """Forecast track plays for the four weeks ending at `as_of`, using only earlier plays.

    Trains a linear regression on log counts for the previous period, whose labels are already
    known. Set `as_of` four weeks ahead to forecast future plays; `actual_plays` is then 0.

    The metric is the mean squared error of ln(1 + plays). The baseline repeats the previous period.
    """
    periods = chart_periods(as_of)["4w"]
    by_track = history.until(as_of).scrobbles.groupBy("track_id")
    examples = by_track.agg(
        _features_before(periods.previous.first).alias("earlier_features"),
        count_if(periods.previous.holds()).alias("prev_plays"),
        _features_before(periods.current.first).alias("features"),
        count_if(periods.current.holds()).alias("actual_plays"),
    )
    examples = examples.join(track_attributes(history).select("track_id"), "track_id")
    examples = materialize(examples.filter(isnotnull("features")))

    train_df = examples.filter(isnotnull("earlier_features")).select(
        array_to_vector(F.col("earlier_features")).alias("features"),
        log1p("prev_plays").alias("label"),
    )
    if train_df.isEmpty():
        scored = examples.withColumn("prediction", log1p("prev_plays"))
    else:
        model = LinearRegression(solver="normal", regParam=1e-4).fit(train_df)
        feature_vector = array_to_vector(F.col("features"))
        scored = model.transform(examples.withColumn("features", feature_vector))

    predicted_plays = expm1(greatest("prediction", lit(0.0))).alias("predicted_plays")
    predictions = scored.select(
        "track_id", "prev_plays", "actual_plays", predicted_plays
    )
    prediction_cols = ("predicted_plays", "prev_plays")
    losses = ((log1p(col) - log1p("actual_plays")) ** 2 for col in prediction_cols)
    return FitResult(
        predictions, evaluate_losses("Play forecast", predictions, *losses)
    )


def _features_before(cutoff: int) -> Column:
    """Build play count, age and recency features as of `cutoff`; null without earlier plays."""
    is_before = F.col("uts") < cutoff
    windows = [TimeRange(cutoff - weeks * WEEK, cutoff - 1) for weeks in LOOKBACK_WEEKS]
    counts = [*(count_if(window.holds()) for window in windows), count_if(is_before)]
    play_ts = when(is_before, F.col("uts"))
    days_since = [
        (cutoff - ts.cast("double")) / DAY for ts in (F.min(play_ts), F.max(play_ts))
    ]
    features = map(log1p, [*counts, *days_since])
    return when(count_if(is_before) > 0, array(*features))
