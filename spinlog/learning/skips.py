"""Predict whether a playback will be skipped, using features available when it starts."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, unix_seconds

from spinlog.functions.periods import epoch_seconds
from spinlog.learning.evaluation import FitResult, evaluate_losses
from spinlog.operators.exports import timestamped_playbacks
from spinlog.operators.joins import lookup_join
from spinlog.sources.scratch import materialize

# The timestamp is excluded to avoid target leakage: it is the end time, which a skip affects.
CONTEXT_FEATURES = ["reason_start", "shuffle", "platform", "offline", "incognito_mode"]

NUM_HASHED_FEATURES = 2**14


def predict_skips(files: DataFrame, train_before: datetime) -> FitResult:
    """Train on exported playbacks before `train_before` and predict `skip_probability` for the rest.

    The model is a logistic regression. Playbacks are first aggregated by features and label, so
    each training iteration scans only a few weighted rows regardless of input size.

    The metric is the Brier score. The baseline is the skip rate for the record's `reason_start`.
    """
    playbacks = timestamped_playbacks(
        files.dropDuplicates(["file_id"]), ["ts", "skipped", *CONTEXT_FEATURES]
    )
    is_training = unix_seconds("ts") < epoch_seconds(train_before)
    playbacks = materialize(playbacks.filter(isnotnull("skipped")).drop("username"))
    label = F.col("skipped").cast("double")
    train_df = playbacks.filter(is_training)
    test_df = playbacks.filter(~is_training)
    weighted_df = materialize(
        train_df.groupBy(*CONTEXT_FEATURES, label.alias("label")).count()
    )

    skip_rate = F.sum(F.col("label") * F.col("count")) / F.sum("count")
    n_train, overall_rate = weighted_df.agg(
        F.sum("count"), coalesce(skip_rate, lit(0.5))
    ).first()
    if n_train and 0 < overall_rate < 1:
        scored = _build_pipeline(n_train).fit(weighted_df).transform(test_df)
        scored = scored.withColumn(
            "skip_probability", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = test_df.withColumn("skip_probability", lit(overall_rate))

    baseline_rates = weighted_df.groupBy("reason_start").agg(skip_rate.alias("rate"))
    eval_df = lookup_join(
        scored, baseline_rates, "reason_start", "left", spread_by="file_id"
    )
    prediction_cols = (F.col("skip_probability"), coalesce("rate", lit(overall_rate)))
    errors = evaluate_losses(
        "Skips", eval_df, *((col - label) ** 2 for col in prediction_cols)
    )
    return FitResult(
        scored.select("file_id", "pos", "skipped", "skip_probability"), errors
    )


def _build_pipeline(n_train: int) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=CONTEXT_FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    # The L2 penalty is a standard normal prior on each coefficient, so it weakens with more data.
    regression = LogisticRegression(
        weightCol="count", regParam=1 / n_train, standardization=False, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression])
