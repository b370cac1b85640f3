"""Evaluate model predictions on holdout data."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count

log = logging.getLogger(__name__)


class EvaluationMetrics(NamedTuple):
    """Mean losses of a model and its naive baseline; None if the holdout set is empty."""

    tested: int
    model: float | None
    baseline: float | None


class FitResult(NamedTuple):
    predictions: DataFrame
    errors: EvaluationMetrics


def evaluate_losses(
    name: str, holdout_df: DataFrame, model_loss: Column, baseline_loss: Column
) -> EvaluationMetrics:
    """Compute and log the mean model and baseline losses on the holdout set."""
    metrics = EvaluationMetrics(
        *holdout_df.agg(count("*"), avg(model_loss), avg(baseline_loss)).first()
    )
    log.info(
        "%s on %d held-out rows: model error %s, baseline error %s", name, *metrics
    )
    return metrics
