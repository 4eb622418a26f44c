"""Propensity model for meaningful user engagement in the days after a scoring date."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, explode, expr, lit

from signalmill.folders import Folder
from signalmill.learning.classifier import (
    MIN_EXAMPLES,
    feature_vector,
    fit_classifier,
    save_classifier,
    with_probability,
)
from signalmill.operators.marts import sum_measures
from signalmill.scratch import materialize

# Per-user aggregates over active days before a cutoff; ``age`` is the number of days before that cutoff.
# Exponential time decay keeps the features comparable across cutoffs with different amounts of history.
_FEATURES = (
    *(
        f"log1p(sum(if(meaningful_events_count > 0, exp(-age / {days}), 0)))"
        for days in (7, 28)
    ),
    *(f"log1p(sum(engagement_score * exp(-age / {days})))" for days in (7, 28)),
    "log1p(sum(events_count * exp(-age / 14)))",
    "log(min(age))",
    "log(least(max(age), 42))",
    "sum(if(age > 0, meaningful_events_count, 0)) / (sum(if(age > 0, events_count, 0)) + 1)",
)


def _build_examples(
    fact: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Build one example per cutoff and previously seen user, with pre-cutoff features and a label over the horizon."""
    return (
        sum_measures(fact, "user_id", "event_date")
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("days_after", datediff("event_date", "cutoff"))
        .withColumn("age", expr("if(days_after < 0, -days_after, NULL)"))
        .groupBy("user_id", "cutoff")
        .agg(
            feature_vector(_FEATURES),
            count("age").alias("known_days"),
            expr(
                f"sum(if(age <= {horizon_days}, engagement_score, 0)) AS recent_score"
            ),
            expr(
                f"bool_or(days_after BETWEEN 0 AND {horizon_days - 1} AND meaningful_events_count > 0) AS engaged"
            ),
        )
        .filter("known_days > 0")
    )


def engagement_propensity(
    fact: DataFrame,
    scoring_date: date,
    model_path: str,
    horizon_days: int = 14,
    min_examples: int = MIN_EXAMPLES,
) -> DataFrame:
    """Score every user seen before ``scoring_date`` with the ``probability`` of engaging within the horizon.

    The model is trained on a cutoff one horizon earlier, so data on or after the scoring date cannot leak
    into it. It is saved to ``model_path`` and reloaded for scoring. ``engaged`` is the observed label, to the
    extent that the fact table covers the horizon, and ``recent_score`` is the heuristic baseline.
    """
    training_date = scoring_date - timedelta(days=horizon_days)
    examples = materialize(
        _build_examples(fact, [training_date, scoring_date], horizon_days)
    )
    training = examples.filter(col("cutoff") == training_date)
    model = fit_classifier(
        training,
        "engaged",
        len(_FEATURES),
        regularization=0.003,
        min_examples=min_examples,
    )
    loaded_model = LogisticRegressionModel.load(
        save_classifier(model, Folder(fact.sparkSession, model_path))
    )
    scored = with_probability(
        examples.filter(col("cutoff") == scoring_date), loaded_model, "probability"
    )
    return scored.select("user_id", "recent_score", "probability", "engaged")
