"""Bot detection, using the automation accounts on the suppression list as positive labels."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod

from signalmill.frames import union_all
from signalmill.functions.utc import hour_of_day
from signalmill.learning.classifier import (
    feature_vector,
    fit_classifier,
    with_probability,
)
from signalmill.operators.marts import FACT_KEY
from signalmill.scratch import materialize
from signalmill.session import run_concurrently
from signalmill.settings import ACTION_WEIGHTS

_EVENT_TYPES = (*ACTION_WEIGHTS, "DELETEEVENT", "FORKEVENT", "PULLREQUESTREVIEWEVENT")

# Per-event features: one-hot event type, plus a weekend flag and cyclical hour encoding to capture human schedules.
_EVENT_FEATURES = (
    *(f"CAST(event_type = '{event_type}' AS INT)" for event_type in _EVENT_TYPES),
    "CAST(weekday(event_date) >= 5 AS INT)",
    "sin(clock_angle)",
    "cos(clock_angle)",
)

# A per-user feature mean is more reliable with more events, so weight it by sample size, up to a cap.
_SAMPLE_SIZE_WEIGHT = "sqrt(least(count(*), 100))"
_FEATURES = (
    *(f"avg({expr}) * {_SAMPLE_SIZE_WEIGHT}" for expr in _EVENT_FEATURES),
    _SAMPLE_SIZE_WEIGHT,
    "log(count(*))",
)


def automation_likelihood(
    events: DataFrame, suppression_list: DataFrame, folds: int = 5
) -> DataFrame:
    """Predict each user's ``likelihood`` of being an automation account, using only behavioural features.

    Predictions are out-of-fold: each user is scored by a model trained on the other folds. An unlisted
    bot is therefore never scored by a model that was trained on it as a negative example.
    """
    known_bots = (
        suppression_list.filter("lower(trim(reason)) = 'automation'")
        .selectExpr("user_id", "true AS listed")
        .distinct()
    )
    users = materialize(
        events.dropna(subset=FACT_KEY)
        .withColumn("clock_angle", F.expr(f"{hour_of_day('event_ts')} * pi() / 12"))
        .groupBy("user_id")
        .agg(count("*").alias("events"), feature_vector(_FEATURES))
        .join(known_bots, "user_id", "left")
        .fillna({"listed": False})
        .withColumn("fold", pmod("user_id", lit(folds)).cast("int"))
    )

    def score_fold(fold: int) -> DataFrame:
        classifier = fit_classifier(
            users.filter(col("fold") != fold),
            "listed",
            len(_FEATURES),
            regularization=0.002,
        )
        return with_probability(
            users.filter(col("fold") == fold), classifier, "likelihood"
        )

    scored = union_all(
        run_concurrently(
            events.sparkSession, [partial(score_fold, fold) for fold in range(folds)]
        )
    )
    return scored.select("user_id", "fold", "events", "listed", "likelihood")
