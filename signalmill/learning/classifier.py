"""Logistic regression helpers shared by the user-level prediction models."""

from collections.abc import Sequence
from itertools import count

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from signalmill.folders import Folder
from signalmill.frames import create_literal_df

# Minimum number of examples per class. With fewer, the model would mostly fit noise.
MIN_EXAMPLES = 5


def feature_vector(feature_exprs: Sequence[str]) -> Column:
    """Assemble SQL expressions into the ``features`` vector column, replacing nulls with 0."""
    values = ", ".join(
        f"coalesce(CAST({expr} AS DOUBLE), 0D)" for expr in feature_exprs
    )
    return array_to_vector(F.expr(f"array({values})")).alias("features")


def fit_classifier(
    df: DataFrame,
    label_col: str,
    num_features: int,
    regularization: float,
    min_examples: int = MIN_EXAMPLES,
) -> LogisticRegressionModel:
    """Fit an L2-regularized logistic regression of the boolean ``label_col`` on a vector of ``num_features`` features.

    If either class has fewer than ``min_examples`` rows, fit an intercept-only model to the smoothed positive rate.
    """
    positives, total = df.agg(count_if(label_col), F.count("*")).first()
    train_df = df.select(
        "features",
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    if min(positives, total - positives) < max(min_examples, 1):
        smoothed_counts = create_literal_df(
            df.sparkSession,
            [(1, positives + 1), (0, total - positives + 1)],
            "label double, weight double",
        )
        train_df = smoothed_counts.select("*", feature_vector(["0"] * num_features))
    model = LogisticRegression(
        regParam=regularization, weightCol="weight", maxIter=50, tol=1e-4
    ).fit(train_df)
    # Drop the training summary: it serializes the session into every task, which fails once metrics have been observed.
    model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def save_classifier(classifier: LogisticRegressionModel, folder: Folder) -> str:
    """Save the model in ``folder`` under the next available version number and return its location."""
    location = folder.child(
        f"v{next(version for version in count(1) if not folder.has(f'v{version}'))}"
    )
    classifier.save(location)
    return location


def with_probability(
    df: DataFrame, classifier: LogisticRegressionModel, output_col: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    return classifier.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
