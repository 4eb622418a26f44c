"""Rankings and totals for business reporting. Facts are aggregated before any join, and ties are broken by key."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from signalmill.frames import union_all
from signalmill.operators.skew import join_totals


def daily_event_totals(fact: DataFrame, days: int = 30) -> DataFrame:
    """Return event totals for the latest ``days`` dates that have events. Missing dates are not filled."""
    totals = fact.groupBy("event_date").agg(F.sum("events_count").alias("total_events"))
    return totals.orderBy(desc("event_date")).limit(days)


def with_total_score(users: DataFrame, fact: DataFrame) -> DataFrame:
    """Add the all-time ``total_score`` to the user dimension, dropping users without fact rows."""
    return users.join(
        fact.groupBy("user_id").agg(F.sum("engagement_score").alias("total_score")),
        "user_id",
    )


def top_users_by_score(users: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the users with the highest ``total_score``. Suppression does not apply, so bots are included."""
    scored_users = users.dropna(subset="total_score").select(
        "user_id", "user_login", "total_score"
    )
    return scored_users.orderBy(desc("total_score"), "user_id").limit(top_n)


def top_repos_by_events(
    fact: DataFrame, repos: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the repository names with the most events. A renamed repository counts in full under each name."""
    return (
        fact.groupBy("repo_id")
        .agg(F.sum("events_count").alias("events"))
        .join(repos, "repo_id")
        .groupBy("repo_source")
        .agg(F.sum("events").alias("total_events"))
        .orderBy(desc("total_events"), "repo_source")
        .limit(top_n)
    )


def top_users_per_repo(fact: DataFrame, users: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each repository's highest-scoring users and their share of its score.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``top_n``
    users for a popular repository.
    """
    scores = (
        fact.groupBy("repo_id", "user_id")
        .agg(F.sum("engagement_score").alias("total_score"))
        .filter("total_score > 0")
    )
    repo_scores = scores.groupBy("repo_id").agg(
        F.sum("total_score").alias("repo_score")
    )
    rank_window = Window.partitionBy("repo_id").orderBy(desc("total_score"), "user_id")
    top_users = scores.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    score_share = (col("total_score") / col("repo_score")).alias("score_share")
    with_logins = join_totals(
        top_users.join(repo_scores, "repo_id"),
        users.select("user_id", "user_login"),
        "user_id",
    )
    return with_logins.select(
        "repo_id", "place", "user_id", "user_login", "total_score", score_share
    )


def compute_table_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, distinct user count, total score, latest load time and build timestamp.

    A statistic is null if the table has no corresponding column.
    """

    def summarise_table(table_name: str, df: DataFrame) -> DataFrame:
        def build_agg(template: str, data_type: str, *candidate_cols: str) -> str:
            agg_exprs = [
                template.format(column)
                for column in candidate_cols
                if column in df.columns
            ]
            return f"CAST({agg_exprs[0] if agg_exprs else 'NULL'} AS {data_type})"

        return df.selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            build_agg("count(DISTINCT {})", "bigint", "user_id") + " AS distinct_users",
            build_agg(
                "sum({})",
                "bigint",
                "action_weight",
                "engagement_score",
                "score_last_n_days",
            )
            + " AS total_score",
            build_agg("max({})", "timestamp", "loaded_at") + " AS latest_loaded_at",
            build_agg("max({})", "timestamp", "transformed_at", "audience_generated_at")
            + " AS stamped_at",
        )

    return union_all(
        summarise_table(table_name, df) for table_name, df in tables.items()
    )
