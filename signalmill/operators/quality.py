"""Declarative data quality checks and their violations.

Keys are aggregated in their native types, and only violations are cast to strings and labelled. No check
needs a join, and hot keys are partially aggregated map-side.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr, isnull

from signalmill.frames import create_literal_df, union_all
from signalmill.operators.marts import FACT_KEY, FACT_MEASURES

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    name: ClassVar[str] = "not_null"
    table: str
    column: str


@dataclass(frozen=True)
class Unique:
    """Check that non-null values are unique. For a composite key given in ``parts``, ``column`` is only a label."""

    name: ClassVar[str] = "unique"
    table: str
    column: str
    parts: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    """Check that every non-null value exists in the parent table, by default in the column of the same name."""

    name: ClassVar[str] = "relationships"
    table: str
    column: str
    parent: str
    parent_column: str | None = None


Check = NotNull | Unique | Relationship


def _not_null_checks(table: str, *columns: str) -> list[Check]:
    return [NotNull(table, column) for column in columns]


def _primary_key_checks(table: str, key_col: str, *required_cols: str) -> list[Check]:
    return [Unique(table, key_col), *_not_null_checks(table, key_col, *required_cols)]


DECLARED_CHECKS: tuple[Check, ...] = (
    *_primary_key_checks("raw_events", "event_id", "payload"),
    *_not_null_checks("seed_suppressed_users", "user_id"),
    *_primary_key_checks(
        "stg_raw_events",
        "event_id",
        "event_ts",
        "user_id",
        "user_login",
        "repo_id",
        "repo_source",
    ),
    *_not_null_checks(
        "stg_raw_events", "event_type", "payload", "ingested_file", "loaded_at"
    ),
    *_not_null_checks(
        "int_events_enriched", "event_date", "is_meaningful_action", "action_weight"
    ),
    *_primary_key_checks(
        "dim_users", "user_id", "user_login", "first_event_ts", "last_event_ts"
    ),
    *_primary_key_checks("dim_repos", "repo_id", "repo_source"),
    *_primary_key_checks(
        "dim_event_types", "event_type", "is_meaningful_action", "action_weight"
    ),
    Unique("fct_user_repo_engagement", "grain", tuple(FACT_KEY)),
    *_not_null_checks("fct_user_repo_engagement", *FACT_KEY, *FACT_MEASURES),
    Relationship("fct_user_repo_engagement", "user_id", "dim_users"),
    Relationship("fct_user_repo_engagement", "repo_id", "dim_repos"),
    Relationship("fct_user_repo_engagement", "event_type", "dim_event_types"),
    *_primary_key_checks("aud_high_intent_users", "user_id"),
    *_not_null_checks(
        "aud_high_intent_users",
        "events_last_n_days",
        "meaningful_actions_last_n_days",
        "score_last_n_days",
    ),
    *_primary_key_checks(
        "aud_newly_engaged_users",
        "user_id",
        "user_login",
        "first_event_ts",
        "first_meaningful_event_ts",
    ),
    *_not_null_checks(
        "aud_newly_engaged_users", "last_event_ts", "audience_generated_at"
    ),
)

# Non-blocking checks: violations matter when joining on these columns, but do not fail a build.
ADVISORY_CHECKS: tuple[Check, ...] = (
    Unique("stg_raw_events", "event_id"),
    Unique("dim_users", "user_id"),
    Unique("dim_users", "user_login"),
    Unique("dim_repos", "repo_id"),
    Unique("dim_repos", "repo_source"),
    Unique("seed_suppressed_users", "user_id"),
    Unique("file_ledger", "path"),
    *(check for check in DECLARED_CHECKS if isinstance(check, Relationship)),
    Relationship("seed_suppressed_users", "user_id", "dim_users"),
    Relationship("raw_events", "ingested_file", "file_ledger", "path"),
)

# The first of these columns present in a table identifies its rows in violation reports.
_ROW_KEYS = ("event_id", "user_id", "repo_id", "event_type", "path")


def _label_violations(
    violations: DataFrame, check: Check, key_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Format each violating key, single or composite, as a string labelled with the check's table and column."""
    key_parts = [f"CAST({column} AS STRING)" for column in key_cols]
    key_expr = (
        key_parts[0]
        if len(key_parts) == 1
        else f"to_json(array({', '.join(key_parts)}))"
    )
    return violations.selectExpr(
        f"'{check.table}' AS table_name",
        f"'{check.column}' AS column_name",
        f"{key_expr} AS key_value",
        count_col,
    )


def null_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Count the failing rows per not-null check and ``row_key``."""
    columns_by_table: dict[str, list[str]] = {}
    for check in checks:
        if isinstance(check, NotNull):
            columns_by_table.setdefault(check.table, []).append(check.column)

    def find_nulls(table: str, columns: list[str]) -> DataFrame:
        df = tables[table]
        row_key = next((column for column in _ROW_KEYS if column in df.columns), "NULL")
        null_columns = ", ".join(
            f"if({column} IS NULL, '{column}', NULL)" for column in columns
        )
        return df.filter(
            " OR ".join(f"{column} IS NULL" for column in columns)
        ).selectExpr(
            f"'{table}' AS table_name",
            f"explode(array_compact(array({null_columns}))) AS column_name",
            f"coalesce(CAST({row_key} AS STRING), 'null') AS row_key",
        )

    violations = union_all(
        find_nulls(table, columns) for table, columns in columns_by_table.items()
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("failures"))


def observe_null_counts(
    action: Callable[[DataFrame], None], df: DataFrame, checks: Sequence[NotNull]
) -> dict[Check, int]:
    """Run ``action`` on ``df`` and count the failures of its not-null ``checks`` in the same pass.

    ``action`` must trigger one Spark action that reads every row once. Spark 4.1 cannot serialise the session
    afterwards, so a regression model fitted in it must drop its training summary, or be saved and reloaded, to predict.
    """
    observation = Observation()
    action(
        df.observe(
            observation,
            *(count_if(isnull(check.column)).alias(check.column) for check in checks),
        )
    )
    return {check: observation.get[check.column] for check in checks}


def repeated_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each duplicate ``key_value`` and its ``row_count``, per uniqueness check."""

    def find_duplicates(check: Unique) -> DataFrame:
        key_cols = list(check.parts or [check.column])
        counts = (
            tables[check.table]
            .dropna(subset=key_cols)
            .groupBy(key_cols)
            .agg(count("*").alias("row_count"))
        )
        return _label_violations(
            counts.filter("row_count > 1"), check, key_cols, "row_count"
        )

    return union_all(
        find_duplicates(check) for check in checks if isinstance(check, Unique)
    )


def orphan_values(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return each ``key_value`` missing from the parent table and its ``orphan_rows`` count, per relationship check."""

    def find_orphans(check: Relationship) -> DataFrame:
        child_keys = tables[check.table].selectExpr(
            f"{check.column} AS value", "false AS is_parent"
        )
        parent_keys = tables[check.parent].selectExpr(
            f"{check.parent_column or check.column} AS value", "true AS is_parent"
        )
        grouped_keys = child_keys.union(parent_keys).dropna().groupBy("value")
        counts = grouped_keys.agg(
            count("*").alias("orphan_rows"), bool_or("is_parent").alias("has_parent")
        )
        return _label_violations(
            counts.filter("NOT has_parent"), check, ["value"], "orphan_rows"
        )

    return union_all(
        find_orphans(check) for check in checks if isinstance(check, Relationship)
    )


def quality_report(
    tables: Tables,
    checks: Sequence[Check] = DECLARED_CHECKS,
    precomputed_counts: Mapping[Check, int] | None = None,
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``.

    Uniqueness checks count duplicated values; the other two check types count rows. Checks already in
    ``precomputed_counts``, such as those from :func:`observe_null_counts`, do not rescan their table.
    """
    spark, precomputed_counts = (
        next(iter(tables.values())).sparkSession,
        precomputed_counts or {},
    )
    base_rows = [
        (check.table, check.name, check.column, precomputed_counts.get(check, 0))
        for check in checks
    ]
    pending_checks = [check for check in checks if check not in precomputed_counts]
    counts = [
        create_literal_df(
            spark,
            base_rows,
            "table_name string, check_name string, column_name string, failures long",
        )
    ]
    evaluators = (
        (NotNull, null_values, "failures"),
        (Unique, repeated_values, "1"),
        (Relationship, orphan_values, "orphan_rows"),
    )
    for check_type, find_violations, failures_expr in evaluators:
        if any(isinstance(check, check_type) for check in pending_checks):
            labels = ["table_name", f"'{check_type.name}' AS check_name", "column_name"]
            counts.append(
                find_violations(tables, pending_checks).selectExpr(
                    *labels, f"{failures_expr} AS failures"
                )
            )
    return (
        union_all(counts)
        .groupBy("table_name", "check_name", "column_name")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", expr("if(failures = 0, 'pass', 'fail')"))
    )
