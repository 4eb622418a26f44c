"""Modelling job: build and validate the marts and audiences from the raw table and the suppression list."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from signalmill.frames import create_literal_df, union_all
from signalmill.operators import audiences, marts
from signalmill.operators.incremental import lookback_cutoff, filter_since_cutoff
from signalmill.operators.quality import (
    DECLARED_CHECKS,
    NotNull,
    Relationship,
    observe_null_counts,
    quality_report,
)
from signalmill.operators.staging import (
    STAGED_FIELDS,
    enrich_events,
    stage_events,
    with_staged_fields,
)
from signalmill.scratch import spool
from signalmill.session import configured, run_concurrently
from signalmill.settings import Settings
from signalmill.sources.tables import Table
from signalmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RAW = "raw_events"
SEED = "seed_suppressed_users"
STAGED = "stg_raw_events"
ENRICHED = "int_events_enriched"
FACT = "fct_user_repo_engagement"
HIGH_INTENT = "aud_high_intent_users"
NEWLY_ENGAGED = "aud_newly_engaged_users"
MARTS = ("dim_users", "dim_repos", "dim_event_types", FACT, HIGH_INTENT, NEWLY_ENGAGED)
ALL_TABLES = (RAW, SEED, STAGED, ENRICHED, *MARTS)

# Partition the fact table by date so that audience queries can prune partitions outside their window.
BY_DATE = ("event_date",)

_REPORT_SCHEMA = "table_name string, check_name string, column_name string, failures long, status string"

# Compressed JSON takes far longer to parse and write than to scan. Spark targets one task per core by default,
# so a single extra task would double the runtime while the other cores sit idle.
_SCAN_TASKS = "spark.sql.files.minPartitionNum"
_TASKS_PER_CORE = 8


@dataclass(frozen=True)
class Model:
    """A table definition: its name, its upstream tables, and the transformation that builds it."""

    name: str
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    is_incremental: bool = False
    partition_by: tuple[str, ...] = ()


def model_layers(suppressed: DataFrame, settings: Settings) -> list[list[Model]]:
    """Return the nine models as layers in dependency order. Models within a layer are independent."""

    def build_high_intent(
        fact: DataFrame, users: DataFrame, seed: DataFrame
    ) -> DataFrame:
        totals = audiences.user_window_totals(fact, settings)
        return audiences.high_intent_users(
            totals.join(users, "user_id"), seed, settings
        )

    return [
        [
            Model(SEED, (), lambda: suppressed),
            Model(STAGED, (RAW,), stage_events, is_incremental=True),
        ],
        [
            Model(
                ENRICHED,
                (STAGED,),
                partial(enrich_events, weights=settings.weights),
                is_incremental=True,
            )
        ],
        [
            Model("dim_users", (ENRICHED,), marts.dim_users),
            Model("dim_repos", (ENRICHED,), marts.dim_repos),
            Model("dim_event_types", (ENRICHED,), marts.dim_event_types),
            Model(
                FACT,
                (ENRICHED,),
                partial(marts.engagement_fact, as_of=settings.as_of),
                partition_by=BY_DATE,
            ),
        ],
        [
            Model(HIGH_INTENT, (FACT, "dim_users", SEED), build_high_intent),
            Model(
                NEWLY_ENGAGED,
                ("dim_users", SEED),
                partial(audiences.newly_engaged_users, settings=settings),
            ),
        ],
    ]


@dataclass(frozen=True)
class BuildResult:
    """Outcome of a modelling run: the stored ``tables``, their quality check ``results``, and ``skipped`` tables.

    ``errors`` maps each table whose write failed to its exception. Those and skipped tables keep their previous data.
    """

    tables: Mapping[str, DataFrame]
    results: Sequence[Row]
    skipped: Sequence[str]
    errors: Mapping[str, Exception]

    @property
    def failures(self) -> list[Row]:
        """The checks that failed."""
        return [result for result in self.results if result.failures]

    def summary(self) -> DataFrame:
        """Return each table's ``status`` and its counts of stored rows, distinct users and failed checks."""
        user_tables = {
            name
            for name, df in self.tables.items()
            if ("user_id", "bigint") in df.dtypes
        }
        failed = Counter(result.table_name for result in self.failures)
        unioned = union_all(
            df.selectExpr(
                f"'{name}' AS table_name",
                f"{'user_id' if name in user_tables else 'NULL'} AS user_id",
            )
            for name, df in self.tables.items()
        )
        counts = unioned.groupBy("table_name").agg(
            expr("count(*) AS n"), expr("count(DISTINCT user_id) AS users")
        )
        statuses = create_literal_df(
            unioned.sparkSession,
            [
                (
                    name,
                    "failed" if failed[name] else "passed",
                    failed[name],
                    name in user_tables,
                )
                for name in self.tables
            ]
            + [(name, "skipped", None, False) for name in self.skipped],
            "table_name string, status string, failed_checks long, has_users boolean",
        )
        return statuses.join(counts, "table_name", "left").selectExpr(
            "table_name",
            "status",
            "if(status = 'skipped', NULL, nvl(n, 0)) AS row_count",
            "if(has_users, nvl(users, 0), NULL) AS distinct_users",
            "failed_checks",
        )


class BuildFailed(Exception):
    """Raised when a table write fails or a gated build fails a check. ``build`` records what was published."""

    def __init__(self, build: BuildResult) -> None:
        checks = ", ".join(
            f"{row.table_name}.{row.column_name} {row.check_name}"
            for row in build.failures
        )
        tables, skipped = (
            ", ".join(names) or "none" for names in (build.errors, build.skipped)
        )
        super().__init__(
            f"failed tables: {tables}; failed checks: {checks or 'none'}; skipped tables: {skipped}"
        )
        self.build = build


def build_models(
    raw: DataFrame,
    suppressed: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
    *,
    full_refresh: bool = False,
    gated: bool = False,
) -> BuildResult:
    """Build all nine tables, run their data quality checks, and write the results to ``quality_report``.

    The staging and enriched tables are merged incrementally unless they are missing or ``full_refresh`` is set.
    The marts are overwritten. Every step depends only on persisted state, so an interrupted run can be retried.

    If a write fails, that table and its downstream tables keep their previous data, independent branches continue,
    and :class:`BuildFailed` is raised at the end. Failed checks are non-blocking by default. In a ``gated`` build,
    each table is validated before use, and a failed check blocks downstream tables in the same way.
    """
    tables = {RAW: raw}
    results = []
    skipped = []
    errors = {}
    null_counts = {}

    def run_pending_checks() -> None:
        checked = {result.table_name for result in results}
        pending = (
            check for check in DECLARED_CHECKS if check.table in tables.keys() - checked
        )
        checks = [
            check
            for check in pending
            if not isinstance(check, Relationship) or check.parent in tables
        ]
        if checks:
            results.extend(quality_report(tables, checks, null_counts).collect())

    def build_incremental_model(model: Model, source: DataFrame) -> DataFrame:
        table = warehouse.table(model.name)

        def write(df: DataFrame) -> None:
            update_incrementally(
                table,
                df,
                model.derive,
                settings.lookback_days,
                full_refresh,
                if_changed=True,
            )

        # A full build scans the whole source, so count nulls in the same pass to avoid decompressing payloads twice.
        if not gated and (full_refresh or not table.exists()):
            checks = [
                check
                for check in DECLARED_CHECKS
                if isinstance(check, NotNull) and check.table in model.inputs
            ]
            null_counts.update(observe_null_counts(write, source, checks))
        else:
            write(source)
        return table.read()

    def build_model(model: Model) -> None:
        inputs = [tables[name] for name in model.inputs]
        try:
            if model.is_incremental:
                tables[model.name] = build_incremental_model(model, *inputs)
            else:
                tables[model.name] = warehouse.publish(
                    model.name, model.derive(*inputs), model.partition_by
                )
        except (PySparkException, Py4JJavaError) as error:
            errors[model.name] = error

    for layer in model_layers(suppressed, settings):
        if gated:
            run_pending_checks()
        usable_tables = tables.keys() - {
            result.table_name for result in results if result.failures
        }
        runnable = [model for model in layer if usable_tables.issuperset(model.inputs)]
        skipped += [model.name for model in layer if model not in runnable]
        run_concurrently(
            warehouse.spark, [partial(build_model, model) for model in runnable]
        )

    run_pending_checks()
    warehouse.publish(
        "quality_report", create_literal_df(warehouse.spark, results, _REPORT_SCHEMA)
    )
    build = BuildResult(tables, results, skipped, errors)
    if build.failures:
        log.warning(
            "%d of %d checks failed; see the quality_report table",
            len(build.failures),
            len(results),
        )
    if errors or gated and build.failures:
        raise BuildFailed(build) from next(iter(errors.values()), None)
    return build


def update_incrementally(
    table: Table,
    source: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lookback_days: int,
    full_refresh: bool = False,
    if_changed: bool = False,
) -> None:
    """Apply a row-level ``transform`` to recently loaded source rows and merge the result into ``table``.

    The first run processes every row. Later runs start ``lookback_days`` before the table's latest load time,
    so changes to the transform do not affect older rows. Schema evolution is supported.

    With ``if_changed``, data files are not rewritten when the result matches the stored rows.
    """
    if full_refresh or not table.exists():
        spark = source.sparkSession
        with configured(
            spark,
            {_SCAN_TASKS: str(_TASKS_PER_CORE * spark.sparkContext.defaultParallelism)},
        ):
            table.replace(transform(source))
        return
    target = table.read()
    cutoff = lookback_cutoff(target, lookback_days)
    incoming = filter_since_cutoff(source, cutoff)
    existing = filter_since_cutoff(target, cutoff)
    updates = transform(incoming)
    # Compare counts first: they differ after a load, which avoids a full row comparison.
    may_be_unchanged = (
        if_changed
        and updates.dtypes == existing.dtypes
        and incoming.count() == existing.count()
    )
    table.merge(
        updates.limit(0)
        if may_be_unchanged and updates.exceptAll(existing).isEmpty()
        else updates
    )


def quarantine_invalid_inputs(
    raw: DataFrame, suppressed: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Move rows that would fail a not-null check to quarantine tables and return the valid rows.

    This keeps a few invalid events from blocking a gated build. Earlier versions of quarantined events are
    deleted from the incremental tables so they are no longer counted. Valid events keep their staged fields
    so the build does not have to parse them again.
    """
    parsed = spool(with_staged_fields(raw.drop(STAGED_FIELDS)))
    field_paths = {
        field: f"{STAGED_FIELDS}.{field}"
        for field in parsed.schema[STAGED_FIELDS].dataType.names
    }
    is_valid = " AND ".join(
        f"{field_paths.get(column, column)} IS NOT NULL"
        for column in stage_events(parsed).columns
    )
    quarantine_tables = {
        "quarantined_raw_events": parsed.filter(f"NOT ({is_valid})").drop(
            STAGED_FIELDS
        ),
        "quarantined_suppressed_users": suppressed.filter("user_id IS NULL"),
    }
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.publish, name, df)
            for name, df in quarantine_tables.items()
        ],
    )
    quarantined = quarantine_tables["quarantined_raw_events"]
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.table(name).delete, quarantined)
            for name in (STAGED, ENRICHED)
        ],
    )
    return parsed.filter(is_valid), suppressed.dropna(subset="user_id")


def preview_models(
    raw: DataFrame,
    suppressed: DataFrame,
    settings: Settings,
    tables_to_materialize: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Return the tables a full build would produce, without publishing them.

    Payloads are parsed once and then replaced with empty strings, since checks only test them for null.
    Tables in ``tables_to_materialize`` are also computed once; the rest are recomputed on each read.
    """
    staged = stage_events(raw).withColumn(
        "payload", expr("if(payload IS NULL, NULL, '')")
    )
    tables = {RAW: raw, STAGED: spool(staged)}
    for layer in model_layers(suppressed, settings):
        for model in layer:
            if model.name not in tables:
                tables[model.name] = model.derive(
                    *(tables[name] for name in model.inputs)
                )
        names = [model.name for model in layer if model.name in tables_to_materialize]
        materialized = run_concurrently(
            raw.sparkSession, [partial(spool, tables[name]) for name in names]
        )
        tables.update(zip(names, materialized, strict=True))
    return tables
