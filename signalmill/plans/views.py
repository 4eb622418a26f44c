"""SQL views over the catalog entries that the warehouse maintains."""

from collections.abc import Mapping

from signalmill.operators.staging import (
    STAGING_COLUMNS,
    STAGING_STEPS,
    enrichment_columns,
)
from signalmill.plans.load import ensure_raw_table
from signalmill.plans.models import ENRICHED, FACT, RAW, STAGED
from signalmill.settings import ACTION_WEIGHTS
from signalmill.sources.warehouse import Warehouse

_REPORTS = {
    "daily_event_totals": """
        SELECT event_date, sum(events_count) AS total_events FROM {fact}
        GROUP BY event_date ORDER BY event_date DESC LIMIT 30""",
    "top_users_by_score": """
        SELECT user_id, user_login, total_score
        FROM (SELECT user_id, sum(engagement_score) AS total_score FROM {fact} GROUP BY user_id)
        JOIN {users} USING (user_id) ORDER BY total_score DESC, user_id LIMIT 10""",
    "top_repos_by_events": """
        SELECT repo_source, sum(events) AS total_events
        FROM (SELECT repo_id, sum(events_count) AS events FROM {fact} GROUP BY repo_id) JOIN {repos} USING (repo_id)
        GROUP BY repo_source ORDER BY total_events DESC, repo_source LIMIT 10""",
}


def register_tables(warehouse: Warehouse) -> list[str]:
    """Register all stored tables in the catalog, e.g. for a warehouse written without one, and return their names."""
    schema_of = warehouse.catalog.schema_of
    return [
        warehouse.define_view(schema_of(name), name, warehouse.table(name).sql())
        for name in warehouse.table_names()
    ]


def publish_layer_views(
    warehouse: Warehouse, weights: Mapping[str, int] = ACTION_WEIGHTS
) -> dict[str, str]:
    """Create or replace the staging and enriched views in the raw schema and return their qualified names.

    The views query the raw table directly, so new loads are visible immediately. They share their expressions
    with the modelling job, so the two cannot drift.
    """
    ensure_raw_table(warehouse)
    schema = warehouse.catalog.raw_schema
    source = warehouse.catalog.name_of(RAW)
    for step in STAGING_STEPS:
        source = f"(SELECT *, {step} FROM {source})"
    staged = warehouse.define_view(
        schema, STAGED, f"SELECT {', '.join(STAGING_COLUMNS)} FROM {source}"
    )
    enriched = warehouse.define_view(
        schema,
        ENRICHED,
        f"SELECT {', '.join(enrichment_columns(weights))} FROM {staged}",
    )
    return {STAGED: staged, ENRICHED: enriched}


def publish_report_views(warehouse: Warehouse) -> dict[str, str]:
    """Create the three standard report views and return their qualified names. The marts must already exist."""
    fact, users, repos = map(
        warehouse.catalog.name_of, (FACT, "dim_users", "dim_repos")
    )
    return {
        name: warehouse.define_view(
            warehouse.catalog.schema,
            name,
            query.format(fact=fact, users=users, repos=repos),
        )
        for name, query in _REPORTS.items()
    }
