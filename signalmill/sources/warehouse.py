"""Warehouse tables shared across jobs, and their storage locations."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalmill import schemas
from signalmill.folders import Folder
from signalmill.sources.catalog import Catalog, define_view
from signalmill.sources.tables import Table

# Tables that support upserts, as (merge key, schema, clustering columns). The schema is set if the table may be
# read before its first write. Clustering co-locates rows that tend to change together in a few files.
_KEYED_TABLES = {
    "ingest_checkpoints": (["org"], schemas.INGEST_CHECKPOINTS, ["last_run"]),
    "poll_log": (["org", "poll_id"], None, ["polled_at"]),
    "file_ledger": (["path"], schemas.FILE_LEDGER, ["updated_at"]),
    "rejected_lines": (["path", "line_no"], schemas.REJECTED_LINES, []),
    "raw_events": (["event_id"], schemas.RAW_EVENTS, ["loaded_at"]),
    "stg_raw_events": (["event_id"], None, ["loaded_at"]),
    "int_events_enriched": (["event_id"], None, ["loaded_at"]),
    "delivered_audiences": (["audience", "user_id"], schemas.AUDIENCE_MEMBERS, []),
    "live_engagement": (["event_date", "user_id", "repo_id", "event_type"], None, []),
    "live_hourly_activity": (["org", "event_hour", "event_type"], None, ["event_hour"]),
    "live_high_intent_users": (["user_id"], None, []),
    "live_users": (["user_id"], None, ["last_event_ts"]),
}


class Warehouse:
    """A collection of named tables, each in its own folder under ``root`` unless overridden in ``locations``.

    If a ``catalog`` is given, every commit also updates the table's view to the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        locations: Mapping[str, str] | None = None,
        catalog: Catalog | None = None,
    ) -> None:
        self.spark = spark
        self.catalog = catalog
        self.root = str(root).rstrip("/")
        self._locations = dict(locations or {})

    def location(self, name: str) -> str:
        """Return a table's storage location."""
        return self._locations.get(name, f"{self.root}/{name}")

    def table(self, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        on_commit = partial(self._name_in_catalog, name) if self.catalog else None
        return Table(
            self.spark,
            self.location(name),
            *_KEYED_TABLES.get(name, ()),
            on_commit=on_commit,
        )

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables with at least one commit."""

        def is_table(name: str) -> bool:
            try:
                return self.table(name).exists()
            except FileExistsError:
                return False

        return sorted(
            filter(is_table, {*Folder(self.spark, self.root).names(), *self._locations})
        )

    def adopt(self, name: str, location: str) -> None:
        """Initialize the raw, ledger or checkpoint table from existing Parquet data, which is never modified."""
        self.table(name).adopt(location, _KEYED_TABLES[name][1])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()

    def publish(
        self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite a table, such as a mart, and read it back. Readers see the previous version until the commit."""
        table = self.table(name)
        table.replace(df, partition_by=partition_by)
        return table.read()

    def superseded_locations(self) -> list[str]:
        """List unreferenced files and folders, retaining the raw version last processed by ``live_engagement``."""
        min_versions = {
            "raw_events": self.table("live_engagement").notes().get("raw_version")
        }
        tables = self.table_names()
        return [
            path
            for name in tables
            for path in self.table(name).superseded_locations(min_versions.get(name))
        ]

    def define_view(self, schema: str, name: str, query: str) -> str:
        """Register ``query`` as a view in the session catalog and return its qualified name."""
        return define_view(
            self.spark,
            schema,
            name,
            query,
            home=Folder(self.spark, f"{self.root}/_schemas").uri,
        )

    def _name_in_catalog(self, name: str, table: Table) -> None:
        self.define_view(self.catalog.schema_of(name), name, table.sql())
