"""Catalog names and views that expose the tables to SQL users."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from signalmill.functions.syntax import identifier, quoted


@dataclass(frozen=True)
class Catalog:
    """Maps the raw table to ``raw_schema`` and all other tables to ``schema`` in the session's catalog."""

    schema: str
    raw_schema: str = "raw"

    def schema_of(self, table: str) -> str:
        """Return the name of the schema that a table belongs to."""
        return self.raw_schema if table == "raw_events" else self.schema

    def name_of(self, table: str) -> str:
        """Return a table's schema-qualified SQL identifier."""
        return identifier(self.schema_of(table), table)


def define_view(
    spark: SparkSession, schema: str, name: str, query: str, home: str
) -> str:
    """Create or atomically redefine a view as ``query``, and return its qualified name.

    If the schema does not exist, it is created under the ``home`` directory. Views store no data there.
    """
    view = identifier(schema, name)
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} LOCATION {quoted(f'{home}/{schema}')}"
    )
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}"
    )
    return view
