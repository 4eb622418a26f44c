"""Engagement analytics and audience building on Apache Spark.

Activity events are ingested from a polled feed into an NDJSON lake, upserted into a raw table, and
transformed into a star schema and marketing audiences. Package layout:

- ``functions``: scalar SQL expression builders
- ``operators``: DataFrame transformations
- ``learning``: machine learning models trained on engagement data
- ``sources``: data sources and sinks
- ``plans``: batch jobs, which connect operators to sources
- ``streaming``: streaming versions of those jobs
- ``queries``: predefined queries over a directory of Parquet tables
"""

from signalmill.session import build_session
from signalmill.settings import Settings

__all__ = ["Settings", "build_session"]
