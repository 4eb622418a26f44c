"""Expressions for building and parsing lake partition paths.

Batches are stored at ``source=github/org=ORG/year=YYYY/month=MM/day=DD/hour=HH/NAME.ndjson``.
Partitions are based on landing time, which is independent of event time.
"""

from signalmill.functions.casts import to_utc_timestamp
from signalmill.functions.syntax import quoted
from signalmill.functions.utc import hour_of_day, utc_date

SOURCE_FOLDER = "source=github"
EVENT_FILE_SUFFIX = ".ndjson"

_ORG_PATTERN = rf"\A{SOURCE_FOLDER}/org=([^/]+)/"
_HOUR_PATTERN = (
    rf"(?s){_ORG_PATTERN}year=(\d{{4}})/month=(\d\d)/day=(\d\d)/hour=(\d\d)/.*"
)


def path_org(path: str) -> str:
    """Extract the full org partition value from a path, or null if it is missing."""
    return f"nullif(regexp_extract({path}, {quoted(_ORG_PATTERN)}, 1), '')"


def path_hour(path: str) -> str:
    """Parse the landing hour from a path, or null if it is missing or invalid."""
    matched_path = f"regexp_extract({path}, {quoted(_HOUR_PATTERN)}, 0)"
    return to_utc_timestamp(
        f"regexp_replace({matched_path}, {quoted(_HOUR_PATTERN)}, '$2-$3-$4T$5:00:00Z')"
    )


def path_batch_name(path: str) -> str:
    """Extract the file name from a path, without the NDJSON suffix."""
    pattern = quoted(rf"([^/]*)\{EVENT_FILE_SUFFIX}\z")
    return f"regexp_extract({path}, {pattern}, 1)"


def is_event_file(path: str) -> str:
    """Check whether a path is a loadable event file, with an org partition and the NDJSON suffix."""
    return f"(endswith({path}, '{EVENT_FILE_SUFFIX}') AND {path} RLIKE {quoted(_ORG_PATTERN)})"


def batch_name(latest_id: str, oldest_id: str) -> str:
    """Build a deterministic batch name from event ids, so that a retry overwrites the previous attempt."""
    return f"concat('events-latest-', {latest_id}, '-oldest-', {oldest_id})"


def escape_org(org: str) -> str:
    """Escape an org name for use in a path, percent-encoding slashes and sequences that look like encoded slashes."""
    return f"replace(regexp_replace({org}, '%(?=(25)*2F)', '%25'), '/', '%2F')"


def batch_path(org: str, landed_at: str, name: str) -> str:
    """Build the lake path of a batch, or null if ``name`` is null."""
    day = utc_date(landed_at)
    partition_dir = (
        f"format_string('{SOURCE_FOLDER}/org=%s/year=%04d/month=%02d/day=%02d/hour=%02d/', "
        f"{escape_org(org)}, year({day}), month({day}), day({day}), {hour_of_day(landed_at)})"
    )
    return f"concat({partition_dir}, {name}, '{EVENT_FILE_SUFFIX}')"
