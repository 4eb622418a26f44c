"""UTC date and time expressions, computed from epoch seconds to be independent of the session time zone."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def period_number(timestamp: str, period_seconds: int) -> str:
    """Return the number of whole periods of ``period_seconds`` between the epoch and ``timestamp``."""
    return f"floor(unix_seconds({timestamp}) / {period_seconds})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    return (
        f"date_from_unix_date(CAST({period_number(timestamp, SECONDS_PER_DAY)} AS INT))"
    )


def start_of_hour(timestamp: str) -> str:
    """Truncate ``timestamp`` to the UTC hour."""
    return f"timestamp_seconds({period_number(timestamp, SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"


def hour_of_day(timestamp: str) -> str:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return f"CAST(pmod({period_number(timestamp, SECONDS_PER_HOUR)}, 24) AS INT)"
