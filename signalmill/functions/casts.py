"""Strict casts from strings. Spark's built-in casts accept many formats that are not valid in events."""

from signalmill.functions.syntax import quoted

_INTEGER_PATTERN = quoted(r"\A *[+-]?[0-9]+ *\z")
_TIMESTAMP_PATTERN = quoted(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")


def to_integer(expr: str) -> str:
    """Parse a signed 64-bit integer, allowing surrounding spaces. Invalid input yields null."""
    return (
        f"CASE WHEN {expr} RLIKE {_INTEGER_PATTERN} THEN try_cast({expr} AS BIGINT) END"
    )


def to_utc_timestamp(expr: str) -> str:
    """Parse a timestamp in the exact format ``YYYY-MM-DDTHH:MM:SSZ``. Invalid input yields null."""
    return f"CASE WHEN {expr} RLIKE {_TIMESTAMP_PATTERN} THEN try_cast({expr} AS TIMESTAMP_LTZ) END"


def normalise_name(expr: str) -> str:
    """Lowercase a login or repository name and trim surrounding spaces. Tabs are not trimmed."""
    return f"lower(trim({expr}))"


def normalise_event_type(expr: str) -> str:
    """Uppercase an event type and trim surrounding spaces. Tabs are not trimmed."""
    return f"upper(trim({expr}))"
