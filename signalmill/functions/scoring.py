"""Engagement scoring by event type."""

from collections.abc import Mapping

from signalmill.functions.syntax import quoted


def _lookup_weight(event_type: str, weights: Mapping[str, int]) -> str:
    cases = " ".join(
        f"WHEN {quoted(name)} THEN {int(weight)}" for name, weight in weights.items()
    )
    return f"CASE {event_type} {cases} END" if weights else "NULL"


def is_meaningful_action(event_type: str, weights: Mapping[str, int]) -> str:
    """Check whether the event type is in ``weights``. Null yields false."""
    return f"({_lookup_weight(event_type, weights)} IS NOT NULL)"


def action_weight(event_type: str, weights: Mapping[str, int]) -> str:
    """Look up the event type's weight, defaulting to 0 for null or unknown types."""
    return f"coalesce({_lookup_weight(event_type, weights)}, 0)"
