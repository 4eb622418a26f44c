"""Configuration parameters for a modelling run."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from types import MappingProxyType

# Engagement score weights of the meaningful event types. All other types score zero.
ACTION_WEIGHTS: Mapping[str, int] = MappingProxyType(
    {
        "PULLREQUESTEVENT": 5,
        "PUSHEVENT": 3,
        "ISSUESEVENT": 2,
        "ISSUECOMMENTEVENT": 2,
        "PULLREQUESTREVIEWCOMMENTEVENT": 2,
        "CREATEEVENT": 1,
        "WATCHEVENT": 1,
    }
)


@dataclass(frozen=True)
class Settings:
    """Timestamp, windows and thresholds for one run.

    Attributes:
        as_of: Logical timestamp of the run. Jobs use it instead of the system clock, so runs are reproducible.
        window_days: Number of days of past activity that count towards the high-intent audience.
        score_threshold: Minimum score in the window that qualifies a user as high-intent.
        action_threshold: Minimum number of meaningful actions in the window that qualifies a user regardless of score.
        new_user_days: Number of days after their first event that a user counts as newly engaged.
        lookback_days: Number of days, by load time, that an incremental run reprocesses.
        weights: Score weights keyed by meaningful event type, in upper case.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    window_days: int = 30
    score_threshold: int = 10
    action_threshold: int = 5
    new_user_days: int = 14
    lookback_days: int = 1
    weights: Mapping[str, int] = field(default_factory=lambda: ACTION_WEIGHTS)

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        for name in ("window_days", "new_user_days", "lookback_days"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def run_date(self) -> date:
        """The UTC date of the run."""
        return self.as_of.astimezone(UTC).date()

    @property
    def window_start(self) -> date:
        """The start date of the high-intent window. The window has no upper bound."""
        return self.run_date - timedelta(days=self.window_days)

    @property
    def new_user_start(self) -> datetime:
        """The earliest first-event timestamp that qualifies a user as newly engaged."""
        return self.days_ago(self.new_user_days)

    def days_ago(self, days: int) -> datetime:
        """Return the UTC timestamp ``days`` * 24 hours before ``as_of``."""
        return self.as_of.astimezone(UTC) - timedelta(days=days)
