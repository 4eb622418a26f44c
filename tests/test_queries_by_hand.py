"""Query tests on small boundary-case inputs, checked against hand-computed results.

Every run is as of 2025-04-01T06:00Z. Event weights: pull request 5, push 3, issue 2, star 1, fork 0.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pytest

from signalmill.cli import available_queries
from tests.builders import (
    event,
    lake_path,
    make_page,
    naive_utc,
    make_raw_row,
    utc,
    write_dataset,
)
from tests.comparing import collect_sorted_rows

PULL = "PullRequestEvent"
PUSH = "PushEvent"
ISSUE = "IssuesEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
A1, A2, A3, AB1 = (
    lake_path(org, name)
    for org, name in (("a", "1"), ("a", "2"), ("a", "3"), ("ab", "1"))
)
BOT_USER_ID = 9


@dataclass(frozen=True)
class QueryCase:
    """Input tables and the rows expected after filtering by ``where`` and selecting ``columns``."""

    tables: dict[str, list[tuple]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def make_activity_event(
    user: int | None,
    timestamp: str | None,
    event_type: str | None = PUSH,
    org: str = "a",
    **overrides: object,
) -> dict:
    """Build the fields of an event in 2025. ``timestamp`` omits the year and starts with the month."""
    return {
        "user": user,
        "at": timestamp and f"{naive_utc(f'2025-{timestamp}'):%Y-%m-%dT%H:%M:%SZ}",
        "kind": event_type,
        "org": org,
        **overrides,
    }


def raw_rows(activities: tuple[dict, ...]) -> list[tuple]:
    fields = [
        {name: value for name, value in activity.items() if name != "org"}
        for activity in activities
    ]
    return [
        make_raw_row(
            10 + i, event(10 + i, **fields[i]), path=lake_path(activity["org"], "0")
        )
        for i, activity in enumerate(activities)
    ]


def make_activity_tables(*activities: dict) -> dict:
    """These events, loaded on 2025-03-31T02:00, and a list that suppresses the bot."""
    return {
        "raw_events": raw_rows(activities),
        "suppressed_users": [(BOT_USER_ID, "bot", "automation")],
    }


def lake(files: dict[str, list[str]], *processed_paths: str) -> dict:
    timestamp = utc("2025-03-20")
    return {
        "lake_files": [
            (path, timestamp, "\n".join(lines)) for path, lines in files.items()
        ],
        "file_ledger": [(path, timestamp) for path in processed_paths],
    }


def make_campaign_tables(sends: list[tuple], *followup_events: dict) -> dict:
    return {
        "campaign_sends": [(*send, utc(f"2025-{sent_at}")) for *send, sent_at in sends],
        "followup_events": raw_rows(followup_events),
    }


def time(text: str):
    return naive_utc(f"2025-{text}")


CASES = {
    "explode_event_pages": QueryCase(
        {
            "feed_pages": [make_page("a", 1, 1, [9, 8])] * 2
            + [
                make_page("a", 1, 3, [8]),
                make_page("a", 1, 4, []),
                make_page("a", 1, 5, [7]),
            ]
        },
        "page_no pos delivery_no event_id",
        [(1, 0, 1, "9"), (1, 1, 2, "8"), (3, 0, 3, "8")],
    ),
    "pending_files": QueryCase(
        lake({A1: ["é"], A2: ["x"], A3: [], AB1: ["x"], f"{A3}.tmp": ["x"]}, A2, A2),
        "path org size_bytes load_order is_late",
        [(A1, "a", 2, 1, True), (A3, "a", 0, 2, False), (AB1, "ab", 1, 1, False)],
    ),
    "load_audit": QueryCase(
        lake(
            {
                A1: [event(1), "", event(1)],
                A2: [event(2), "?"],
                A3: ["?"],
                AB1: [event(3)],
            },
            AB1,
        ),
        "name total_files new_files loaded_files failed_files blocked_files events_read",
        [("a", 3, 3, 1, 1, 1, 2), ("ab", 1, 0, 0, 0, 0, 0), ("all", 4, 3, 1, 1, 1, 2)],
        where="level != 'file'",
    ),
    "reconcile_lake_with_raw": QueryCase(
        lake(
            {
                A1: [event(1, login="old"), event(1)],
                A2: [event(2, login="new"), event(5)],
                A3: [event(3)],
                AB1: [],
            },
            A1,
            A2,
        )
        | {
            "raw_events": [
                make_raw_row(event_id, event(event_id), path=path)
                for event_id, path in ((1, A1), (2, A2), (3, A3))
            ]
        },
        "path event_ids missing_ids stale_ids verdict",
        [
            (A1, 1, 0, 0, "ok"),
            (A2, 2, 1, 1, "drifted"),
            (A3, 1, 0, 0, "unrecorded"),
            (AB1, 0, 0, 0, "pending"),
        ],
    ),
    "redelivered_events": QueryCase(
        lake(
            {
                A1: [event(1), event(2), event(1, login="ANN")],
                A2: [event(1, user=None), f" {event(1)}"],
            }
        ),
        "event_id copies files text_versions model_versions winning_path winning_line",
        [("1", 4, 2, 3, 2, A2, 2)],
    ),
    "org_flow_status": QueryCase(
        lake({A1: [event(1), "?"], A2: [event(2)], AB1: []})
        | make_activity_tables(make_activity_event(1, "03-01", org="calm"))
        | {
            "feed_pages": [
                make_page("down", 1, 1, None, 502),
                make_page("a", 1, 1, None, 502),
            ]
        },
        "org failed_polls pending_files blocked_events first_bad_file bottleneck",
        [
            ("a", 1, 2, 2, A1, "bad_file"),
            ("ab", 0, 1, 0, None, "backlog"),
            ("calm", 0, 0, 0, None, "none"),
            ("down", 1, 0, 0, None, "feed"),
        ],
    ),
    "repo_name_history": QueryCase(
        make_activity_tables(
            *(
                make_activity_event(1, f"03-0{day}", name=name)
                for day, name in zip("12334", ["X", "x", "y", "x", None], strict=True)
            )
        ),
        "version repo_source valid_from valid_to events_count is_current",
        [
            (1, "x", time("03-01"), time("03-03"), 2, False),
            (2, "y", time("03-03"), time("03-03"), 1, False),
            (3, "x", time("03-03"), None, 1, True),
        ],
    ),
    "user_login_history": QueryCase(
        make_activity_tables(
            make_activity_event(1, "03-01"),
            make_activity_event(1, "03-02", login="bo"),
            make_activity_event(1, "03-03"),
            make_activity_event(1, None, login="cy"),
            make_activity_event(2, "03-02"),
        ),
        "user_id version user_login valid_to",
        [
            (1, 1, "ann", time("03-02")),
            (1, 2, "bo", time("03-03")),
            (1, 3, "ann", None),
            (2, 1, "ann", None),
        ],
    ),
    "user_current_profile": QueryCase(
        make_activity_tables(
            make_activity_event(1, "03-01", repo=20),
            make_activity_event(1, "03-01", login="bo"),
            make_activity_event(1, "03-02", FORK, login=None),
            make_activity_event(2, None),
        ),
        "user_id current_login login_count total_score active_days repo_count top_repo_id",
        [(1, "bo", 2, 6, 2, 2, 10), (2, None, 1, 0, 0, 0, None)],
    ),
    "suppression_list_audit": QueryCase(
        make_activity_tables(
            make_activity_event(1, "03-30"),
            make_activity_event(2, "01-05", login="bo"),
            make_activity_event(3, "01-05", login="cy"),
        )
        | {
            "suppressed_users": [
                (1, "ann", ""),
                (1, "ann", None),
                (2, " CY", ""),
                (4, None, ""),
                (None, "cy", ""),
            ]
        },
        "user_id entries effect reachable_namesakes",
        [
            (None, 1, "no_id", 1),
            (1, 2, "keeps_out", 0),
            (2, 1, "not_needed", 1),
            (4, 1, "never_seen", 0),
        ],
    ),
    "org_high_intent_users": QueryCase(
        make_activity_tables(
            *[
                make_activity_event(1, "03-02", PULL),
                make_activity_event(BOT_USER_ID, "03-02", PULL),
            ]
            * 2,
            make_activity_event(2, "03-05", PULL),
            make_activity_event(2, "03-05", PULL, "ab"),
        ),
        "org user_id score_last_n_days",
        [("a", 1, 10)],
    ),
    "audience_diagnostics": QueryCase(
        make_activity_tables(
            *[
                make_activity_event(1, "03-18T06:00", PULL),
                make_activity_event(BOT_USER_ID, "03-30", PULL),
            ]
            * 2,
            make_activity_event(2, "03-18T05:59:59"),
            make_activity_event(3, "03-01"),
            make_activity_event(4, None),
        ),
        "audience outcome users",
        [
            ("high_intent", outcome, 1)
            for outcome in (
                "below_threshold",
                "member",
                "no_data",
                "outside_window",
                "suppressed",
            )
        ]
        + [
            ("newly_engaged", *row)
            for row in (
                ("member", 1),
                ("no_data", 1),
                ("outside_window", 2),
                ("suppressed", 1),
            )
        ],
    ),
    "audience_threshold_sweep": QueryCase(
        make_activity_tables(
            make_activity_event(1, "03-25", PULL),
            *[make_activity_event(2, "03-25", STAR)] * 3,
            make_activity_event(3, "03-24", PULL),
            make_activity_event(BOT_USER_ID, "04-09", PULL),
        ),
        "window_days action_threshold members score_only actions_only suppressed",
        [
            (7, 3, 2, 1, 1, 1),
            (7, 5, 1, 1, 0, 1),
            (14, 3, 3, 2, 1, 1),
            (14, 5, 2, 2, 0, 1),
        ],
        where="window_days <= 14 AND score_threshold = 5 AND action_threshold <= 5",
    ),
    "audience_membership_history": QueryCase(
        make_activity_tables(
            make_activity_event(1, "01-10", PULL),
            make_activity_event(1, "01-12", PULL),
            make_activity_event(1, "01-20"),
            *[make_activity_event(1, "04-01", PULL)] * 2,
        ),
        "entered_on left_on member_days peak_score",
        [
            (date(2025, 1, 12), date(2025, 2, 10), 29, 13),
            (date(2025, 4, 1), None, 1, 10),
        ],
    ),
    "lapsed_users": QueryCase(
        make_activity_tables(
            *[
                make_activity_event(1, "03-02T05:59:59", PULL),
                make_activity_event(2, "03-02T06:00", PULL),
                make_activity_event(3, "01-05"),
            ]
            * 2,
            make_activity_event(1, "03-30", FORK),
        ),
        "user_id total_score days_inactive",
        [(1, 10, 30)],
    ),
    "lookalike_audience": QueryCase(
        make_activity_tables(
            *[make_activity_event(1, "03-10", PULL)] * 2,
            make_activity_event(2, "01-05"),
            *[make_activity_event(2, "01-05", ISSUE, repo=20)] * 2,
            make_activity_event(3, "01-05", repo=20),
            make_activity_event(4, "01-05", FORK),
        ),
        "user_id similarity shared_repos",
        [(2, pytest.approx(0.6), 1), (3, 0, 0)],
    ),
    "top_users_per_repo": QueryCase(
        make_activity_tables(
            make_activity_event(4, "01-05", PULL),
            *(make_activity_event(user, "01-05", STAR) for user in (3, 2, 1)),
            make_activity_event(BOT_USER_ID, "01-05"),
            make_activity_event(1, "01-05", FORK, repo=20),
        ),
        "repo_id place user_id total_score score_share",
        [(10, 1, 4, 5, 0.625), (10, 2, 1, 1, 0.125), (10, 3, 2, 1, 0.125)],
    ),
    "rolling_active_users": QueryCase(
        make_activity_tables(
            make_activity_event(1, "01-02"),
            make_activity_event(2, "01-08", FORK),
            make_activity_event(2, "02-01"),
            make_activity_event(BOT_USER_ID, "01-08"),
        ),
        "report_date users_1d users_7d users_30d new_users stickiness",
        [
            (date(2025, 1, 1), 0, 0, 0, 0, None),
            (date(2025, 1, 8), 1, 2, 2, 1, 0.5),
            (date(2025, 1, 9), 0, 1, 2, 0, 0),
            (date(2025, 1, 31), 0, 0, 2, 0, 0),
            (date(2025, 2, 1), 1, 1, 1, 0, 1),
        ],
        where="dayofyear(report_date) IN (1, 8, 9, 31, 32)",
    ),
    "cohort_retention": QueryCase(
        make_activity_tables(
            make_activity_event(1, "03-09T23:59:59"),
            make_activity_event(2, "03-03"),
            make_activity_event(1, "03-17", FORK, repo=None),
            make_activity_event(3, "03-10"),
        ),
        "cohort_week week_no cohort_size active_users meaningful_users retention",
        [
            (date(2025, 3, 3), 0, 2, 2, 2, 1),
            (date(2025, 3, 3), 2, 2, 1, 0, 0.5),
            (date(2025, 3, 10), 0, 1, 1, 1, 1),
        ],
    ),
    "contribution_funnel": QueryCase(
        make_activity_tables(
            *(
                make_activity_event(1, f"03-01T10:0{minute}", event_type)
                for minute, event_type in enumerate([ISSUE, STAR, PULL, ISSUE, PULL])
            ),
            *(
                make_activity_event(2, "03-01T10:00", event_type)
                for event_type in (STAR, ISSUE)
            ),
            *(
                make_activity_event(3, f"03-0{day}", event_type)
                for day, event_type in ((1, STAR), (2, ISSUE), (2, PULL))
            ),
        ),
        "watchers discussers contributors mean_seconds_to_contribute",
        [(3, 2, 1, 180)],
    ),
    "user_sessions": QueryCase(
        make_activity_tables(
            make_activity_event(1, "03-01T23:45"),
            make_activity_event(1, "03-02T00:15", repo=20),
            make_activity_event(1, "03-02T00:15", repo=None),
            make_activity_event(1, "03-02T00:45:01"),
        ),
        "session_start session_end events_count repo_count engagement_score",
        [
            (time("03-01T23:45"), time("03-02T00:15"), 3, 2, 9),
            (time("03-02T00:45:01"), time("03-02T00:45:01"), 1, 1, 3),
        ],
    ),
    "fact_coverage": QueryCase(
        make_activity_tables(
            make_activity_event(None, None),
            make_activity_event(None, "03-01", repo=None),
            make_activity_event(1, "03-01", None, repo=None),
            make_activity_event(1, "03-01", None),
            make_activity_event(1, "03-01"),
        ),
        "outcome events score",
        [
            ("counted", 1, 3),
            ("no_date", 1, 3),
            ("no_repo", 1, 0),
            ("no_type", 1, 0),
            ("no_user", 1, 3),
        ],
    ),
    "load_lag_profile": QueryCase(
        make_activity_tables(
            *(
                make_activity_event(1, timestamp)
                for timestamp in (
                    "03-31T02:00:01",
                    "03-31T02:00",
                    "03-30T02:00",
                    "03-30T01:59:59",
                    None,
                )
            )
        ),
        "load_date events late_events future_events p50_lag p95_lag max_lag",
        [(date(2025, 3, 31), 4, 1, 1, 0, 86_401, 86_401)],
    ),
    "payload_field_profile": QueryCase(
        {
            "raw_events": [
                make_raw_row(1, '{"id":1,"id":"1","a":{"b":{"c":1},"d":null}}'),
                make_raw_row(2, '{"id":"2","a":[{"b":1}]}'),
                make_raw_row(3, "[]"),
            ]
        },
        "parent field json_type events",
        [
            ("$", "a", "array", 1),
            ("$", "a", "object", 1),
            ("$", "id", "string", 2),
            ("$.a", "b", "object", 1),
            ("$.a", "d", "null", 1),
        ],
    ),
    "campaign_lift": QueryCase(
        make_campaign_tables(
            [("c", user, "treatment", "04-02") for user in (1, 2, 5)]
            + [("c", user, "control", "04-02") for user in (3, 4, 5)]
            + [("c", 1, "treatment", "04-05")],
            *(
                make_activity_event(1, timestamp)
                for timestamp in ("04-01T23:59:59", "04-02", "04-15T23:59:59", "04-16")
            ),
            make_activity_event(3, "04-03", FORK),
        ),
        "measure treatment_users control_users lift std_error",
        [
            ("engaged", 2, 2, 0.5, pytest.approx(0.5)),
            ("score", 2, 2, 3, pytest.approx(3)),
        ],
        where="score_band = 'low'",
    ),
    "campaign_attribution": QueryCase(
        make_campaign_tables(
            [
                ("b", 1, "treatment", "04-02"),
                ("a", 1, "treatment", "04-02"),
                ("b", 1, "treatment", "04-04"),
                ("c", 1, "control", "04-05"),
            ],
            *(
                make_activity_event(1, timestamp)
                for timestamp in (
                    "04-01T23:59:59",
                    "04-02",
                    "04-15T23:59:59",
                    "04-16",
                    "04-18",
                )
            ),
        ),
        "campaign event_date contested_events",
        [
            (None, date(2025, 4, 1), 0),
            (None, date(2025, 4, 18), 0),
            ("a", date(2025, 4, 2), 1),
            ("b", date(2025, 4, 15), 1),
            ("b", date(2025, 4, 16), 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    def run_query(name: str, data_dir: str) -> list[tuple]:
        return collect_sorted_rows(
            available_queries()[name](spark, data_dir).filter(CASES[name].where),
            *CASES[name].columns.split(),
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_query,
                name,
                write_dataset(tmp_path_factory.mktemp(name), **case.tables),
            )
            for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name].expected
