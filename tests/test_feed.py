"""Tests for which events a poll accepts and how the watermark advances."""

import random
from itertools import groupby

import pytest

from signalmill import schemas
from signalmill.operators import feed
from signalmill.operators.marks import compute_prior_watermarks
from tests.builders import make_df, make_page, utc
from tests.comparing import sort_rows, collect_sorted_rows

# One org per case: (watermark, pages, expected (outcome, event_count, oldest_id, possible_gap)).
CASES = {
    "stops at the first old id": ("10", [[12, 9, 11]], ("landed", 1, "12", False)),
    "compares ids as numbers": ("99", [[100, 99]], ("landed", 1, "100", False)),
    "takes all without a mark": (None, [[12, 9], [11]], ("landed", 3, "11", False)),
    "treats a bad mark as none": ("ten", [[3]], ("landed", 1, "3", False)),
    "keeps repeats across pages": (
        "10",
        [[13, 12], [12, 10]],
        ("landed", 3, "12", False),
    ),
    "meets the mark on a new page": (
        "10",
        [[12, 11], [10]],
        ("landed", 2, "11", False),
    ),
    "ends at an empty page": ("1", [[5], [], "broken"], ("landed", 1, "5", True)),
    "finds nothing new": ("10", [[10, 11]], ("empty", 0, None, False)),
    "fails on a broken page": ("1", [[5], None], ("failed", 0, None, False)),
    "fails on a bad id": ("1", [[5, "x", 1]], ("failed", 0, None, False)),
    "never reaches what is broken": (
        "4",
        [[5, 4, "x"], None],
        ("landed", 1, "5", False),
    ),
}


def make_checkpoints_df(spark, watermarks: dict):
    rows = [
        (org, watermark, utc("2025-03-01"), None)
        for org, watermark in watermarks.items()
    ]
    return make_df(spark, rows, schemas.INGEST_CHECKPOINTS)


def test_single_poll_outcomes(spark):
    pages = [
        make_page(org, 1, page_no, body)
        for org, case in CASES.items()
        for page_no, body in enumerate(case[1], 1)
    ]
    checkpoints = make_checkpoints_df(
        spark, {org: case[0] for org, case in CASES.items()}
    )
    polls = feed.run_polls(make_df(spark, pages * 2, schemas.FEED_PAGES), checkpoints)
    actual = collect_sorted_rows(
        polls, "org", "outcome", "event_count", "oldest_id", "possible_gap"
    )
    assert actual == sort_rows((org, *case[2]) for org, case in CASES.items())


def test_first_id_becomes_watermark_and_later_smaller_ids_are_lost(spark):
    pages = make_df(
        spark,
        [
            make_page("a", 1, 1, [11, 12]),
            make_page("a", 2, 1, [15, 9, 13]),
            make_page("a", 3, 1, [16]),
            make_page("a", 3, 2, "", 502),
        ],
        schemas.FEED_PAGES,
    )
    polls = feed.run_polls(pages, make_checkpoints_df(spark, {"a": "10"}))
    assert collect_sorted_rows(polls, "poll_id", "mark_before") == [
        (1, 10),
        (2, 11),
        (3, 15),
    ]
    assert collect_sorted_rows(
        feed.advance_checkpoints(polls), "last_processed_id", "last_poll_id"
    ) == [("15", 2)]
    assert collect_sorted_rows(
        feed.missed_events(pages, polls), "event_id", "lost"
    ) == [(13, True), (16, False)]


@pytest.mark.parametrize("block_size", [1, 7, 1024])
def test_watermarks_match_sequential_reference_for_any_block_size(spark, block_size):
    rng = random.Random(block_size)
    initial_watermarks = {f"org{i}": rng.choice([None, 0, 30]) for i in range(30)}
    polls = []
    for org in initial_watermarks:
        error_rate = rng.choice([0.1, 0.7, 1.0])
        for poll_id in range(1500 if org == "org0" else 60):
            first_id = rng.choice([None] + [poll_id + rng.randint(-6, 6)] * 9)
            is_conditional = first_id is not None and rng.random() < error_rate
            polls.append(
                (
                    org,
                    poll_id,
                    first_id - rng.randint(0, 8) if is_conditional else None,
                    first_id,
                )
            )

    expected = []
    for org, org_polls in groupby(polls, lambda poll: poll[0]):
        watermark = initial_watermarks[org]
        for _, poll_id, required_watermark, first_id in org_polls:
            expected.append((org, poll_id, watermark))
            succeeds = required_watermark is None or (
                watermark is not None and required_watermark <= watermark
            )
            if (
                succeeds
                and first_id is not None
                and (watermark is None or first_id > watermark)
            ):
                watermark = first_id

    rng.shuffle(polls)
    actual = compute_prior_watermarks(
        make_df(
            spark, polls, "org string, poll_id long, needs_mark long, first_id long"
        ),
        make_df(spark, initial_watermarks.items(), "org string, mark long"),
        block_size,
    )
    assert collect_sorted_rows(actual) == sort_rows(expected)
