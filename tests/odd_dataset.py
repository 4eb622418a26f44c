"""A small test dataset in which nearly every row is an edge case. All data, including corrupt text, is synthetic."""

import random
from datetime import timedelta

from tests.builders import event, lake_path, make_page, make_raw_row, utc

_ORGS = ["acme", "acme-labs", "Ärzte & co", "a+b%20c", "[x]"]
_WATERMARKS = {
    "acme": "995",
    "acme-labs": None,
    "[x]": "n/a",
    "a+b%20c": " 1010 ",
    "gone": "7",
}
_TYPES = [
    "PushEvent",
    "PullRequestEvent",
    "WatchEvent",
    "IssuesEvent",
    "IssueCommentEvent",
    "CreateEvent",
    "ForkEvent",
]
_EDGE_CASE_TYPES = [
    " pushevent ",
    "PushEvent\t",
    "",
    None,
    7,
    "PullRequestReviewCommentEvent",
    "PullRequestReviewEvent",
]
_EDGE_CASE_IDS = [
    " 3 ",
    "+4",
    "-5",
    "007",
    0,
    1.5,
    "x",
    "",
    "\t1",
    "1\n",
    None,
    True,
    2**63 - 1,
    2**63,
    [1],
    {"id": 1},
]
_EDGE_CASE_NAMES = [" Ann ", "ÉVA", "Жук\t", "", " ", None, 12, 'say "hi"', "😀", "～"]
_EDGE_CASE_TIMESTAMPS = [
    "2025-03-02T00:00:00Z",
    "2025-03-01T23:59:59Z",
    "2025-03-18T06:00:00Z",
    "2025-03-18T05:59:59Z",
    "2025-03-09T05:45:00Z",
    "2025-04-04T00:00:00Z",
    "1969-12-31T23:59:59Z",
    "1500-02-28T00:00:00Z",
    "2025-02-30T10:00:00Z",
    "2025-03-30T24:00:00Z",
    "2025-03-30T10:00:60Z",
    "2025-03-30T10:00:00.5Z",
    "2025-03-30T10:00:00Z\n",
    "2025-3-30T10:00:00Z",
    "2025-03-30",
    None,
]
_BAD_LINES = [
    '{"id":"1"',
    '{"id":"1"} x',
    '{"id":"1"}]',
    '{"id":"1"}}',
    '{"id":"1"},{"id":"2"}',
    '{"id":"1",}',
    '{"id":NaN}',
    "{'id':'1'}",
    '[{"id":"1"}]',
    '"{\\"id\\":1}"',
    "null",
    "42",
    "{}",
    '{"id":"1","id":null}',
    '{"payload":{"id":"1"}}',
]
_BAD_BODIES = [
    None,
    "",
    "<html>",
    '{"message":"no"}',
    '[{"id":"5"',
    '[{"id":"5"}] x',
    '[{"id":"5"},]',
    "[]",
    " [ ] ",
]
_BAD_ELEMENTS = [
    "null",
    "17",
    '"900"',
    '[{"id":"900"}]',
    '{"id":"x"}',
    '{"id":1.5}',
    "{}",
    '"{\\"id\\":900}"',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    lake_files = _lake_files(rng)
    ledger_paths = [path for path, _, _ in rng.sample(lake_files, 12)] + [
        "elsewhere/a.ndjson",
        lake_path("gone", "a"),
    ]
    return {
        "raw_events": _raw_events(rng, lake_files),
        "lake_files": lake_files,
        "file_ledger": [
            (path, utc(f"2025-03-{rng.randint(10, 30)}"))
            for path in ledger_paths + ledger_paths[:4]
        ],
        "feed_pages": _feed_pages(rng),
        "ingest_checkpoints": [
            (org, watermark, utc("2025-03-20"))
            for org, watermark in _WATERMARKS.items()
        ],
        "suppressed_users": [
            (2, " two ", " Automation "),
            (2, None, ""),
            (None, "ann", 'asked, "twice"\r\nsee\rfile\n'),
            (None, None, None),
            (999, "", "back\\slash\\"),
            (-5, "#5", "désinscrit"),
        ],
        "campaign_sends": _campaign_sends(rng),
        "followup_events": [
            make_raw_row(event_id, _event(rng, event_id))
            for event_id in range(9000, 9600)
        ],
    }


def _campaign_sends(rng: random.Random) -> list[tuple]:
    send_times = [
        None,
        utc("1969-12-25"),
        *(utc("2025-01-10") + timedelta(days=4 * step) for step in range(20)),
    ]
    arms = ["treatment"] * 6 + ["control"] * 3 + ["Treatment ", "preview", None]
    campaigns = ["spring", "Spring", "été", ""]
    user_ids = [None, 999, *range(1, 41)]
    sends = [
        tuple(map(rng.choice, (campaigns, user_ids, arms, send_times)))
        for _ in range(250)
    ]
    return [*sends, *sends[:20], ("solo", 3, "treatment", utc("2025-02-01"))]


def _event(rng: random.Random, event_id: object) -> str:
    def maybe_inject_edge_case(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    # Stagger activity windows so that some users are new and some have lapsed. User 1 produces a third of all events.
    user_id = 1 if rng.random() < 0.33 else rng.randint(2, 40)
    day_offset = rng.randint(0, 92) if user_id < 6 else user_id * 2 + rng.randint(0, 12)
    event_time = utc("2024-12-30T23:00") + timedelta(
        days=day_offset, minutes=rng.choice([0, 30, 60, 91])
    )
    repo_id = rng.choice([10, 11, 12]) if user_id < 25 else 100 + user_id // 3
    event_json = event(
        event_id,
        user=maybe_inject_edge_case(user_id, _EDGE_CASE_IDS),
        repo=(
            maybe_inject_edge_case(repo_id, _EDGE_CASE_IDS) if user_id < 25 else repo_id
        ),
        kind=maybe_inject_edge_case(rng.choice(_TYPES), _EDGE_CASE_TYPES),
        at=maybe_inject_edge_case(
            f"{event_time:%Y-%m-%dT%H:%M:%SZ}",
            _EDGE_CASE_TIMESTAMPS if user_id % 2 else [None],
        ),
        login=maybe_inject_edge_case(f"User{user_id}", _EDGE_CASE_NAMES),
        name=(
            maybe_inject_edge_case(f"Acme/Repo{repo_id % 11}", _EDGE_CASE_NAMES)
            if repo_id != 12
            else None
        ),
    )
    extra_fields = [
        '"actor":null',
        '"actor":"ghost"',
        '"repo":[{"id":10}]',
        '"type":"WatchEvent"',
        '"Type":"ForkEvent"',
        '"payload":{"id":"7","type":"Bug","size":2.5,"size":null,"repo":{"id":1},"tags":["a","{"],"":false}',
        ' "note" : "line\\nbreak \\u2028   \u0085 \\"q\\": 1"',
    ]
    return (
        f"{event_json[:-1]},{rng.choice(extra_fields)}}}"
        if rng.random() < 0.15
        else event_json
    )


def _raw_events(rng: random.Random, lake_files: list[tuple]) -> list[tuple]:
    load_times = ["2025-02-01T02:30", "2025-03-07T02:10"]
    load_times += ["2025-03-13T02:10", "2025-03-13T02:09:59.999999", "2025-03-14T02:10"]
    load_times += [
        "2025-03-15T00:00",
        "2025-03-25T06:00",
        "2025-03-30T06:00",
        "2025-03-31T02:00:00.25",
    ]
    paths = [None, "elsewhere/b.ndjson", *(path for path, _, _ in lake_files[::4])]
    payloads = [
        *(_event(rng, event_id) for event_id in range(700)),
        *_BAD_LINES,
        None,
        "",
    ]
    rows = [
        make_raw_row(event_id, payload, rng.choice(load_times), rng.choice(paths))
        for event_id, payload in enumerate(payloads)
    ]
    return rows + [
        make_raw_row(
            7001, event(7001), "2025-03-30T06:00", lake_path("steady", "same")
        ),
        make_raw_row(
            7002,
            event(7002, login="old"),
            "2025-03-25T06:00",
            lake_path("steady", "rewritten"),
        ),
        make_raw_row(
            7003, event(7003), "2025-03-25T05:59:59.999999", lake_path("stale", "a")
        ),
    ]


def _lake_files(rng: random.Random) -> list[tuple]:
    def generate_content() -> str:
        lines = [_event(rng, rng.randint(660, 760)) for _ in range(rng.randint(0, 6))]
        lines += rng.sample(
            ["", " \t", f' {{"id":{rng.randint(690, 710)}}}\t'], rng.randint(0, 2)
        )
        lines += rng.sample(_BAD_LINES, 2) if rng.random() < 0.06 else []
        rng.shuffle(lines)
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        return line_ending.join(lines) + rng.choice(["", line_ending])

    hours = ["2025-03-15T23", "2025-03-16T00", "2025-03-27T23", "2025-03-28T00"]
    paths = [
        lake_path(org, name, hour)
        for org in _ORGS
        for hour in hours
        for name in ("events-9", "events-10")
    ]
    paths += [
        "source=github/org=acme/loose.ndjson",
        "source=github/org=acme/year=2025/month=02/day=30/hour=10/a.ndjson",
        "source=github/org=acme/year=2025/month=03/day=20/hour=10/in/deep/folders/a.ndjson",
        "source=github/org=/a.ndjson",
        "source=github/org=acme.ndjson",
        "source=github/org=acme/a.NDJSON",
        "source=github/org=acme/a.ndjson.tmp",
        f"backup/{lake_path('acme', 'a')}",
        *(
            lake_path("names", name)
            for name in ("_b", ".c", "_tmp/d", "e-10:00", "/f", "../g", "%/h")
        ),
        "logs//x.txt",
        "source=github/org=acme/",
    ]
    files = {path: generate_content() for path in paths} | {
        lake_path("broken", "a"): "",
        lake_path("broken", "b"): "\n".join([event(8001), *_BAD_LINES]),
        lake_path("broken", "c"): event(8002),
        lake_path("steady", "same"): event(7001),
        lake_path("steady", "rewritten"): event(7002),
    }
    return [
        (path, utc(f"2025-03-{rng.randint(24, 31)}"), content)
        for path, content in files.items()
    ]


def _feed_pages(rng: random.Random) -> list[tuple]:
    pages = []
    for org in _ORGS:
        latest_id = 990
        for poll_id in range(1, 13):
            latest_id += rng.choice([0, 1, 3, 14])
            ids = list(range(latest_id, latest_id - 9, -1))
            if rng.random() < 0.3:
                ids.insert(rng.randint(1, 4), ids.pop(0))
            for page_no, start in ((1, 0), (2, 3), (5, 6)):
                elements = [
                    _event(rng, event_id) for event_id in ids[start : start + 4]
                ]
                if rng.random() < 0.12:
                    elements.insert(rng.randint(0, 3), rng.choice(_BAD_ELEMENTS))
                body = (
                    rng.choice(_BAD_BODIES)
                    if rng.random() < 0.12
                    else "[\n " + ",\n ".join(elements) + "\n]"
                )
                fetched_at = (
                    f"2025-03-{18 + poll_id}T{rng.choice(['09:59', '10:20', '10:40'])}"
                )
                status = rng.choice([200] * 19 + [502])
                num_copies = rng.choice([1, 1, 3])
                pages += [
                    make_page(org, poll_id, page_no, body, status, fetched_at)
                ] * num_copies
    rng.shuffle(pages)
    return pages
