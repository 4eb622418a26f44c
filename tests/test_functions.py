"""Tests for scalar SQL expressions and settings."""

from datetime import date, datetime, timedelta, timezone

import pytest

from signalmill import Settings
from signalmill.functions import casts, lake_paths, scoring, utc
from signalmill.functions.syntax import quoted
from signalmill.settings import ACTION_WEIGHTS
from tests.builders import make_df, lake_path, naive_utc
from tests.comparing import collect_sorted_rows


@pytest.fixture
def check(spark):
    def assert_results(expression: str, expected: dict) -> None:
        df = make_df(spark, [(text,) for text in expected], "x string")
        assert (
            dict(collect_sorted_rows(df.selectExpr("x", f"{expression} AS result")))
            == expected
        )

    return assert_results


def test_to_integer_accepts_only_signed_ascii_digits_within_64_bits(check):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775808",
        "1.0",
        "1e3",
        "\t1",
        "1\n",
        "٣",
        "1 2",
        "+",
        "",
        None,
    ]
    check(casts.to_integer("x"), valid | dict.fromkeys(invalid))


def test_to_utc_timestamp_accepts_only_one_format(check):
    valid = {
        f"{text}Z": naive_utc(text)
        for text in (
            "2024-02-29T23:59:59",
            "0001-01-01T00:00:00",
            "1582-10-10T00:00:00",
        )
    }
    invalid = [
        "2025-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00+00:00",
    ]
    check(
        casts.to_utc_timestamp("x"),
        valid | dict.fromkeys([*invalid, " 2025-01-01T00:00:00Z", "2025-01-01", None]),
    )


def test_names_and_types_normalize_case_and_trim_spaces_but_keep_tabs(check):
    check(
        casts.normalise_name("x"),
        {" ÉVA\t ": "éva\t", "ΟΔΟΣ": "οδος", " ": "", None: None},
    )
    check(
        casts.normalise_event_type("x"),
        {" pushEvent ": "PUSHEVENT", "straße": "STRASSE"},
    )


def test_only_configured_event_types_have_nonzero_weight(check):
    unweighted_types = ["FORKEVENT", "PULLREQUESTREVIEWEVENT", "PUSHEVENT\t", "", None]
    assert sorted(ACTION_WEIGHTS.values()) == [1, 1, 2, 2, 2, 3, 5]
    check(
        scoring.action_weight("x", ACTION_WEIGHTS),
        {**ACTION_WEIGHTS, **dict.fromkeys(unweighted_types, 0)},
    )
    check(
        scoring.is_meaningful_action("x", ACTION_WEIGHTS),
        dict.fromkeys(ACTION_WEIGHTS, True) | dict.fromkeys(unweighted_types, False),
    )


def test_action_weight_handles_empty_mapping_and_special_characters(check):
    check(scoring.action_weight("x", {}), {"PUSHEVENT": 0})
    check(scoring.action_weight("x", {"IT'S \\": 4}), {"IT'S \\": 4, "IT": 0})


def test_quoted_string_literal_round_trips(spark):
    text = 'it\'s \\n ${spark.app.name} "é"\n'
    assert spark.range(1).selectExpr(quoted(text)).first()[0] == text


def test_date_and_hour_use_utc_before_and_after_epoch(check):
    timestamp = casts.to_utc_timestamp("x")
    check(
        utc.utc_date(timestamp),
        {
            "2025-03-02T00:00:00Z": date(2025, 3, 2),
            "1969-12-31T23:59:59Z": date(1969, 12, 31),
        },
    )
    check(
        utc.start_of_hour(timestamp),
        {"1969-12-31T23:59:59Z": naive_utc("1969-12-31T23:00")},
    )


def test_parses_org_and_hour_from_lake_paths(check):
    valid_path = lake_path("acme-labs", "a", "2025-03-20T07")
    bad_org_paths = [
        "source=github/org=/a.ndjson",
        "source=github/org=acme",
        f"backup/{valid_path}",
    ]
    bad_hour_paths = [
        valid_path.replace("day=20", "day=32"),
        valid_path.replace("hour=07", "hour=7"),
        "2025-03-20T07:00:00Z",
    ]
    check(
        lake_paths.path_org("x"),
        {valid_path: "acme-labs"} | dict.fromkeys(bad_org_paths),
    )
    check(
        lake_paths.path_hour("x"),
        {valid_path: naive_utc("2025-03-20T07:00")}
        | dict.fromkeys(bad_org_paths + bad_hour_paths),
    )
    check(lake_paths.path_batch_name("x"), {valid_path: "a"})
    check(
        lake_paths.is_event_file("x"),
        {valid_path: True}
        | dict.fromkeys(
            [*bad_org_paths, valid_path.upper(), f"{valid_path}.tmp"], False
        ),
    )


def test_batch_paths_are_zero_padded_and_prevent_path_traversal(check):
    path = lake_paths.batch_path(
        "x", "TIMESTAMP '2025-03-04 05:59:59Z'", lake_paths.batch_name("'9'", "'7'")
    )
    name = "events-latest-9-oldest-7"
    check(
        path,
        {
            "a": lake_path("a", name, "2025-03-04T05"),
            "a/../b": lake_path("a%2F..%2Fb", name, "2025-03-04T05"),
        },
    )


def test_window_is_based_on_utc_run_date():
    settings = Settings(
        as_of=datetime(2025, 4, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    )
    assert (settings.run_date, settings.window_start) == (
        date(2025, 3, 31),
        date(2025, 3, 1),
    )


@pytest.mark.parametrize(
    "wrong",
    [{"as_of": datetime(2025, 4, 1)}, {"window_days": -1}, {"lookback_days": -1}],
)
def test_settings_reject_invalid_values(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)
