"""Fuzz the JSON expressions against Python's parser, using random documents and corrupted copies."""

import json
import random
from decimal import Decimal

import pytest

from signalmill import schemas
from signalmill.frames import with_chained_columns
from signalmill.functions import strict_json
from tests.builders import make_df

MALFORMED = object()

# Synthetic tokens for generating and corrupting test documents.
FIELD_NAMES = [
    "id",
    "id",
    "type",
    "created_at",
    "actor",
    "actor",
    "repo",
    "login",
    "name",
    "ID",
    "x",
    "\\u0069d",
    "",
]
NUMBERS = [
    "0",
    "-0",
    "7",
    "-12",
    "1.50",
    "1e3",
    "2E-2",
    "-0.0",
    "1e999",
    "0.12345678901234567890123",
    "9" * 30,
]
ESCAPED_STRINGS = ["\\ud83d\\ude00", '\\"', "\\\\", "a\\nb", '{\\"id\\":1}', "\\u007b}"]
SAMPLE_STRINGS = ["", "7", "1.5", "0", " a ", "é😀", *ESCAPED_STRINGS, "[1.5]"]
CORRUPTION_TOKENS = ["", *",]}[{\"':\t0.\\\f", " x", "NaN", "{}", ",{}", ",1", "/**/"]


class RawNumber(str):
    """A JSON number stored as its original source text."""


def load(text: str, number_type: type = RawNumber) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=number_type,
            parse_float=number_type,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def generate_random_json(
    rng: random.Random, depth: int, json_type: str | None = None
) -> str:
    whitespace = rng.choice(["", "", "", " ", "\n\t"])
    json_type = json_type or rng.choice(
        ["string", "string", "number", "word"]
        + ["object", "object", "array"] * (depth > 0)
    )
    if json_type == "object":
        fields = (
            f'"{rng.choice(FIELD_NAMES)}"{whitespace}:{generate_random_json(rng, depth - 1)}'
            for _ in range(rng.randint(0, 4))
        )
        text = "{" + ",".join(fields) + "}"
    elif json_type == "array":
        element_type = rng.choice(["object", None])
        text = (
            "["
            + ",".join(
                generate_random_json(rng, depth - 1, element_type)
                for _ in range(rng.randint(0, 3))
            )
            + "]"
        )
    else:
        tokens = {
            "string": [f'"{text}"' for text in SAMPLE_STRINGS],
            "number": NUMBERS,
            "word": ["true", "false", "null"],
        }
        text = rng.choice(tokens[json_type])
    return whitespace + text + whitespace


@pytest.fixture(scope="module")
def evaluate(spark):
    rng = random.Random(5)
    documents = [
        generate_random_json(rng, 3, rng.choice(["object", "array", None]))
        for _ in range(3000)
    ]
    for text in documents[:2000]:
        offset = rng.choice([0, len(text), rng.randint(0, len(text))])
        documents.append(
            text[:offset]
            + rng.choice(CORRUPTION_TOKENS)
            + text[offset + rng.choice([0, 0, 1, 1000]) :]
        )
    for sentinel in ("\\u0001", strict_json._MARKER):
        documents += [
            f'{{"id":"1"}},{{"id":"{sentinel}"}}]}} junk',
            f'[{{"id":"1"}}],[{{"id":"{sentinel}"}}]]}}',
            f'1,"{sentinel}"]',
        ]
        documents += [
            f'[1],["{sentinel}"]]',
            f'{{"id":"{sentinel}"}}',
            f'[{{"id":"{sentinel}"}}]',
        ]
    documents += [
        '{"id":1,"x":' + "[" * 400 + "]" * 400 + "}",
        '[{"id":1.0,"x":"' + 'ab\\"' * 100_000 + '"}]',
    ]
    df = make_df(spark, [(text,) for text in documents], "text string")
    return lambda *steps: [
        (row[0], row[-1]) for row in with_chained_columns(df, steps).collect()
    ]


def assert_fields_match(parsed, value, schema) -> None:
    """Check a parsed struct against the Python value of the same JSON."""
    for field in schema:
        expected = value.get(field.name) if isinstance(value, dict) else None
        actual = parsed[field.name] if parsed is not None else None
        if field.dataType.typeName() == "struct":
            assert_fields_match(actual, expected, field.dataType)
        elif expected is None or isinstance(expected, str):
            assert actual == expected
        else:
            assert load(actual) == expected


def test_is_json_accepts_exactly_one_strict_value(evaluate):
    for text, is_valid in evaluate(strict_json.is_json("text")):
        assert is_valid == (load(text) is not MALFORMED), text


def test_object_parsing_preserves_field_text(evaluate):
    for text, parsed in evaluate(
        *strict_json.parsing_steps("text", schemas.EVENT, "event")
    ):
        assert (parsed is not None) == isinstance(load(text), dict), text
        assert_fields_match(parsed, load(text), schemas.EVENT)


def test_parse_objects_reads_each_element(evaluate):
    for text, parsed in evaluate(strict_json.parse_objects("text", schemas.EVENT)):
        assert (parsed is not None) == isinstance(load(text), list), text
        for element, value in (
            zip(parsed, load(text), strict=True) if parsed is not None else ()
        ):
            assert (element is not None) == isinstance(value, dict), text
            assert_fields_match(element, value, schemas.EVENT)


def test_array_elements_preserves_values_as_single_line_json(evaluate):
    for text, elements in evaluate(strict_json.array_elements("text")):
        if isinstance(load(text), list):
            assert repr([load(element, Decimal) for element in elements]) == repr(
                load(text, Decimal)
            ), text
            assert not any("\n" in element for element in elements)
        else:
            assert elements is None, text


def test_skeleton_preserves_field_names_and_types(evaluate):
    type_names = {
        RawNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }
    fields_expr = strict_json.object_fields(strict_json.skeleton("text"))
    for text, actual in evaluate(
        f"transform({fields_expr}, f -> array(f.key, {strict_json.skeleton_type('f.value')}))"
    ):
        if isinstance(load(text), dict):
            assert sorted(actual) == sorted(
                [name, type_names[type(value)]] for name, value in load(text).items()
            ), text
