"""Strict, lossless JSON parsing built on ``from_json``.

This module works around two ``from_json`` behaviours that are unsafe for a loader:

- It ignores trailing content, so ``{"id": 1} junk`` is accepted. To detect this, the input is parsed
  as the first element of an array whose second and last element must be a *sentinel*. The sentinel
  is either a character absent from the input or the input's hash, so it cannot be forged.
- It reformats values returned as strings: ``1.50`` becomes ``1.5``, long decimals lose precision, and
  the string ``"7"`` is indistinguishable from the number. Such literals are *wrapped* in marker
  objects before parsing and unwrapped afterwards.

A typical event is parsed once. Only rows with an ambiguous first parse take the slower fallback path.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql.types import StructType

from signalmill.functions.syntax import let, quoted

# Randomly generated so that input documents cannot forge it.
_MARKER = f"m{secrets.token_hex(8)}"
# This is the only valid JSON encoding of U+0001, so a substring search is enough to detect it.
_SENTINEL_CHARACTER = r"\u0001"
_VALUE = f"get(sealed.{_MARKER}, 0)"
_SEAL = f"get(sealed.{_MARKER}, 1)"

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxNestingDepth', '100000', 'maxNumLen', '100000', 'columnNameOfCorruptRecord', 'corrupt')"
)

_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}"'
_KEY_PATTERN = rf"{_STRING_PATTERN}\s*+(?=:)"
_UNSTABLE_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=\s*[,\]}])"
)
_STABLE_TEXT_PATTERN = rf'(?:{_KEY_PATTERN}|:\s*+{_STRING_PATTERN}|(?!{_UNSTABLE_NUMBER_PATTERN})(?:\d++|[^"]))*+'


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value, ignoring surrounding whitespace."""
    values = _from_json(f"""concat('[', {text}, ',"', seal, '"]')""", "array<string>")
    return let("seal", f"sha2({text}, 256)", f"slice({values}, 2, 2) <=> array(seal)")


def parsing_steps(
    text: str, schema: StructType, name: str, verbatim: Sequence[str] | None = None
) -> list[str]:
    """Return column expressions that, applied in order, parse a JSON object into ``name`` (null for other input).

    ``schema`` must start with a string field and contain only strings and structs of strings. A string
    field holds the content of a JSON string or the JSON text of any other value. It is null if the key is
    missing, the value is JSON null, or the parent is not an object. For duplicate keys, the last value wins.

    If ``verbatim`` lists fields, only those are checked, so numbers in the other fields may be reformatted.
    """
    return [
        f"{_parse_object_with_sentinel(text, schema)} AS sealed",
        f"{_unwrap_or_reparse(text, schema, verbatim)} AS {name}",
    ]


def parse_objects(text: str, schema: StructType) -> str:
    """Parse each element of a JSON array as in :func:`parsing_steps`. Non-array input yields null."""
    first_field = schema.names[0]
    envelope = _parse_with_sentinel(
        text,
        f"array<{schema.simpleString()}>",
        f'[{{"{first_field}":"{_SENTINEL_CHARACTER}"}}]',
    )
    is_valid = _is_valid_parse(text, f"get({_SEAL}, 0).{first_field}")
    all_verbatim = f"forall({_VALUE}, parsed -> parsed IS NOT NULL AND {_is_verbatim('parsed', _leaf_paths(schema))})"
    parsed_element = let(
        "sealed",
        _parse_object_with_sentinel("element", schema),
        _unwrap_or_reparse("element", schema),
    )
    fallback = f"transform({array_elements(text)}, element -> {parsed_element})"
    return let(
        "sealed", envelope, f"if({is_valid} AND {all_verbatim}, {_VALUE}, {fallback})"
    )


def array_elements(text: str) -> str:
    """Split a JSON array into single-line JSON strings, preserving each value. Non-array input yields null."""

    def parse_elements(source: str) -> str:
        arrays = _from_json(
            f"""concat('[', {source}, ',["', seal, '"]]')""", "array<array<string>>"
        )
        validated_array = let(
            "arrays",
            arrays,
            "if(slice(arrays, 2, 2) = array(array(seal)), arrays[0], NULL)",
        )
        return let("seal", f"sha2({text}, 256)", validated_array)

    unstable_number_pattern = quoted(r"[-+.eE]\d++\s*+[,\]}]")
    escaped_brace = quoted(r'"\u007')
    can_use_fast_path = f"""
        forall(items, item -> startswith(item, '{{'))
        AND NOT (contains({text}, '"{{') OR contains({text}, {escaped_brace}))
        AND NOT {text} RLIKE {unstable_number_pattern}"""
    fallback = f"transform({parse_elements(_wrap_literals(text))}, item -> coalesce({_unwrap_literals('item')}, 'null'))"
    return let(
        "items",
        parse_elements(text),
        f"if(items IS NULL OR ({can_use_fast_path}), items, {fallback})",
    )


def skeleton(text: str) -> str:
    """Replace every string value in well-formed JSON with ``" 0"`` and every number with ``0``.

    Documents with the same structure share a skeleton, so they can be grouped and counted before parsing.
    """
    pattern = rf'\G((?:[^"\d-]++|{_KEY_PATTERN})*+)(?:("){_STRING_CONTENT_PATTERN}"|[-+.eE\d]++)'
    return f"regexp_replace({text}, {quoted(pattern)}, '$1$2 0$2')"


def object_fields(text: str) -> str:
    """Parse a JSON object into an array of ``(key, value)`` strings, keeping the last value of duplicate keys."""
    entries = f"map_entries({_from_json(text, 'map<string,string>')})"
    has_later_duplicate = (
        "array_contains(slice(entries.key, i + 2, array_size(entries)), entry.key)"
    )
    return let(
        "entries", entries, f"filter(entries, (entry, i) -> NOT {has_later_duplicate})"
    )


def skeleton_type(value: str) -> str:
    """Return the JSON type of a value extracted from a :func:`skeleton` by :func:`object_fields`."""
    return f"""CASE left(coalesce({value}, 'null'), 1)
        WHEN ' ' THEN 'string' WHEN '0' THEN 'number' WHEN 'n' THEN 'null'
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'boolean' END"""


def _from_json(text: str, schema: str) -> str:
    return f"from_json({text}, {quoted(schema)}, {_JSON_OPTIONS})"


def _parse_with_sentinel(text: str, data_type: str, sentinel: str) -> str:
    """Parse the text and sentinel as ``data_type``. The enclosing struct flags any parse error Spark suppressed."""
    document = f"""concat('{{"{_MARKER}":[', {text}, {quoted("," + sentinel + "]}")})"""
    return _from_json(document, f"{_MARKER} array<{data_type}>, corrupt string")


def _parse_object_with_sentinel(text: str, schema: StructType) -> str:
    return _parse_with_sentinel(
        text, schema.simpleString(), f'{{"{schema.names[0]}":"{_SENTINEL_CHARACTER}"}}'
    )


def _is_valid_parse(text: str, sentinel: str) -> str:
    is_sentinel_valid = (
        f"{sentinel} = chr(1) AND NOT contains({text}, {quoted(_SENTINEL_CHARACTER)})"
    )
    return f"sealed.corrupt IS NULL AND array_size(sealed.{_MARKER}) = 2 AND {is_sentinel_valid}"


def _is_verbatim(struct: str, fields: Sequence[str]) -> str:
    """Check that no field could be a number reformatted by Spark, or an array or object containing one."""

    def may_be_reformatted(value: str) -> str:
        looks_numeric = f"""contains({value}, '.') OR {value} IN ('0', '"Infinity"', '"-Infinity"')"""
        return f"if({value} < ':', {looks_numeric}, startswith({value}, '[') OR startswith({value}, '{{'))"

    return f"({' OR '.join(may_be_reformatted(f'{struct}.{field}') for field in fields)}) IS NOT TRUE"


def _leaf_paths(schema: StructType) -> list[str]:
    return [
        f"{field.name}.{nested_name}" if nested_name else field.name
        for field in schema
        for nested_name in (
            field.dataType.names if isinstance(field.dataType, StructType) else [None]
        )
    ]


def _unwrap_or_reparse(
    text: str, schema: StructType, verbatim: Sequence[str] | None = None
) -> str:
    """Return the parsed value in ``sealed`` if it is valid and lossless; otherwise fall back to reparsing the text."""
    is_valid = _is_valid_parse(text, f"{_SEAL}.{schema.names[0]}")
    object_start_pattern = quoted(r"\A\s*\{")
    return f"""CASE
        WHEN {is_valid} AND {_is_verbatim(_VALUE, verbatim or _leaf_paths(schema))} THEN {_VALUE}
        WHEN {text} RLIKE {object_start_pattern} AND {is_json(text)} THEN {_parse_object_fallback(text, schema)} END"""


def _parse_object_fallback(text: str, schema: StructType) -> str:
    """Parse a well-formed object that has numbers Spark would reformat, or non-object values in struct fields."""

    def unwrap_struct(struct: str, fields: StructType) -> str:
        values = []
        for field in fields:
            value = f"{struct}.{field.name}"
            if isinstance(field.dataType, StructType):
                value = f"if(startswith(flat.{field.name}, '{{'), {unwrap_struct(value, field.dataType)}, NULL)"
            else:
                value = _unwrap_literals(value)
            values.append(f"'{field.name}', {value}")
        return f"named_struct({', '.join(values)})"

    # Prefix strings that start with a brace, so that a leading brace in a field read as text always means an object.
    leading_brace_pattern = quoted(r'"(?=\{|\\u007[bB])')
    disambiguated_json = f"""regexp_replace(boxed, {leading_brace_pattern}, '"_')"""
    flat = _from_json(
        disambiguated_json, ", ".join(f"{name} string" for name in schema.names)
    )
    typed = _from_json("boxed", schema.simpleString())
    return let(
        "boxed",
        _wrap_literals(text),
        let("flat", flat, let("typed", typed, unwrap_struct("typed", schema))),
    )


def _wrap_literals(text: str) -> str:
    """Wrap ``1.50`` as ``{"<marker>1.50":""}``, and a string ``"a"`` in an array as ``{"<marker>":"a"}``."""
    pattern = rf'\G({_STABLE_TEXT_PATTERN})(?:({_UNSTABLE_NUMBER_PATTERN})|"({_STRING_CONTENT_PATTERN})")'
    return f"""regexp_replace({text}, {quoted(pattern)}, '$1{{"{_MARKER}$2":"$3"}}')"""


def _unwrap_literals(text: str) -> str:
    pattern = rf'\{{"{_MARKER}(?:":({_STRING_PATTERN})|([^"]+)":"")\}}'
    return f"regexp_replace({text}, {quoted(pattern)}, '$1$2')"
