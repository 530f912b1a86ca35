"""Strict, lossless JSON parsing on top of `from_json`.

`from_json` alone is too permissive for a loader. It ignores trailing content after the first value,
cannot distinguish the string "{}" from an object, and reformats fractional numbers, so a tax code
sent as 12345678.0 would be stored as 1.2345678E7.

Input is therefore parsed in up to two passes. The fast path is a single `from_json` and handles
nearly every row. Only if it fails, or may have reformatted a value, does the fallback run. It first
*tags* the text, encoding each scalar as a string that records its type and original literal:

    {"a": "x", "b": 1.50, "c": null}   ->   {"a": "|x", "b": "1.50|", "c": "null|"}

Every function here takes and returns SQL expression strings. A parser covers dozens of fields, and
a string reaches the JVM in one Py4J call, whereas the equivalent Column tree needs thousands.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence

_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'columnNameOfCorruptRecord', 'fault')"
)

# Last key of the wrapper object. Randomized so that input cannot forge the end of the wrapper.
_SENTINEL_KEY = f"sealed_{secrets.token_hex(8)}"

# Patterns for string content and numbers in the JSON grammar (RFC 8259).
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# Captures punctuation, booleans and keys (1) up to the next string (2), number or null (3).
_NEXT_SCALAR = rf'\G((?:[^"\dn-]++|"{_STRING_CONTENT}"\s*+:)*+)(?:"({_STRING_CONTENT})"|({NUMBER}|null)(?!\s*+:))'
# Captures an object key (1), a tagged string (2, 3) or another tagged scalar (4).
_TAGGED_TOKEN = rf'("{_STRING_CONTENT}":)|(")\|({_STRING_CONTENT}")|"([^"|]++)\|"'
# Matches the decimal point of a nested Spark-formatted double, not a dot in a time or phone number.
_DECIMAL_POINT = r'\.(?=\d++(?:E-?\d++)?[,}\]])(?<=(?:[,\[{ ]|":)-?\d{1,7}\.)'
# Captures an escaped backslash (1) or half a surrogate pair (2) in double-escaped JSON.
_ESCAPED_SURROGATE = r"(\\\\\\\\)|\\(\\uD[89A-F])"


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that the value is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def struct_of_strings(names: Iterable[str], **other_types: str) -> str:
    """Build a struct DDL type with `names` as string fields, plus the fields in `other_types`."""
    field_types = {**dict.fromkeys(names, "string"), **other_types}
    return f"struct<{', '.join(f'`{name}`: {type_}' for name, type_ in field_types.items())}>"


def parse_strict_object(text: str, type_: str) -> str:
    """Parse `text` as a struct or map; NULL unless it is exactly one JSON object matching `type_`.

    The text is embedded in a wrapper object, which only parses cleanly through to its sentinel key
    if there is no trailing content.
    """
    wrapped = f"""concat('{{"framed":[', {text}, ',null],"{_SENTINEL_KEY}":true}}')"""
    schema = f"framed array<{type_}>, {_SENTINEL_KEY} boolean, fault string"
    return let(
        "frame",
        f"from_json({wrapped}, '{schema}', {_STRICT_OPTIONS})",
        f"IF(frame.{_SENTINEL_KEY} AND frame.fault IS NULL AND size(frame.framed) = 2,"
        " frame.framed[0], NULL)",
    )


def may_be_reformatted(text: str, arrays: Sequence[str]) -> str:
    """Check whether fast-path parsing of `text` may have altered any string in `arrays`.

    The fast path reformats fractions and exponents, turns -0 into 0, and escapes characters beyond
    U+FFFF inside objects and arrays. Cheap comparisons rule out most values before any regex runs.
    """
    has_negative_zero = rf"{text} RLIKE r'-0[\s,}}\]]'"
    is_suspect = rf"""CASE
        WHEN value IS NULL THEN false
        WHEN value < 'A' THEN CASE
            WHEN value = '0' THEN {has_negative_zero}
            WHEN contains(value, ':') THEN false
            WHEN contains(value, '.') THEN value RLIKE r'^{NUMBER}\z'
            ELSE endswith(value, 'Infinity"') END
        WHEN startswith(value, '{{') OR startswith(value, '[') THEN
            value RLIKE r'{_DECIMAL_POINT}' OR contains(value, 'Infinity"')
            OR contains(value, r'\uD') OR {has_negative_zero}
        ELSE false END"""
    values = ", ".join(f"coalesce({array}, array())" for array in arrays)
    return f"exists(concat({values}), value -> {is_suspect})"


def has_overflowed(arrays: Sequence[str]) -> str:
    """Check whether any number in `arrays` overflowed a double to infinity on the fast path."""
    infinities = ('"Infinity"', '"-Infinity"')
    return " OR ".join(
        f"array_contains({array}, '{literal}')"
        for array in arrays
        for literal in infinities
    )


def has_long_number(text: str) -> str:
    """Check whether `text` may contain a number that would not round-trip through a double."""
    return rf"{text} RLIKE r'[:,\[]\s*+-?+(?:[\d.]{{17}}|[\d.]++[eE])'"


def tag_scalars(text: str) -> str:
    """Tag the scalars in `text`. Valid JSON stays valid, and invalid JSON stays invalid."""
    return f"""regexp_replace({text}, r'{_NEXT_SCALAR}', '$1"$3|$2"')"""


def _untag(container: str) -> str:
    """Convert a tagged object or array to compact JSON with minimal escaping."""
    untagged = f"regexp_replace({container}, r'{_TAGGED_TOKEN}', '$1$2$3$4')"
    # Spark escapes characters beyond U+FFFF as surrogate pairs. Decode them by parsing the text as
    # the content of a JSON string, with all other escapes double-escaped to preserve them.
    escaped = (
        f"regexp_replace(to_json(array({untagged})), r'{_ESCAPED_SURROGATE}', '$1$2')"
    )
    return f"from_json({escaped}, 'array<string>')[0]"


def as_string(tagged: str) -> str:
    """Decode a tagged value to a plain string: strings unquoted, null as NULL, all else as JSON."""
    return f"""CASE
        WHEN startswith({tagged}, '|') THEN substr({tagged}, 2)
        WHEN {tagged} = 'null|' THEN NULL
        WHEN endswith({tagged}, '|') THEN substring_index({tagged}, '|', 1)
        ELSE {_untag(tagged)} END"""


def as_json_text(tagged: str) -> str:
    """Decode a tagged value to compact JSON, preserving string quotes and the `null` literal."""
    return f"""CASE
        WHEN startswith({tagged}, '|') THEN btrim(to_json(array(substr({tagged}, 2))), '[]')
        WHEN endswith({tagged}, '|') THEN substring_index({tagged}, '|', 1)
        ELSE {_untag(tagged)} END"""


def fields_as_strings(tagged: str, names: Sequence[str], **extra_fields: str) -> str:
    """Decode a struct of tagged values to a struct of plain strings and append `extra_fields`."""
    fields = {
        name: f"plain[{index}]" for index, name in enumerate(names)
    } | extra_fields
    values = ", ".join(f"{tagged}.`{name}`" for name in names)
    struct_args = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    decoded = f"transform(array({values}), member -> {as_string('member')})"
    return f"IF({tagged} IS NULL, NULL, {let('plain', decoded, f'named_struct({struct_args})')})"


def is_array_or_absent(tagged: str) -> str:
    """Check whether a tagged value is an array, null or missing."""
    return f"({tagged} IS NULL OR {tagged} = 'null|' OR startswith({tagged}, '['))"


def parse_object_array(tagged: str, names: Sequence[str]) -> str:
    """Parse a tagged array into structs of plain strings. Non-object elements become NULL.

    Non-array input yields NULL.
    """
    item_struct = let(
        "object",
        f"IF(startswith(item, '{{'), from_json(item, '{struct_of_strings(names)}'), NULL)",
        fields_as_strings("object", names),
    )
    items = f"IF(startswith({tagged}, '['), from_json({tagged}, 'array<string>'), NULL)"
    return f"transform({items}, item -> {item_struct})"


def parse_padded_entries(text: str) -> str:
    """Parse a JSON object into (key, value) structs, keeping the last entry for duplicate keys.

    A space is inserted after every quote before parsing. The parser skips it after a closing quote
    and keeps it after an opening one, which marks the strings at a tenth of the cost of tagging.
    Read the result with `decode_padded_key` and `padded_value_type`.
    """
    padded_map = parse_strict_object(
        f"""replace({text}, '"', '" ')""", "map<string, string>"
    )
    is_last = (
        "NOT array_contains(slice(members.key, at + 2, size(members)), member.key)"
    )
    return let(
        "members",
        f"map_entries({padded_map})",
        "IF(size(array_distinct(members.key)) = size(members), members,"
        f" filter(members, (member, at) -> {is_last}))",
    )


def decode_padded_key(key: str) -> str:
    """Recover the original field name from a key returned by `parse_padded_entries`."""
    return f"""replace(substr({key}, 2), '" ', '"')"""


def padded_value_type(value: str) -> str:
    """Return the JSON type of a value from `parse_padded_entries`."""
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, ' ') THEN 'string'
        WHEN startswith({value}, '{{') THEN 'object'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        ELSE 'number' END"""
