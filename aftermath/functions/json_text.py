"""Strict JSON parsing that can preserve each value's JSON type and literal text.

On its own, `from_json` ignores content after the first value, treats 5 and "5" the same, and cannot
distinguish null from a missing key. Where the last two matter, the text is first *tagged*: every
scalar is rewritten as a string that encodes its original type.

    "Ransomware"  ->  ":Ransomware"      2024.0  ->  "2024.0:"      null  ->  "null:"

`from_json` then validates the structure and resolves escapes and duplicate keys (keeping the last).
A nested object or array is returned as tagged text. Unquoted NaN, Infinity and -Infinity are
accepted as numbers because Python clients send them.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aftermath.functions.binding import let

_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_BARE_VALUE = rf"({_NUMBER}|true|false|null|NaN|-?Infinity)(?!\s*+:)"
_NEXT_SCALAR = rf"\G([\s{{}}\[\],:]*+)(?:{_STRING}|{_BARE_VALUE})"

# The parser rejects keys over 50,000 characters and cannot return values nested over 1,000 deep.
_WHOLE_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_LONG_KEY = r'"(?:[^"\\]|\\.){10000,}+"(?=\s*+:)'
_COLON_BEFORE_NESTED = r":(?=\s*+[{\[])"

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNestingDepth": str(2**31 - 1),
}

# Randomized so that input data cannot spoof the sentinel.
_SENTINEL = f"mark{uuid.uuid4().hex[:12]}"


def parse_untyped_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse `keys` into a struct of strings; null unless the text is exactly one JSON object."""
    schema = _string_struct_ddl([*keys, _SENTINEL])
    items = _parse_with_sentinel(text, schema, f'{{"{_SENTINEL}": 0}}')
    return let(
        items, lambda arr: F.when(F.isnotnull(F.get(arr, 1)[_SENTINEL]), F.get(arr, 0))
    )


def parse_tagged_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse like `parse_untyped_object`, but with tagged values. Read them with `get_field`.

    Nested values are returned as `[]`. The original is moved to an unused key, where the parser
    still validates it at any depth.
    """
    flat = _replace_outside_strings(
        _tag_scalars(text), _COLON_BEFORE_NESTED, ':"[]","":'
    )
    return parse_untyped_object(flat, [f":{key}" for key in keys])


def parse_tagged_value(text: Column) -> Column:
    """Return the tagged value if the text is exactly one JSON value of any type, otherwise null."""
    items = _parse_with_sentinel(_tag_scalars(text), "string", f'"{_SENTINEL}"')
    return let(items, lambda arr: F.when(F.get(arr, 1) == _SENTINEL, F.get(arr, 0)))


def get_field(parsed: Column, key: str) -> Column:
    """Return a key's tagged value from a `parse_tagged_object` result, or null if it is missing."""
    return parsed[f":{key}"]


def get_nested_field(tagged: Column, key: str) -> Column:
    """Like `get_field`, for an object that is itself a tagged value."""
    parsed = F.from_json(tagged, _string_struct_ddl([f":{key}"]), _STRICT)
    return F.when(is_object(tagged), get_field(parsed, key))


def string_value(tagged: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return F.when(tagged.startswith(":"), F.substr(tagged, F.lit(2)))


def bare_token(tagged: Column) -> Column:
    """Return the literal text of a number, boolean or null. Other types never yield such text."""
    return F.substring_index(tagged, ":", 1)


def is_object(tagged: Column) -> Column:
    return tagged.startswith("{")


def is_empty(tagged: Column) -> Column:
    """Check whether a value is {}, [], "", zero, false or null."""
    return tagged.rlike(
        r"^(?:\{\s*\}|\[\s*\]|(?:-?[0.]++(?:[eE][^:]++)?|false|null)?:)\z"
    )


def is_truncated(text: Column) -> Column:
    """Check whether the text has an unterminated string, array or object."""
    stripped = F.regexp_replace(text, _WHOLE_STRING, "")
    opened, closed = (
        F.regexp_count(stripped, F.lit(pattern)) for pattern in (r"[{\[]", r"[}\]]")
    )
    return stripped.contains('"') | (opened > closed)


def _tag_scalars(text: Column) -> Column:
    """Tag scalars. Rewrite very long keys as values, which are validated without a length limit."""
    tagged = F.regexp_replace(text, _NEXT_SCALAR, '$1"$3:$2"')
    return _replace_outside_strings(tagged, _LONG_KEY, '"":$2,""')


def _replace_outside_strings(text: Column, pattern: str, replacement: str) -> Column:
    """Replace matches that do not start inside a string literal. `$2` refers to the match."""
    prefix_pattern = rf'(?:(?!{pattern})(?:[^"]|{_WHOLE_STRING}))*+'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})({pattern})", f"$1{replacement}"
    )


def _string_struct_ddl(keys: Sequence[str]) -> str:
    return "struct<" + ", ".join(f"`{key}`: string" for key in keys) + ">"


def _parse_with_sentinel(text: Column, element_type: str, sentinel: str) -> Column:
    """Parse `[text, sentinel]` as an array. The sentinel is second only if `text` is one value."""
    wrapped = F.concat(F.lit(f'{{"{_SENTINEL}": ['), text, F.lit(f", {sentinel}]}}"))
    wrapper = F.from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>, corrupt string", _STRICT
    )
    return let(
        wrapper, lambda parsed: F.when(F.isnull(parsed["corrupt"]), parsed[_SENTINEL])
    )
