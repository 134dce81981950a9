"""Fallback parser for response bodies that Spark's JSON parser rejects.

Spark rejects some valid JSON: very large bodies, very long strings, keys or numbers, deep nesting and duplicate
keys. This parser enforces only the JSON grammar. It is slower, so it runs only on the rejected bodies.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbside.schema import ENVELOPE_KEYS, FIELDS, TEXT_RECORD_SCHEMA

# Field that preserves a record's raw JSON when a JSON reader might be unable to parse it directly.
RAW_JSON_FIELD = "_as_sent"

_PAGE_SCHEMA = f"""
    shape string, elements array<struct<text string, fields struct<{TEXT_RECORD_SCHEMA}>, members map<string, string>>>
"""
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NON_STRING_SCALAR_PATTERN = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
_TOKEN_PATTERN = re.compile(
    rf"[ \t\n\r]*+(?:(?P<s>{_STRING_PATTERN})|(?P<v>{_NON_STRING_SCALAR_PATTERN})|([\[\]{{}}:,]))"
)
_TOKEN_WHITESPACE_PATTERN = re.compile(rf"({_STRING_PATTERN})|[ \t\n\r]++")
# Token types that can start a value: string, non-string scalar, array or object.
_VALUE_START_TOKENS = "sv[{"
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "[": "list",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
# JSON shorter than this cannot exceed any of Spark's parser limits.
_SAFE_LENGTH = 1000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_strict_json(body: Column) -> Column:
    """Parse a body into its ``shape`` and record array ``elements``, or null if it is null or invalid JSON.

    Each record has its JSON ``text``, its ``fields`` and the types of its ``members``. Other elements are null.
    """
    page_type = DataType.fromDDL(_PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_type)

    def parse_batch(bodies: pa.Array) -> pa.Array:
        raw_bodies = bodies.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [
                _parse_page(body.decode(errors="replace")) if body else None
                for body in raw_bodies
            ],
            arrow_type,
        )

    # Mark the UDF as nondeterministic; otherwise filtering on its result makes Spark evaluate it twice.
    return F.arrow_udf(parse_batch, page_type).asNondeterministic()(body)


def _parse_page(body: str) -> dict | None:
    body = body.strip(" \t\n\r")
    try:
        children = _split_children(body)
    except ValueError:
        return None
    shape = "list"
    if not body.startswith("["):
        members = dict(children)
        shape = next(
            (key for key in ENVELOPE_KEYS if members.get(key, "").startswith("[")),
            "no_list",
        )
        children = _split_children(members[shape]) if shape in ENVELOPE_KEYS else []
    return {
        "shape": shape,
        "elements": [
            _parse_record(text) if text[0] == "{" else None for _, text in children
        ],
    }


def _parse_record(text: str) -> dict:
    text = _TOKEN_WHITESPACE_PATTERN.sub(r"\1", text)
    members = dict(_split_children(text))
    non_null_fields = {
        name: members[name] for name in FIELDS if members.get(name, "null") != "null"
    }
    fields = {
        name: _decode_string(value) if value[0] == '"' else value
        for name, value in non_null_fields.items()
    }
    return {
        "text": (
            text
            if len(text) < _SAFE_LENGTH
            else json.dumps({**fields, RAW_JSON_FIELD: text}, ensure_ascii=False)
        ),
        "fields": fields,
        "members": {
            name: _TYPE_BY_FIRST_CHARACTER.get(value[0], "number")
            for name, value in members.items()
        },
    }


def _decode_string(literal: str) -> str:
    return json.loads(literal).encode(errors="replace").decode()


def _split_children(text: str) -> list[tuple[str | None, str]]:
    """Return the key, if any, and raw text of each direct child of a JSON value; raise ``ValueError`` if invalid."""
    children, bracket_stack = [], []
    allowed_tokens = _VALUE_START_TOKENS
    expects_key = False
    position = 0
    key = None
    value_start = 0
    while allowed_tokens:
        token = _TOKEN_PATTERN.match(text, position)
        if (
            not token
            or (token_type := token.lastgroup or token[token.lastindex])
            not in allowed_tokens
        ):
            raise ValueError(f"Not JSON at character {position}.")
        position = token.end()
        if token_type == "s" and expects_key:
            allowed_tokens = ":"
            expects_key = False
            key = _decode_string(token["s"]) if len(bracket_stack) == 1 else key
            continue
        if token_type in _VALUE_START_TOKENS and len(bracket_stack) == 1:
            value_start = token.start(token.lastindex)
        if token_type in "[{":
            bracket_stack.append("]" if token_type == "[" else "}")
        if token_type in "[{,:":
            expects_key = token_type != ":" and bracket_stack[-1] == "}"
            allowed_tokens = ("s" if expects_key else _VALUE_START_TOKENS) + (
                bracket_stack[-1] if token_type in "[{" else ""
            )
            continue
        if token_type in "]}":
            bracket_stack.pop()
        if len(bracket_stack) == 1:
            children.append((key, text[value_start:position]))
        allowed_tokens = f",{bracket_stack[-1]}" if bracket_stack else ""
    if position < len(text):
        raise ValueError(f"Text after the end, at character {position}.")
    return children
