"""Parse the source's JSON responses into records.

A page's record array is either the body itself or the first of the envelope keys ``results``,
``data`` and ``rows`` that holds an array. The objects in that array are the records. Any other body,
including malformed JSON, yields no records.

Bodies are parsed into a ``VARIANT``. This module works around three behaviors of Spark's parser that
would otherwise drop records or produce incorrect ones:

* It ignores anything after the first complete value. The body is therefore wrapped in an array that
  ends in a sentinel, and is valid only if the sentinel is parsed as the second element.
* It normalizes numbers, e.g. ``40.70`` to ``40.7``. Numbers are therefore converted to sentinel-prefixed
  strings before parsing and restored to their original text afterwards.
* It rejects valid JSON that exceeds its limits. Rejected bodies therefore fall back to ``strict_json``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.schema import ARRIVAL_COLUMNS, ENVELOPE_KEYS, FIELDS, TEXT_RECORD_SCHEMA
from curbside.sources.strict_json import parse_strict_json

# Casting to this type succeeds for every JSON object and fails for any other value.
_EMPTY_STRUCT_TYPE = "struct< >"
# Maps variant types to JSON type names; any type not listed is a number.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "list",
    "OBJECT": "object",
}

_LIST_PATHS = {"list": "$[0]", **{key: f"$[0].{key}" for key in ENVELOPE_KEYS}}

# Unicode reserves these two noncharacters for internal use, so they do not occur in source data.
_NUMBER_SENTINEL = "\ufdd0\ufdef"

_STRINGS_AND_SYNTAX_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_END_OF_VALUE_PATTERN = r"\s*+[,}\]]"


def parse_bodies(pages: DataFrame, json_column: str = "body") -> DataFrame:
    """Parse ``json_column`` into ``document``, falling back to parsing the body into ``strictly_read``.

    Also adds ``shape``: ``list`` or the envelope key if the page has a record array, ``no_list`` if it is
    valid JSON without one, and ``invalid`` otherwise.
    """
    document = F.expr(
        f"""try_parse_json(concat('[', {json_column}, ',"{_NUMBER_SENTINEL}"]'))"""
    )
    is_rejected = ~F.try_variant_get("document", "$[1]", "string").eqNullSafe(
        _NUMBER_SENTINEL
    )
    shape = F.when(is_rejected, F.coalesce("strictly_read.shape", F.lit("invalid")))
    for shape_name in _LIST_PATHS:
        shape = shape.when(
            _typed_elements(shape_name, _EMPTY_STRUCT_TYPE).isNotNull(), shape_name
        )
    return (
        pages.withColumn("document", document)
        .withColumn(
            "strictly_read", parse_strict_json(F.when(is_rejected, F.col("body")))
        )
        .withColumn("shape", shape.otherwise("no_list"))
    )


def record_placeholders() -> Column:
    """Return a parsed page's record array with an empty struct per record and null for other elements."""
    fallback_placeholders = F.transform(
        "strictly_read.elements.text", lambda text: F.when(text.isNotNull(), F.struct())
    )
    return F.coalesce(fallback_placeholders, _record_list(_EMPTY_STRUCT_TYPE))


def member_types() -> Column:
    """Return a parsed page's record array with each record as a map from member name to JSON type."""

    def infer_json_type(_key: Column, value: Column) -> Column:
        sql_type = F.substring_index(
            F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
        )
        type_names = F.create_map(
            *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
        )
        return F.coalesce(F.try_element_at(type_names, sql_type), F.lit("number"))

    types = F.transform(
        _record_list("map<string, variant>"),
        lambda record: F.transform_values(record, infer_json_type),
    )
    return F.coalesce("strictly_read.elements.members", types)


def explode_records(pages: DataFrame) -> DataFrame:
    """Return one row per record with the twelve fields as strings; ``position`` also counts skipped elements."""

    def restore_record_numbers(record: Column) -> Column:
        return F.when(
            record.isNotNull(),
            F.struct(*[_restore_numbers(record[name]).alias(name) for name in FIELDS]),
        )

    records = _record_list(f"struct<{TEXT_RECORD_SCHEMA}>")
    records = F.when(
        F.col("has_numbers"), F.transform(records, restore_record_numbers)
    ).otherwise(records)
    elements = _explode_elements(
        pages, F.coalesce("strictly_read.elements.fields", records)
    )
    return elements.filter("element IS NOT NULL").select(
        *ARRIVAL_COLUMNS, "received_at", "element.*"
    )


def explode_json_records(pages: DataFrame) -> DataFrame:
    """Return one row per record, with all members (including unknown ones) as a JSON string in ``record``."""
    json_strings = F.coalesce(
        "strictly_read.elements.text", _dispatch_by_shape(_element_texts)
    )
    elements = _explode_elements(
        pages,
        F.arrays_zip(record_placeholders().alias("object"), json_strings.alias("text")),
    )
    records = elements.filter("element.object IS NOT NULL")
    return records.select(
        *ARRIVAL_COLUMNS,
        "received_at",
        _restore_numbers(F.col("element.text")).alias("record"),
    )


def _record_list(element_type: str) -> Column:
    """Extract the record array from ``document``, with null for elements that are not of the given type."""
    return _dispatch_by_shape(lambda shape: _typed_elements(shape, element_type))


def _typed_elements(shape: str, element_type: str) -> Column:
    return F.expr(
        f"try_variant_get(document, '{_LIST_PATHS[shape]}', 'array<{element_type}>')"
    )


def _element_texts(shape: str) -> Column:
    """Extract the record array's elements as JSON strings.

    Reparsing the body is several times faster than serializing the variant, and preserves member order.
    """
    if shape == "list":
        return F.expr("from_json(marked, 'array<string>')")
    return F.expr(f"from_json(marked, 'struct<{shape}: array<string>>').{shape}")


def _dispatch_by_shape(build_expr: Callable[[str], Column]) -> Column:
    shape = F.col("shape")
    return F.coalesce(
        *[
            F.when(shape == shape_name, build_expr(shape_name))
            for shape_name in _LIST_PATHS
        ]
    )


def _explode_elements(pages: DataFrame, elements: Column) -> DataFrame:
    return parse_bodies(_mark_numbers(pages), "marked").select(
        "run_id",
        "page_id",
        F.col("fetched_at").alias("received_at"),
        F.posexplode(elements).alias("position", "element"),
    )


def _mark_numbers(pages: DataFrame) -> DataFrame:
    """Add ``marked``, the body with its numbers converted to sentinel-prefixed strings.

    Most pages contain no JSON numbers and skip the expensive rewrite.
    """
    next_number_pattern = rf"\G({_STRINGS_AND_SYNTAX_PATTERN})({_NUMBER_PATTERN})(?={_END_OF_VALUE_PATTERN})"
    marked_body = F.regexp_replace(
        "body", next_number_pattern, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    flagged_pages = pages.withColumn(
        "has_numbers", F.col("body").rlike(rf"\d{_END_OF_VALUE_PATTERN}")
    )
    return flagged_pages.withColumn(
        "marked", F.when(F.col("has_numbers"), marked_body).otherwise(F.col("body"))
    )


def _restore_numbers(text: Column) -> Column:
    """Restore the original text of sentinel-prefixed numbers, whether standalone or inside a JSON string."""
    restored = F.regexp_replace(
        text, f'^{_NUMBER_SENTINEL}|"{_NUMBER_SENTINEL}([^"]*)"', "$1"
    )
    return F.when(F.contains(text, F.lit(_NUMBER_SENTINEL)), restored).otherwise(text)
