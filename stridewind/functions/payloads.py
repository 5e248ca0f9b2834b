"""Strict JSON encoding and decoding of message payloads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from stridewind.functions.numbers import any_infinite
from stridewind.schemas import to_ddl

_JSON_SPACE = r"[ \t\r\n]*+"
_CORRUPT_RECORD_COLUMN = "_unread"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# JSON values that certainly fit each type.
_VALUE_PATTERNS = {
    "string": r'"[^"\\\x00-\x1f]{0,10000}+"',
    "int": "-?+(?:0|[1-9][0-9]{0,8}+)",
    "bigint": "-?+(?:0|[1-8][0-9]{0,18}+|9[0-9]{0,17}+)",
    "double": r"-?+(?:0|[1-9][0-9]{0,18}+)(?:\.[0-9]{1,30}+)?+",
}


def encode(fields: Iterable[str]) -> Column:
    """The named columns as one flat JSON object, with explicit nulls and unescaped accents."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def parse(payload: Column | str, fields: Mapping[str, str]) -> Column:
    """The payload as a struct of the declared fields. Check it with :func:`fits` before use."""
    return from_json(
        payload,
        to_ddl({**fields, _CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_JSON_OPTIONS,
    )


def matches_schema(record: str, fields: Mapping[str, str]) -> Column:
    """Whether the named result of :func:`parse` was a valid object whose numbers all fit their types."""
    doubles = (f"{record}.{name}" for name, kind in fields.items() if kind == "double")
    return expr(
        f"{record} IS NOT NULL AND {record}.{_CORRUPT_RECORD_COLUMN} IS NULL"
    ) & ~any_infinite(*doubles)


def matches_schema_fast(payload: Column, fields: Mapping[str, str]) -> Column:
    """Whether the payload has just the declared fields, in order and with plain values, as nearly all do.

    True implies :func:`fits` at a fraction of the cost of parsing. False says nothing.
    """
    members = ", ?+".join(
        f'"{name}": ?+(?:{_VALUE_PATTERNS[kind]}|null)' for name, kind in fields.items()
    )
    return payload.isNotNull() & payload.rlike(rf"^\{{{members}\}}\z")


def document(payload: Column) -> Column:
    """The payload as a schemaless variant, or null unless it is one strictly valid JSON object."""
    return when(payload.rlike(rf"^{_JSON_SPACE}\{{"), try_parse_json(payload))


def document_fields(variant: Column | str) -> Column:
    """A document's top-level fields, as a map from name to variant."""
    return try_variant_get(variant, "$", "map<string, variant>")


def json_type(variant: Column | str) -> Column:
    """The JSON type of a variant: string, number, boolean, null, array or object."""
    kind = substring_index(coalesce(schema_of_variant(variant), lit("VOID")), "<", 1)
    names = expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null', 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    return coalesce(try_element_at(names, kind), lit("number"))


def rejection_reason(payload: Column) -> Column:
    """Why a payload that does not fit its schema was refused: empty, not_object or bad_field."""
    return (
        when(payload.isNull() | payload.rlike(rf"^{_JSON_SPACE}\z"), "empty")
        .when(document(payload).isNull(), "not_object")
        .otherwise("bad_field")
    )
