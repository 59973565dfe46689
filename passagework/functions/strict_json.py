"""Parse JSON against a schema without type coercion.

`from_json` coerces numbers to strings, and one malformed field can null out its sibling fields.
These builders use Spark's VARIANT type instead and validate the JSON type of every value. They
return SQL strings, so one definition works in both DataFrames and SQL function bodies.
"""

import json
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from passagework.functions.sql_text import sql_literal

# Maps each Spark type to the predicate on `schema_of_variant` that a JSON value must satisfy.
_JSON_TYPE_CHECKS = {
    StringType: "= 'STRING'",
    DateType: "= 'STRING'",
    BooleanType: "= 'BOOLEAN'",
    IntegerType: "= 'BIGINT'",
    LongType: "= 'BIGINT'",
    FloatType: "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
    DoubleType: "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'",
}
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_END_SENTINEL = "end of the JSON text"
# Spark's JSON parser rejects strings longer than this many characters.
MAX_STRING_LENGTH = 20_000_000


def extract_json_sql(text: str, start_char: str) -> str:
    """Build SQL that parses the VARIANT at the first `start_char`, ignoring surrounding text; null on failure."""
    pattern = sql_literal("(?s)\\" + start_char + ".*")
    return _parse_json_sql(f"regexp_extract({text}, {pattern}, 0)")


def parse_strict_json_sql(text: str) -> str:
    """Build SQL that parses `text` as a VARIANT; null unless it is exactly one JSON value.

    The parser ignores trailing content, so the text is wrapped in an array and followed by a sentinel.
    """
    pair = _array_items_sql(
        _parse_json_sql(f"""concat('[', {text}, ',"{_END_SENTINEL}"]')""")
    )
    is_single_value = (
        f"size(pair) = 2 AND try_cast(get(pair, 1) AS STRING) = '{_END_SENTINEL}'"
    )
    return bind("pair", pair, f"CASE WHEN {is_single_value} THEN pair[0] END")


def bind(name: str, expression: str, body: str) -> str:
    """Build SQL that evaluates `expression` once and binds the result to `name` within `body`."""
    return f"transform(array({expression}), {name} -> {body})[0]"


def cast_variant_sql(variant: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts a VARIANT to `data_type`, nulling only the missing or mistyped values."""
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        return f"transform({_array_items_sql(variant)}, {item} -> {cast_variant_sql(item, data_type.elementType, depth + 1)})"
    if isinstance(data_type, StructType):
        record = f"record{depth}"
        fields = (
            f"{sql_literal(f.name)}, {cast_variant_sql(f'{record}.`{f.name}`', f.dataType, depth + 1)}"
            for f in data_type
        )
        body = (
            f"CASE WHEN {record} IS NOT NULL THEN named_struct({', '.join(fields)}) END"
        )
        return bind(record, _object_fields_sql(variant, data_type), body)
    value = variant
    if isinstance(data_type, DateType):
        value = f"regexp_extract(try_cast({variant} AS STRING), {sql_literal(_ISO_DATE_PATTERN)}, 0)"
    return f"CASE WHEN {_matches_type_sql(variant, data_type)} THEN try_cast({value} AS {data_type.simpleString()}) END"


def matches_schema_sql(variant: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL predicate that checks a VARIANT against `data_type`, allowing missing and null values."""
    if isinstance(data_type, ArrayType):
        item = f"item{depth}"
        predicate = f"forall({_array_items_sql(variant)}, {item} -> {matches_schema_sql(item, data_type.elementType, depth + 1)})"
    elif isinstance(data_type, StructType):
        record = f"record{depth}"
        field_checks = (
            matches_schema_sql(f"{record}.`{field.name}`", field.dataType, depth + 1)
            for field in data_type
        )
        predicate = bind(
            record,
            _object_fields_sql(variant, data_type),
            " AND ".join([f"{record} IS NOT NULL", *field_checks]),
        )
    else:
        predicate = f"{cast_variant_sql(variant, data_type)} IS NOT NULL"
    return f"(coalesce({predicate}, false) OR {variant} IS NULL OR is_variant_null({variant}))"


def parse_json_value(content: bytes, data_type: DataType) -> object:
    """Parse one JSON value as `data_type` without Spark's size limits; None on invalid JSON or a schema mismatch."""
    try:
        return _validate_value(
            json.loads(content.decode(), parse_constant=int), data_type
        )
    except (ValueError, RecursionError):
        return None


def _validate_value(value: object, data_type: DataType) -> object:
    match value, data_type:
        case None, _:
            return None
        case list(), ArrayType():
            return [_validate_value(item, data_type.elementType) for item in value]
        case dict(), StructType():
            return {
                field.name: _validate_value(value.get(field.name), field.dataType)
                for field in data_type
            }
        case (str(), StringType()) | (bool(), BooleanType()):
            return value
        case str(), DateType() if date.fromisoformat(value).isoformat() == value:
            return date.fromisoformat(value)
        case int(), IntegerType() | LongType() if not isinstance(value, bool):
            if max(value, ~value).bit_length() < (
                64 if data_type == LongType() else 32
            ):
                return value
        case int() | float(), FloatType() | DoubleType() if not isinstance(value, bool):
            return float(value)
    raise ValueError(f"A value is no {data_type.simpleString()}")


def _parse_json_sql(text: str) -> str:
    """Build SQL that parses JSON, and configure the session to allow duplicate keys (valid JSON; the last value is kept)."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return f"try_parse_json({text})"


def _array_items_sql(variant: str) -> str:
    return f"try_cast({variant} AS ARRAY<VARIANT>)"


def _object_fields_sql(variant: str, schema: StructType) -> str:
    """Build SQL that extracts each `schema` field of a JSON object as a VARIANT; null for non-objects."""
    return f"try_cast({variant} AS STRUCT<{', '.join(f'`{name}`: VARIANT' for name in schema.names)}>)"


def _matches_type_sql(variant: str, data_type: DataType) -> str:
    if type(data_type) not in _JSON_TYPE_CHECKS:
        raise ValueError(f"JSON cannot be read as {data_type.simpleString()}")
    return f"schema_of_variant({variant}) {_JSON_TYPE_CHECKS[type(data_type)]}"
