"""Strict, typed parsing of JSON objects using only built-in functions.

On its own, ``from_json`` accepts trailing garbage and invalid UTF-8, and a null result could mean
either a type mismatch or a malformed message. Two preprocessing steps address this:

* The message is wrapped in an envelope with a random sentinel that producers cannot know. The
  parser must find the sentinel immediately after the message.
* For per-field type validation, a prefix character is added to every JSON string. Each value can
  then be read as a string, called a *token*, that still shows whether it was quoted.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from orderlake.schemas import build_schema

_STRING_PREFIX = "~"
# Also used as a field name. The leading letter stops Spark from parsing some values as numbers.
_MARKER = f"m{uuid4().hex[:12]}"
_STRING_BODY = r'((?:[^"\\]++|\\.)*+"?)'
_INTEGER = r"^-?\d+$"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def with_object(
    df: DataFrame, input_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``, a struct of ``schema``'s string and integer fields.

    The struct is null unless the input is exactly one JSON object in valid UTF-8. For duplicate
    keys, the last value is used. An integer field is null for a quoted number, a fraction or an
    overflow. A string field holds non-string values as their JSON text.
    """
    text = _decode_utf8(input_col)

    def drop_marker(fields: Column) -> Column:
        return fields.dropFields(_MARKER)

    def cast_tokens(tokens: Column) -> Column:
        values = (
            _cast_token(tokens[_STRING_PREFIX + f.name], f.dataType).alias(f.name)
            for f in schema
        )
        return when(tokens.isNotNull(), struct(*values))

    marker_field = {_MARKER: StringType()}
    token_fields = dict.fromkeys(
        (_STRING_PREFIX + name for name in schema.names), StringType()
    )
    # Nearly all messages match the schema, so the fallback parse only runs for the few that don't.
    parsed = coalesce(
        _read(text, build_schema(schema, **marker_field), drop_marker),
        _read(
            _prefix_strings(text),
            build_schema(**token_fields, **marker_field),
            cast_tokens,
        ),
    )
    # The generator blocks predicate pushdown, so each message is parsed once regardless of how
    # many downstream filters reference its fields.
    return df.withColumn(output_col, explode(array(parsed)))


def explode_fields(df: DataFrame, input_col: str) -> DataFrame:
    """Explode the JSON object in ``input_col`` into rows of ``field_name`` and ``json_type``.

    Duplicate keys use the last value. Numbers are typed 'integer' or 'fraction' by their notation.
    """
    map_type = MapType(StringType(), StringType())
    entries = _read(
        _prefix_strings(_decode_utf8(input_col)), map_type, _deduplicate_fields
    )
    field_columns = {
        "field_name": _cast_token(col("_entry.key"), StringType()),
        "json_type": _infer_json_type(col("_entry.value")),
    }
    return (
        df.withColumn("_entry", explode(entries))
        .withColumns(field_columns)
        .drop("_entry")
    )


def _decode_utf8(input_col: str) -> Column:
    return try_validate_utf8(col(input_col).cast("string"))


def _prefix_strings(text: Column) -> Column:
    return regexp_replace(text, f'(?s)"{_STRING_BODY}', f'"{_STRING_PREFIX}$1')


def _read(
    text: Column, data_type: DataType, convert: Callable[[Column], Column]
) -> Column:
    """Parse ``text`` as ``data_type`` and apply ``convert``. Syntax or type errors return null."""
    wrapped = concat(lit(f'{{"{_MARKER}":['), text, lit(f',{{"{_MARKER}":""}}]}}'))
    schema = build_schema(**{_MARKER: ArrayType(data_type)}, damaged=StringType())

    def unwrap(envelope: Column) -> Column:
        message = get(envelope[_MARKER], 0)
        sentinel = get(envelope[_MARKER], 1)
        return when(
            envelope["damaged"].isNull() & sentinel[_MARKER].isNotNull(),
            convert(message),
        )

    # Bind the parsed envelope to a lambda variable to avoid reparsing it for each reference.
    return transform(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap)[0]


def _deduplicate_fields(fields: Column) -> Column:
    names = map_keys(fields)
    entries = map_entries(fields)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(names), entry["key"]) == size(names) - index

    has_duplicates = size(array_distinct(names)) < size(names)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _cast_token(token: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, StringType):
        return when(token.rlike(_INTEGER), token.try_cast(data_type))
    unprefixed = regexp_replace(token, f'(?s)"{_STRING_PREFIX}{_STRING_BODY}', '"$1')
    return when(token.startswith(_STRING_PREFIX), substr(token, lit(2))).otherwise(
        unprefixed
    )


def _infer_json_type(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_STRING_PREFIX), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(_INTEGER), "integer")
        .otherwise("fraction")
    )
