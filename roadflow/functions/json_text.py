"""Strict decoding of JSON objects with Spark's built-in parsers.

``from_json`` alone is too permissive for tracking bad records: it accepts single quotes, ignores trailing
content after the first object, and reports type mismatches in the same way as malformed JSON.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    concat_ws,
    from_json,
    json_array_length,
    json_object_keys,
    lit,
    map_keys,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    when,
)

from roadflow.functions.evaluation import with_columns_evaluated_once
from roadflow.schemas import Schema, to_ddl

_CORRUPT_RECORD_COLUMN = "_roadflow_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Unicode reserves these code points for a program's internal use.
_NUMBER_MARKER = "\ufdd0number\ufdd1"
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'
)
# Matches a value at the start of a line that Spark may have reformatted: a float, zero, array or object.
_MAYBE_REFORMATTED_PATTERN = r'\n(?:-?\d++\.|"?-?Infinity|0(?!\d)|[\[{])'


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(r"^\s*\z")


def to_single_line(json_object: Column) -> Column:
    """Replace line breaks with spaces. This is safe for well-formed JSON, where they only occur between tokens."""
    return replace(replace(json_object, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def field_count(json_object: Column) -> Column:
    """Count the distinct top-level field names."""
    return size(array_distinct(json_object_keys(json_object)))


def with_json_fields(df: DataFrame, column: str, schema: Schema) -> DataFrame:
    """Add ``is_object`` and one column per field of a flat schema of strings and numbers.

    ``is_object`` is true if the entire text is one well-formed JSON object; otherwise every field is null.
    Unknown fields are ignored, missing fields are null, and duplicate keys use the last value. A numeric
    field whose value doesn't fit its type is null, without affecting other fields. A string field containing
    another JSON type is returned as JSON text.

    A typical payload is parsed once. It is reparsed, with every number wrapped in a marker-prefixed string, only if
    the first parse fails or a string field may contain a number. This distinguishes type mismatches from syntax
    errors and preserves number formatting, which Spark would otherwise normalize (1.50 to 1.5).
    """
    text = col(column)
    typed = col("_typed")
    untyped = col("_untyped")
    string_values = concat_ws(
        "\n",
        lit(""),
        *(typed[name] for name, data_type in schema.items() if data_type == "string"),
    )
    marked_json = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    needs_second_parse = typed[
        _CORRUPT_RECORD_COLUMN
    ].isNotNull() | string_values.rlike(_MAYBE_REFORMATTED_PATTERN)
    parsed_df = df.withColumn(
        "_typed",
        when(_is_single_object_if_valid(text), _parse_strict_json(text, schema)),
    )
    parsed_df = parsed_df.withColumn(
        "_untyped",
        when(
            needs_second_parse,
            _parse_strict_json(marked_json, dict.fromkeys(schema, "string")),
        ),
    )
    is_object = typed.isNotNull() & untyped[_CORRUPT_RECORD_COLUMN].isNull()

    def extract_field(name: str) -> Column:
        return when(untyped.isNull(), typed[name]).when(
            is_object, _decode_marked_field(untyped[name], schema[name])
        )

    fields = {"is_object": is_object} | {name: extract_field(name) for name in schema}
    return with_columns_evaluated_once(parsed_df, fields).drop("_typed", "_untyped")


def explode_field_types(df: DataFrame, column: str) -> DataFrame:
    """Explode a column of well-formed JSON objects into one ``field_name``, ``json_type`` row per top-level field.

    The types are string, integer, float, boolean, null, array and object. An integer is a number written
    without a fraction or exponent. Duplicate keys use the last value.
    """
    other_columns = [name for name in df.columns if name != column]
    # Prefix every string with an escaped quote so that "12" and 12 remain distinguishable when parsed as strings.
    marked_json = regexp_replace(column, r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', r'"\\"$1"')
    keys = map_keys("_fields")
    keys_if_duplicated = col("_names_if_repeating")
    later_keys = F.slice(
        keys_if_duplicated, col("_index") + 2, size(keys_if_duplicated)
    )
    return (
        df.select(
            *other_columns,
            from_json(marked_json, "map<string, string>").alias("_fields"),
        )
        .withColumn(
            "_names_if_repeating", when(size(array_distinct(keys)) < size(keys), keys)
        )
        .select(
            *other_columns,
            keys_if_duplicated,
            posexplode_outer("_fields").alias("_index", "_name", "_text"),
        )
        .filter(
            col("_name").isNotNull()
            & (keys_if_duplicated.isNull() | ~array_contains(later_keys, col("_name")))
        )
        .select(
            *other_columns,
            substr("_name", lit(2)).alias("field_name"),
            _infer_json_type(col("_text")).alias("json_type"),
        )
    )


def _infer_json_type(text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(text.startswith('"'), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"^-?\d+\z"), "integer")
        .otherwise("float")
    )


def _parse_strict_json(text: Column, schema: Schema) -> Column:
    return from_json(
        text, to_ddl({**schema, _CORRUPT_RECORD_COLUMN: "string"}), _STRICT_JSON_OPTIONS
    )


def _is_single_object_if_valid(text: Column) -> Column:
    """Check whether the text starts with a JSON object and, assuming it parses, has no trailing content.

    The fast path applies when the first closing brace is the last character. Otherwise the text is wrapped in two
    different arrays: trailing content makes at least one of them malformed or the wrong length.
    """

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), text, lit(suffix)))

    before_first_brace = substring_index(text, "}", 1)
    is_flat = text.startswith("{") & (
        octet_length(before_first_brace) == octet_length(text) - 1
    )
    return is_flat | (
        text.rlike(r"^\s*\{")
        & (wrapped_array_length("]") == 1)
        & (wrapped_array_length(",0]") == 2)
    )


def _decode_marked_field(value: Column, data_type: str) -> Column:
    """Decode a field as ``data_type`` from a payload whose numbers were wrapped in marker-prefixed strings."""
    if data_type == "string":
        return regexp_replace(
            value, f'^{_NUMBER_MARKER}|"{_NUMBER_MARKER}([^"]*)"', "$1"
        )
    return when(
        value.startswith(_NUMBER_MARKER),
        substr(value, lit(len(_NUMBER_MARKER) + 1)).try_cast(data_type),
    )
