"""Strict JSON parsing and pretty-printing, executed in the JVM where possible."""

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructType

INDENT = "    "

_DEPTH_PER_LAYER = 200
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches numeric fields that Spark would reformat: those with a fraction or an exponent, and -0.
# A quote right after a word character always closes a string, so string contents never match.
_NUMBER_FIELD = (
    r'"(?<=\w")[ \t\n\r]*+:[ \t\n\r]*+'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)"
)
_STRING_AND_COMMA = r'\G"(?:[^"\\]+|\\.)*+",'


def parse_strict(text: Column, schema: DataType) -> Column:
    """Parse text as exactly one standard JSON value matching ``schema``, or return null.

    ``from_json`` stops after the first value and ignores some errors, so the text is wrapped in an
    envelope with a corrupt-record column and a sentinel only reached after exactly one value.
    """
    envelope_schema = StructType().add("value", ArrayType(schema))
    envelope_schema.add("seal", StringType()).add("error", StringType())
    sentinel = octet_length(text).cast("string")
    wrapped_json = concat(
        lit('{"value":['), text, lit('],"seal":"'), sentinel, lit('"}')
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed.error.isNull()
            & (parsed.seal == sentinel)
            & (size(parsed.value) == 1)
        )
        return when(is_valid, parsed.value[0])

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    return transform(
        F.array(from_json(wrapped_json, envelope_schema, options)), unwrap
    )[0]


def load_without_limits(text: str) -> object:
    """Parse standard JSON in Python, keeping numbers as strings; raise ValueError if malformed.

    Spark rejects very long strings, keys and numbers, and very deep nesting. Here, values nested
    hundreds of levels deep are validated separately and read as null to avoid a stack overflow.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not standard JSON.")

    decode = json.JSONDecoder(
        parse_int=str, parse_float=str, parse_constant=reject_constant
    ).decode
    try:
        return decode(text)
    except RecursionError:
        depth, layers = 0, [[]]
    for token in re.findall(r"""(?s)"(?:[^"\\]++|\\.)*+"?|[^][{}"]++|.""", text):
        if token in ("[", "{") and (depth := depth + 1) % _DEPTH_PER_LAYER == 0:
            layers.append([])
        layers[-1].append(token)
        if token in ("]", "}"):
            if depth % _DEPTH_PER_LAYER == 0 and len(layers) > 1:
                decode("".join(layers.pop()))
                layers[-1].append(" null ")
            depth -= 1
    if depth:
        raise ValueError("The brackets don't match.")
    return decode("".join(layers[0]))


def quote_numbers(text: Column | str) -> Column:
    """Quote JSON numbers, such as 4.50, that Spark would reformat when reading them as strings."""
    return regexp_replace(text, _NUMBER_FIELD, '":"$1"')


def mark_quoted_objects(text: Column | str) -> Column:
    """Prepend a space to JSON array elements that are strings starting with a brace.

    When the elements are read as strings, only actual objects then start with a brace.
    """
    return regexp_replace(text, r'[\[,]\s*+"(?=\{|\\u007[bB])', "$0 ")


def to_pretty_json(
    value: Column, schema: DataType, ascii_only: bool, depth: int = 0
) -> Column:
    """Serialize a value to JSON, formatted like ``json.dumps(value, indent=4)``.

    Supports non-null structs, string arrays without null elements, and scalars.
    """
    inner_indent = "\n" + INDENT * (depth + 1)
    outer_indent = "\n" + INDENT * depth
    if isinstance(schema, StructType):
        fields = [
            concat(
                lit(f"{inner_indent}{json.dumps(field.name)}: "),
                to_pretty_json(
                    value[field.name], field.dataType, ascii_only, depth + 1
                ),
            )
            for field in schema
        ]
        return concat(lit("{"), concat_ws(",", *fields), lit(outer_indent + "}"))
    if isinstance(schema, ArrayType):
        lines = regexp_replace(
            _serialize_elements(value, ascii_only),
            _STRING_AND_COMMA,
            "$0" + inner_indent,
        )
        array_json = concat(lit("[" + inner_indent), lines, lit(outer_indent + "]"))
        return when(size(value) > 0, array_json).otherwise("[]")
    if isinstance(schema, IntegralType):
        return coalesce(value.cast("string"), lit("null"))
    return _serialize_elements(F.array(value), ascii_only)


def _serialize_elements(array: Column, ascii_only: bool) -> Column:
    options = {"writeNonAsciiCharacterAsCodePoint": str(ascii_only).lower()}
    return btrim(to_json(array, options), lit("[]"))
