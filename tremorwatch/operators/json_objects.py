"""Strict JSON object parsing that runs in the JVM and parses typical messages only once.

``from_json`` alone ignores trailing content after the first value, reformats numbers that it reads
as strings, and returns null for both missing keys and type mismatches. The few messages that could
be affected go through a second, stricter parse.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tremorwatch.functions.arrays import evaluated_once
from tremorwatch.schemas import BOOLEAN, STRING, struct_of

_PARSE_OPTIONS = {
    "columnNameOfCorruptRecord": "_unparsed",
    "allowSingleQuotes": "false",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|NaN|-?Infinity"
# Infinity tokens that Spark's parser accepts although no JSON serializer emits them.
_INVALID_NUMBER_TOKENS = ("INF", "+Infinity")


def _parse(text: Column, schema: StructType) -> Column:
    return F.from_json(text, struct_of(schema, _unparsed=STRING), _PARSE_OPTIONS)


def _is_clean_parse(text: Column, parsed: Column, id_key: str) -> Column:
    """Check that the typed parse succeeded, consumed all input and did not reformat the ID."""
    before_first_brace = F.substring_index(text, "}", 1)
    ends_at_first_brace = F.octet_length(before_first_brace) + 1 == F.octet_length(text)
    id_value = parsed[id_key]
    may_be_reformatted = (
        id_value.contains(".") | id_value.contains('"') | (id_value == "0")
    )
    needs_reparse = reduce(
        or_, map(text.contains, _INVALID_NUMBER_TOKENS), may_be_reformatted
    )
    return (
        parsed["_unparsed"].isNull() & ends_at_first_brace & ~needs_reparse
    ).eqNullSafe(True)


def _is_single_json_value(text: Column) -> Column:
    """Check that the text also parses in an object envelope, with invalid numbers made unparseable.

    Malformed input can close one envelope and open another, but the same input cannot escape both
    an array envelope and an object envelope.
    """
    for token in _INVALID_NUMBER_TOKENS:
        text = F.replace(text, F.lit(token), F.lit("?"))
    envelope = F.concat(F.lit('{"value":'), text, F.lit(',"complete":true}'))
    return _parse(envelope, struct_of(complete=BOOLEAN)).complete.eqNullSafe(True)


def _parse_as_strings(text: Column, schema: StructType, id_key: str) -> Column:
    """Parse every field as a string, so that only syntax errors cause a failure.

    The text is wrapped in an array envelope, where trailing content either fails the parse or
    appears as a second element.
    """
    unquoted_id_pattern = rf'("{re.escape(id_key)}"\s*:\s*)({_JSON_NUMBER})(?=\s*[,}}])'
    quoted = F.regexp_replace(text, unquoted_id_pattern, '$1"$2"')
    string_schema = struct_of(**dict.fromkeys(schema.names, STRING))
    return _parse(
        F.concat(F.lit('{"objects":['), quoted, F.lit('],"complete":true}')),
        struct_of(objects=ArrayType(string_schema), complete=BOOLEAN),
    )


def parse_objects(
    df: DataFrame, json_col: str, schema: StructType, id_key: str
) -> DataFrame:
    """Parse ``json_col`` as exactly one JSON object with the given ``schema``.

    Adds ``is_object``; ``body``, the typed values; and ``given``, which flags each field that has
    a non-null value in the JSON. A field that is flagged in ``given`` but null in ``body`` had the
    wrong type. A number under ``id_key`` keeps its original formatting.
    """
    text = F.col(json_col)
    parsed = F.col("_typed")
    reparsed = F.col("_careful")
    fallback_parse = F.when(
        ~_is_clean_parse(text, parsed, id_key), _parse_as_strings(text, schema, id_key)
    )
    string_values = F.get(reparsed.objects, 0)
    is_single_object = F.when(reparsed.isNull(), text.isNotNull()).otherwise(
        reparsed["_unparsed"].isNull()
        & reparsed.complete.eqNullSafe(True)
        & string_values.isNotNull()
        & (F.size(reparsed.objects) == 1)
        & _is_single_json_value(text)
    )
    values = {key: parsed[key] for key in schema.names}
    values[id_key] = F.coalesce(string_values[id_key], parsed[id_key])
    presence_flags = [
        (parsed[key].isNotNull() | string_values[key].isNotNull()).alias(key)
        for key in values
    ]
    return (
        df.withColumn("_typed", evaluated_once(_parse(text, schema)))
        .withColumn("_careful", evaluated_once(fallback_parse))
        .select(
            *df.columns,
            is_single_object.alias("is_object"),
            F.struct(*(value.alias(key) for key, value in values.items())).alias(
                "body"
            ),
            F.struct(*presence_flags).alias("given"),
        )
    )
