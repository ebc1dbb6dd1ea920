"""Strict JSON parsing.

Variants are used to check a value's type, but strings are never extracted from them: Spark decodes variant strings
with the JVM's default charset, which corrupts them in non-UTF-8 locales.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    lit,
    ltrim,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyword.functions.columns import ColumnOrName, as_column, bind_once


def only_objects(text: ColumnOrName) -> Column:
    """Return the text if it is a JSON object, or null for other JSON, invalid JSON and objects with duplicate keys.

    Spark's parsers ignore trailing content after the first value. Parsing the text as the first element of an array,
    with its own digest as the second, ensures that the entire input is consumed.
    """
    text = as_column(text)
    digest = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), digest.cast("string"), lit("]"))
    )
    is_fully_parsed = try_variant_get(wrapped, "$[1]", "bigint") == digest
    return when(ltrim(text, lit(" \t\r\n")).startswith("{") & is_fully_parsed, text)


def members(text: ColumnOrName) -> Column:
    """Parse a JSON object into a map of variants, returning null for any other input."""
    return from_json(only_objects(text), "map<string, variant>")


def extract_json_strings(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Extract `keys` from a JSON object into a struct. Missing and non-string values become null."""

    def select_string_fields(parsed: Column) -> Column:
        variants = parsed["typed"]
        strings = parsed["spelled"]
        return struct(
            *(
                when(schema_of_variant(variants[k]) == "STRING", strings[k]).alias(k)
                for k in keys
            )
        )

    parsed_maps = members(text).alias("typed"), from_json(
        text, "map<string, string>"
    ).alias("spelled")
    return bind_once(struct(*parsed_maps), select_string_fields)


def variant_to_int(value: ColumnOrName) -> Column:
    """Cast a variant to bigint if it was written as an integer of at most nine digits, otherwise return null."""
    number = as_column(value).try_cast("bigint")
    return when(
        (schema_of_variant(value) == "BIGINT")
        & number.between(-999_999_999, 999_999_999),
        number,
    )
