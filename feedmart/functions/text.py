"""String expressions for object keys, JSON parsing, and name and code normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    transform,
    trim,
    upper,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from feedmart.schemas import struct


def decode_object_key(key: Column) -> Column:
    """URL-decode once: ``+`` is a space, ``%XX`` is a UTF-8 byte and any other ``%`` is kept."""
    return url_decode(regexp_replace(key, "%(?![0-9A-Fa-f]{2})", "%25"))


def file_name(key: Column | str) -> Column:
    """Return the last path segment of an object key, or the whole key if it has no slash."""
    return substring_index(key, "/", -1)


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` as a struct; null unless it is one complete JSON object matching ``schema``.

    Spark's JSON reader stops after the first value and ignores errors inside it. The text is
    therefore wrapped in two sentinel markers, which must both parse without any error. The marker
    is the text's own hash, so the text cannot contain it.
    """
    marker = xxhash64(text).cast("string")
    prefix = concat(lit('{"items":[{"_marker":"'), marker, lit('"},'))
    suffix = concat(lit(',{"_marker":"'), marker, lit('"}]}'))
    wrapper_schema = struct(
        items=ArrayType(struct(schema, _marker=StringType())), error=StringType()
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "error",
    }
    parsed = from_json(concat(prefix, text, suffix), wrapper_schema, options)

    def unwrap(wrapper: Column) -> Column:
        before, value, after = (get(wrapper["items"], i) for i in range(3))
        markers_match = (before["_marker"] == marker) & (
            after["_marker"] == before["_marker"]
        )
        return when(markers_match & wrapper["error"].isNull(), value)

    # Bind the parsed value to a lambda variable so it is evaluated once, not once per reference.
    return transform(array(parsed), unwrap)[0]


def json_scalar_to_string(value: Column) -> Column:
    """Cast a JSON variant to a string, returning null for a null, an object or an array."""
    text = value.cast("string")
    looks_nested = text.startswith("{") | text.startswith("[")
    return when(~looks_nested | (schema_of_variant(value) == "STRING"), text)


def is_json_object(text: Column) -> Column:
    """Check that ``text`` is exactly one complete JSON object. Never returns null."""
    return parse_json_object(text, StructType()).isNotNull()


def normalize_owner_name(name: Column | str) -> Column:
    """Trim and lowercase a case owner's name."""
    return lower(trim(name))


def normalize_currency_code(code: Column | str) -> Column:
    """Trim and uppercase a currency code."""
    return upper(trim(code))


def normalize_firm_name(name: Column | str) -> Column:
    """Trim and lowercase a firm name, collapsing repeated spaces."""
    return lower(regexp_replace(trim(name), " {2,}", " "))
