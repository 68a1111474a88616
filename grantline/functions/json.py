"""Column expressions for parsing and building message values and headers."""

import secrets
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from grantline.functions.numbers import parse_as, parse_double
from grantline.functions.reuse import bind_once
from grantline.schema import FIELD_TYPES, FIELDS, INT, STRING, make_schema

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Matches unless +INF, -INF or +Infinity (accepted only by Spark's parser) appears outside a string literal.
_SUPPORTED_CONSTANTS_PATTERN = (
    rf'(?s)^(?:[^"+I]++|{_STRING_PATTERN}|Infinity|\+(?!I))*+\z'
)

# Envelope key and end-of-message sentinel. It is random so that no producer can spoof the envelope.
_SENTINEL_KEY = f"_{secrets.token_hex(16)}"
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "_damage",
    "maxNumLen": str(2**31 - 1),
}


@cache
def record_json() -> Column:
    """Serialise the record's fields as a JSON object with sorted keys, explicit nulls and unescaped non-ASCII text."""
    return F.to_json(F.struct(*sorted(FIELDS)), {"ignoreNullFields": "false"})


def parse_fields(
    value: Column, fields: Sequence[str], *, typed: bool = False
) -> Column:
    """Parse the given fields of a message into a struct, or return null if the message is malformed.

    Fields are parsed as strings, so a type mismatch affects only that field. If ``typed``, numeric fields are
    parsed as variants, which preserve whether they were sent as ``84``, ``84.0`` or ``"84"``.
    """
    string_types = dict.fromkeys(["_end", *fields], STRING)
    variant_types = {
        name: VariantType() for name in fields if typed and FIELD_TYPES[name] != STRING
    }
    parsed = _parse_single_object(value, make_schema(**string_types | variant_types))
    if not variant_types:
        return parsed

    # Fallback for nested values a variant cannot hold: move them to a dummy key and parse numeric fields separately.
    def with_numeric_fields(strings: Column) -> Column:
        def merge_fields(variants: Column) -> Column:
            return F.struct(
                *[
                    (variants if name in variant_types else strings)[name].alias(name)
                    for name in string_types
                ]
            )

        masked_json = _replace_values(value.cast("string"), r"[{\[]", 'true,"":$2')
        return F.when(
            strings.isNotNull(),
            bind_once(
                F.from_json(masked_json, make_schema(**variant_types), _PARSER_OPTIONS),
                merge_fields,
            ),
        )

    return F.coalesce(
        parsed,
        bind_once(
            _parse_single_object(value, make_schema(**string_types)),
            with_numeric_fields,
        ),
    )


def parse_string_entries(value: Column) -> Column:
    """Parse a message's top-level entries into a string map, keeping duplicate keys; null if it is malformed."""
    return _parse_single_object(value, MapType(STRING, STRING))


def parse_keys(value: Column) -> Column:
    """Return the distinct top-level keys of a message, or null if it is malformed."""
    return F.array_distinct(F.map_keys(parse_string_entries(value)))


def _replace_values(text: Column, prefix_pattern: str, replacement: str) -> Column:
    """Replace ``prefix_pattern`` at the start of each key's value. The replacement can refer to the match as ``$2``."""
    skip_pattern = rf'(?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{prefix_pattern}))*+:\s*+'
    return F.regexp_replace(
        text, rf"(?s)\G({skip_pattern})({prefix_pattern})", f"$1{replacement}"
    )


def _parse_single_object(value: Column, schema: DataType) -> Column:
    """Parse UTF-8 bytes containing exactly one JSON object; return null for any other input.

    ``from_json`` ignores anything after the first value and tolerates some syntax errors. The text is therefore
    wrapped in an envelope, which must parse to one value followed by the sentinel, with no corrupt record.
    """
    text = value.cast("string")
    is_supported = ~(text.contains("INF") | text.contains("+Inf")) | text.rlike(
        _SUPPORTED_CONSTANTS_PATTERN
    )
    # Quote a bare Infinity first; otherwise parsing it as a string would add literal quotes to the value.
    quoted = F.when(
        text.contains("Infinity"), _replace_values(text, "-?Infinity", '"$2"')
    ).otherwise(text)
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        quoted,
        F.lit(f',{{"_end":"{_SENTINEL_KEY}"}}]}}'),
    )
    envelope_schema = make_schema(**{_SENTINEL_KEY: ArrayType(schema)}, _damage=STRING)

    def unwrap(envelope: Column) -> Column:
        is_valid = (
            F.get(envelope[_SENTINEL_KEY], 1)["_end"] == _SENTINEL_KEY
        ) & envelope["_damage"].isNull()
        return F.when(is_valid, envelope[_SENTINEL_KEY][0])

    return bind_once(
        F.from_json(
            F.when(F.is_valid_utf8(text) & is_supported, wrapped),
            envelope_schema,
            _PARSER_OPTIONS,
        ),
        unwrap,
    )


def strict_number(sent: Column, kind: DataType) -> Column:
    """Cast a variant strictly: an int requires a 32-bit JSON integer, a double requires a finite JSON number."""
    if kind == INT:
        return F.when(F.schema_of_variant(sent) == "BIGINT", sent.try_cast("int"))
    return parse_double(F.to_json(sent))


def lenient_number(sent: Column, kind: DataType) -> Column:
    """Coerce a variant to an int or double regardless of format: ``"84"`` and ``84.0`` are valid ints too."""
    return parse_as(sent.try_cast("string"), kind)


def make_headers(**values: Column) -> Column:
    """Build message headers with each value encoded as UTF-8 text."""
    return F.array(
        *[
            F.struct(
                F.lit(key).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for key, value in values.items()
        ]
    )


def get_header(key: str, kind: str = "string") -> Column:
    """Return the value of a message's last header with this key, or null."""
    last_header = F.try_element_at(
        F.filter("headers", lambda header: header["key"] == key), F.lit(-1)
    )
    return (
        F.make_valid_utf8(last_header["value"].cast("string")).try_cast(kind).alias(key)
    )
