"""Column expressions for parsing JSON response bodies.

The fields to extract are declared as a mapping from a dotted path of any depth to a Spark type, such as
``{"number": "bigint", "user.login": "string"}``. The parser skips all other fields.
"""

import secrets
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    lit,
    map_keys,
    size,
    transform,
    try_variant_get,
    when,
)

from pullcast.functions.text import quoted
from pullcast.functions.times import parse_utc

Fields = Mapping[str, str]

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_KEY = secrets.token_hex(8)


def parse_json_strict(body: Column, schema: str) -> Column:
    """Parse ``body`` as a single JSON value of type ``schema``, returning null if any of it is malformed.

    By default, Spark returns partial results for truncated JSON and ignores anything after the first value. The
    body is therefore wrapped in an envelope whose trailing sentinel key is only reached if the body is well formed.
    The key is random so a body cannot spoof it, and the envelope is parsed as a map so injected keys are detected.
    """
    envelope = concat(lit('{"values":['), body, lit(f'],"{_SENTINEL_KEY}":[]}}'))
    parsed = from_json(envelope, f"map<string, array<{schema}>>", _STRICT_JSON_OPTIONS)

    def unwrap(envelope_map: Column) -> Column:
        is_well_formed = map_keys(envelope_map) == lit(["values", _SENTINEL_KEY])
        return when(
            is_well_formed & (size(envelope_map["values"]) == 1),
            envelope_map["values"][0],
        )

    # Use a higher-order function so the optimizer does not re-parse the body for every field access.
    return transform(array(parsed), unwrap)[0]


def parse_items(body: Column, item_schema: str) -> Column:
    """Parse a JSON array. If ``item_schema`` is ``string``, the items are returned as raw JSON strings."""
    raw_items = parse_json_strict(body, "array<string>")
    if item_schema == "string":
        return raw_items
    # A single non-object item fails the fast whole-array parse; the slower per-item fallback nulls only that item.
    fallback_items = transform(
        raw_items, lambda item: from_json(item, item_schema, _STRICT_JSON_OPTIONS)
    )
    return coalesce(parse_json_strict(body, f"array<{item_schema}>"), fallback_items)


def object_schema(fields: Fields) -> str:
    """Build the DDL schema for a JSON object. Parents of nested fields are variants, since their shape may vary."""
    types = {
        path.split(".")[0]: "variant" if "." in path else _to_wire_type(dtype)
        for path, dtype in fields.items()
    }
    return f"struct<{', '.join(f'{quoted(name)}: {dtype}' for name, dtype in types.items())}>"


def field(item: Column, path: str, dtype: str) -> Column:
    """Extract a field of an object parsed with ``object_schema``.

    Returns null if a path segment is missing or a parent is not an object.
    """
    root_key, *nested_keys = path.split(".")
    value = item[root_key]
    if nested_keys:
        value = try_variant_get(
            value,
            "$" + "".join(f'["{key}"]' for key in nested_keys),
            _to_wire_type(dtype),
        )
    return parse_utc(value) if dtype == "timestamp_ntz" else value


def flatten(item: Column, fields: Fields) -> list[Column]:
    """Return one column per field, aliased to its path with dots replaced by underscores."""
    return [
        field(item, path, dtype).alias(path.replace(".", "_"))
        for path, dtype in fields.items()
    ]


def _to_wire_type(dtype: str) -> str:
    return "string" if dtype == "timestamp_ntz" else dtype
