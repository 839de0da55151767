"""Parsing and casting for JSON with an unreliable schema.

Each value is read as two columns: its *JSON type* and its *text*. Casting from these, rather than
parsing directly to the target type, distinguishes a missing value from a type mismatch.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    schema_of_variant,
    str_to_map,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Path syntax: up to three pipe-separated object keys.
PATH_SEPARATOR = "|"
MAX_PATH_KEYS = 3

# JSON types keyed by the first two letters of the variant type. An "integer" fits in 64 bits and
# has no fraction or exponent; every other number is a "number".
_JSON_TYPES = {
    "ST": "string",
    "BI": "integer",
    "VO": "null",
    "BO": "boolean",
    "DE": "number",
    "DO": "number",
    "OB": "object",
    "AR": "array",
}
_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)(-?[0-9][0-9.eE+-]*+)'


@dataclass(frozen=True)
class Field:
    """Mapping from a JSON path to a column and its type: string, bigint, double or boolean."""

    column: str
    path: str
    type: str = "string"


def parse_json_strict(body: Column) -> Column:
    """Parse a JSON body into a variant for ``parsed_json_to_struct``.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped as ``[body, hash]``: extra content either invalidates the array or displaces the hash.
    """
    wrapped = concat(lit("["), body, lit(","), xxhash64(body).cast("string"), lit("]"))
    return try_parse_json(wrapped)


def parsed_json_to_struct(parsed: Column, body: Column, schema: str) -> Column:
    """Return the body as a struct of ``schema``, or null unless it is exactly one JSON object."""
    hash_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(body)
    return when(hash_matches, try_variant_get(parsed, "$[0]", schema))


def keys_to_variant_path(*keys: str) -> str:
    """Convert object keys to variant path segments. Keys are never treated as array indices."""
    if any('"' in key and "'" in key for key in keys):
        raise ValueError(f"a key cannot hold both kinds of quote: {keys}")
    return "".join(f"['{key}']" if '"' in key else f'["{key}"]' for key in keys)


def to_variant_path(path: str) -> str:
    """Convert e.g. ``salary|from`` to a variant path. The third key keeps any further pipes."""
    return keys_to_variant_path(*path.split(PATH_SEPARATOR, MAX_PATH_KEYS - 1))


def json_type_of(value: Column) -> Column:
    """Return string, integer, number, boolean, object, array or null; SQL null if missing."""
    type_map = str_to_map(
        lit(",".join(f"{prefix}:{name}" for prefix, name in _JSON_TYPES.items()))
    )
    return try_element_at(type_map, substring(schema_of_variant(value), 1, 2))


def extract_raw_value(body: Column, path: Column) -> Column:
    """Extract the value at a variant path, preserving each number's source text as a string.

    Normal parsing loses the difference between 1.50 and 1.5, or 1e3 and 1000.0. This reparses the
    body, so guard it with a condition that is rarely true.
    """
    quoted = regexp_replace(body, _NEXT_NUMBER, '$1"$2"')
    return try_variant_get(try_parse_json(quoted), path, "variant")


def cast_value(json_type: Column, text: Column, target_type: str) -> Column:
    """Cast a JSON value to ``target_type``. Return null if it is missing or cannot be cast."""
    if target_type == "string":
        return when(~json_type.isin("object", "array"), text)
    if target_type == "boolean":
        return when(json_type == "boolean", text == "true")
    if target_type == "bigint":
        is_integer = (json_type == "integer") | (
            (json_type == "string") & text.rlike(_DIGITS)
        )
        return when(is_integer, text.try_cast("bigint"))
    if target_type == "double":
        is_numeric = json_type.isin("integer", "number") | (
            (json_type == "string") & text.rlike(_DECIMAL)
        )
        number = text.try_cast("double")
        return when(is_numeric & (F.abs(number) < float("inf")), number)
    raise ValueError(f"JSON values cannot be cast to {target_type}")
