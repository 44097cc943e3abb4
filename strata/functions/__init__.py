"""Column-level functions, all built from native Spark SQL expressions."""

from strata.functions.json import (
    json_array_count,
    json_encode,
    json_field,
    json_is_object,
    parse_json_array,
    to_int,
    to_long,
)

__all__ = [
    "json_array_count",
    "json_encode",
    "json_field",
    "json_is_object",
    "parse_json_array",
    "to_int",
    "to_long",
]
