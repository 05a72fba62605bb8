"""Validate variant values against a JSON Schema using column expressions."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    forall,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
)

# Annotation keywords, which do not affect validation.
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}
_CONSTRAINTS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "minLength",
    "maxLength",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
# Maps each JSON type to the type name prefixes returned by schema_of_variant.
_SPARK_TYPES = {
    "null": ("VOID",),
    "boolean": ("BOOLEAN",),
    "string": ("STRING",),
    "number": ("BIGINT", "DECIMAL", "DOUBLE"),
    "array": ("ARRAY",),
    "object": ("OBJECT",),
}


def conforms(value: Column, schema: Mapping) -> Column:
    """Return whether the variant ``value`` is valid against ``schema``; false for SQL null.

    Objects and arrays may be nested to any depth. Unsupported keywords raise ValueError rather
    than being silently ignored.
    """
    if unsupported := schema.keys() - _CONSTRAINTS - _ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    return reduce(operator.and_, _build_checks(value, schema), value.isNotNull())


def _build_checks(value: Column, schema: Mapping) -> Iterator[Column]:
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield reduce(operator.or_, (_has_type(value, name) for name in type_names))
    if "enum" in schema:
        allowed = (
            to_json(parse_json(lit(json.dumps(option)))) for option in schema["enum"]
        )
        yield to_json(value).isin(*allowed)

    number = _try_cast_variant(value, "double")
    length = F.length(_try_cast_variant(value, "string"))
    for keyword, type_name, operand, compare in (
        ("minimum", "number", number, operator.ge),
        ("maximum", "number", number, operator.le),
        ("minLength", "string", length, operator.ge),
        ("maxLength", "string", length, operator.le),
    ):
        if keyword in schema:
            yield ~_has_type(value, type_name) | compare(operand, schema[keyword])

    if "items" in schema:
        items = _try_cast_variant(value, "array<variant>")
        yield items.isNull() | forall(
            items, lambda item: conforms(item, schema["items"])
        )
    fields = _try_cast_variant(value, "map<string, variant>")
    for check in _build_property_checks(fields, schema):
        yield fields.isNull() | check


def _build_property_checks(fields: Column, schema: Mapping) -> Iterator[Column]:
    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", True)
    for name in schema.get("required", ()):
        yield map_contains_key(fields, name)
    for name, property_schema in properties.items():
        yield ~map_contains_key(fields, name) | conforms(fields[name], property_schema)
    extra_values = map_values(
        map_filter(fields, lambda name, _: ~name.isin(*properties))
    )
    if additional is False:
        yield size(extra_values) == 0
    elif additional is not True:
        yield forall(extra_values, lambda value: conforms(value, additional))


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (
            _try_cast_variant(value, "double") % 1 == 0
        )
    spark_type = schema_of_variant(value)
    return reduce(operator.or_, map(spark_type.startswith, _SPARK_TYPES[type_name]))


def _try_cast_variant(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)
