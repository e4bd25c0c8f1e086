"""JSON Schema validation of variant values, as a column expression."""

import json
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns that identify each JSON type by the first character of its serialized form.
_TYPE_PREFIX_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
    "integer": "^[-0-9]",
}
_VALIDATION_KEYWORDS = {"type", "enum", "minimum", "maximum", "items"}
_VALIDATION_KEYWORDS |= {"properties", "required", "additionalProperties"}
_ANNOTATION_KEYWORDS = {"$schema", "title", "description", "default", "examples"}


def conforms_to_schema(value: Column, schema: Mapping | bool) -> Column:
    """Check whether a variant conforms to a schema. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return F.lit(schema)
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"cannot check the schema keywords {sorted(unsupported)}")
    json_text = F.to_json(value)
    number = F.when(
        json_text.rlike(_TYPE_PREFIX_PATTERNS["number"]), json_text.try_cast("double")
    )
    fields = value.try_cast("MAP<STRING, VARIANT>")
    items = value.try_cast("ARRAY<VARIANT>")
    properties = schema.get("properties", {})

    def has_type(name: str) -> Column:
        return json_text.rlike(_TYPE_PREFIX_PATTERNS[name]) & (
            number % 1 == 0 if name == "integer" else True
        )

    checks = [F.map_contains_key(fields, name) for name in schema.get("required", ())]
    for name, subschema in properties.items():
        checks.append(
            fields[name].isNull() | conforms_to_schema(fields[name], subschema)
        )
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        checks.append(reduce(operator.or_, map(has_type, type_names)))
    if "enum" in schema:
        choices = (F.parse_json(F.lit(json.dumps(choice))) for choice in schema["enum"])
        checks.append(json_text.isin(*map(F.to_json, choices)))
    if "minimum" in schema:
        checks.append(number >= schema["minimum"])
    if "maximum" in schema:
        checks.append(number <= schema["maximum"])
    if "items" in schema:
        checks.append(
            F.forall(items, lambda item: conforms_to_schema(item, schema["items"]))
        )
    if "additionalProperties" in schema:
        extras = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        extra_schema = schema["additionalProperties"]
        checks.append(
            F.forall(extras, lambda extra: conforms_to_schema(extra, extra_schema))
        )
    # A keyword that does not apply to the value's type evaluates to null and counts as passing.
    return reduce(
        operator.and_, (F.coalesce(check, F.lit(True)) for check in checks), F.lit(True)
    )
