"""Validate parsed JSON against a JSON Schema using column expressions."""

import json
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_filter,
    map_values,
    parse_json,
    schema_of_variant,
    size,
    to_json,
    transform,
    try_variant_get,
    when,
)

from ticketloom.llm.corpus import bind

# Patterns matching the `schema_of_variant` output for each JSON type.
_TYPE_PATTERNS = {
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "string": "^STRING",
    "number": "^(BIGINT|DECIMAL|DOUBLE)",
    "array": "^ARRAY",
    "object": "^OBJECT",
}
_VALIDATION_KEYWORDS = {
    *("type", "enum", "const", "allOf", "anyOf", "oneOf", "not"),
    *("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"),
    *("minLength", "maxLength", "pattern"),
    *("items", "minItems", "maxItems", "uniqueItems"),
    *("properties", "required", "additionalProperties"),
}
_ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "$defs", "definitions"),
    *("title", "description", "default", "examples", "format", "deprecated"),
}


def find_violations(value: Column, schema: Mapping) -> Column:
    """Return a variant's schema violations as an array of `path:keyword` (empty for SQL NULL).

    Unsupported keywords raise an error so that no constraint is silently skipped. External and
    recursive `$ref`s also raise an error.
    """
    return _find_violations(value, _resolve_refs(schema, schema), "$")


def _resolve_refs(
    schema: Mapping | bool, root: Mapping, ref_stack: tuple[str, ...] = ()
) -> dict:
    """Recursively inline each `$ref` in a schema, keeping only validation keywords."""
    if isinstance(schema, bool):
        return {} if schema else {"not": {}}
    if unknown := set(schema) - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS - {"$ref"}:
        raise ValueError(f"unsupported keywords: {sorted(unknown)}")

    rules = {
        keyword: value
        for keyword, value in schema.items()
        if keyword in _VALIDATION_KEYWORDS
    }
    for keyword, value in rules.items():
        if keyword == "properties":
            rules[keyword] = {
                name: _resolve_refs(s, root, ref_stack) for name, s in value.items()
            }
        elif keyword in ("allOf", "anyOf", "oneOf"):
            if not value:
                raise ValueError(f"{keyword} needs at least one schema")
            rules[keyword] = [_resolve_refs(s, root, ref_stack) for s in value]
        elif keyword in ("items", "not") or (
            keyword == "additionalProperties" and value
        ):
            rules[keyword] = _resolve_refs(value, root, ref_stack)
    if (reference := schema.get("$ref")) is None:
        return rules
    if reference in ref_stack or not reference.startswith("#/"):
        raise ValueError(f"recursive or outside reference: {reference}")
    target = root
    for name in reference.split("/")[1:]:
        target = target[name.replace("~1", "/").replace("~0", "~")]
    target = _resolve_refs(target, root, (*ref_stack, reference))
    return rules | {"allOf": [*rules.get("allOf", ()), target]} if rules else target


def _find_violations(value: Column, schema: Mapping, path: str) -> Column:
    def validate(value: Column) -> Column:
        failed = [
            when(~ok, f"{path}:{key}")
            for key, ok in _constraints(value, schema).items()
        ]
        violations = [array(*failed).cast("array<string>")]
        if "items" in schema:
            items = try_variant_get(value, "$", "array<variant>")
            per_item = transform(
                items, lambda item: _find_violations(item, schema["items"], f"{path}[]")
            )
            violations.append(array_distinct(flatten(per_item)))
        if {"properties", "required", "additionalProperties"} & set(schema):
            members = try_variant_get(value, "$", "map<string, variant>")
            violations.append(
                bind(members, lambda bound: _member_violations(bound, schema, path))
            )
        all_violations = concat(*(coalesce(part, array()) for part in violations))
        return when(value.isNotNull(), array_compact(all_violations)).otherwise(array())

    return bind(value, validate)


def _constraints(value: Column, schema: Mapping) -> dict[str, Column]:
    """Map each keyword to a predicate on the value, null where the keyword does not apply."""
    number = when(_has_type(value, "number"), try_variant_get(value, "$", "double"))
    text = when(_has_type(value, "string"), try_variant_get(value, "$", "string"))
    items = try_variant_get(value, "$", "array<variant>")
    item_count = array_size(items)

    def matches(subschema: Mapping) -> Column:
        return size(_find_violations(value, subschema, "$")) == 0

    def check_unique_items(required: bool) -> Column:
        distinct = array_distinct(transform(items, lambda item: to_json(item)))
        return (array_size(distinct) == item_count) | lit(not required)

    def check_type(names: str | list[str]) -> Column:
        names = [names] if isinstance(names, str) else names
        return reduce(or_, (_has_type(value, name) for name in names))

    def check_enum(options: list) -> Column:
        return to_json(value).isin(
            [to_json(parse_json(lit(json.dumps(o)))) for o in options]
        )

    checks = {
        "type": check_type,
        "enum": check_enum,
        "const": lambda expected: check_enum([expected]),
        "allOf": lambda schemas: reduce(and_, map(matches, schemas)),
        "anyOf": lambda schemas: reduce(or_, map(matches, schemas)),
        "oneOf": lambda schemas: sum(
            matches(subschema).cast("int") for subschema in schemas
        )
        == 1,
        "not": lambda subschema: ~matches(subschema),
        "minimum": lambda minimum: number >= minimum,
        "maximum": lambda maximum: number <= maximum,
        "exclusiveMinimum": lambda lower_bound: number > lower_bound,
        "exclusiveMaximum": lambda upper_bound: number < upper_bound,
        "minLength": lambda min_length: length(text) >= min_length,
        "maxLength": lambda max_length: length(text) <= max_length,
        "pattern": text.rlike,
        "minItems": lambda min_items: item_count >= min_items,
        "maxItems": lambda max_items: item_count <= max_items,
        "uniqueItems": check_unique_items,
    }
    return {key: check(schema[key]) for key, check in checks.items() if key in schema}


def _has_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _has_type(value, "number") & (
            try_variant_get(value, "$", "double") % 1 == 0
        )
    return schema_of_variant(value).rlike(_TYPE_PATTERNS[type_name])


def _member_violations(members: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    missing = (
        when(members[n].isNull(), f"{path}.{n}:required")
        for n in schema.get("required", ())
    )
    violations = [array(*missing).cast("array<string>")]
    violations += [
        _find_violations(members[n], s, f"{path}.{n}") for n, s in properties.items()
    ]
    extras = map_values(
        map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    extra_schema = schema.get("additionalProperties", True)
    if extra_schema is False:
        violations.append(array(when(size(extras) > 0, f"{path}:additionalProperties")))
    elif extra_schema is not True:
        per_property = transform(
            extras, lambda v: _find_violations(v, extra_schema, f"{path}.*")
        )
        violations.append(array_distinct(flatten(per_property)))
    return when(members.isNotNull(), concat(*violations))
