"""Strict parsing, canonical serialisation and schema validation for the JSON arguments of tool calls."""

import json
import math
from collections.abc import Iterator, Mapping

# Python types for each JSON Schema type. Parsing converts whole numbers to integers regardless of notation.
_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
_BOUNDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_KEYWORDS = {
    "type",
    "enum",
    "properties",
    "required",
    "additionalProperties",
    "items",
}.union(*_BOUNDS.values())
_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}


def parse(text: str) -> object:
    """Parse a JSON string, raising ``ValueError`` on duplicate keys or non-finite numbers."""
    return json.loads(
        text,
        object_pairs_hook=_build_unique_key_dict,
        parse_float=_number,
        parse_constant=_number,
    )


def canonical(value: object) -> str:
    """Serialise a parsed value as canonical JSON: keys sorted by code point, no whitespace and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def iter_references(value: object) -> Iterator[str]:
    """Recursively yield the call id of each ``{"$ref": id}`` reference to a tool call result in ``value``."""
    if _is_reference(value):
        yield value["$ref"]
    elif isinstance(value, dict | list):
        for item in value.values() if isinstance(value, dict) else value:
            yield from iter_references(item)


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if the schema uses keywords that :func:`iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    member_schemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
    ]
    for subschema in [*schema.get("properties", {}).values(), *member_schemas]:
        check_schema_supported(subschema)


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``path:keyword`` for each schema violation in ``value``. A reference is accepted in place of any value."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    types = schema.get("type", list(_TYPES))
    if not any(
        type(value) in _TYPES[name]
        for name in ([types] if isinstance(types, str) else types)
    ):
        yield f"{path}:type"
    allowed = schema.get("enum", [value])
    if not any(
        value == option and isinstance(value, bool) == isinstance(option, bool)
        for option in allowed
    ):
        yield f"{path}:enum"
    if type(value) in _BOUNDS:
        (min_key, max_key), size = _BOUNDS[type(value)], (
            len(value) if isinstance(value, str | list) else value
        )
        if not schema.get(min_key, size) <= size <= schema.get(max_key, size):
            yield f"{path}:{min_key if size < schema.get(min_key, size) else max_key}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{name}:required"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")


def _is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and len(value) == 1
        and isinstance(value.get("$ref"), str)
    )


def _build_unique_key_dict(pairs: list[tuple[str, object]]) -> dict:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return members


def _number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() else number
