"""Strict parsing, schema validation and canonical serialization of JSON in tool calls."""

import json
import operator
import re
from collections.abc import Iterator, Mapping

# An argument of the form {"$result": "<call id>"} references the result of that call.
REFERENCE_KEY = "$result"

# Supported JSON Schema types, value and length constraints, and other keywords.
TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
KEYWORDS = {
    "type",
    "enum",
    "const",
    "pattern",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

Schema = Mapping | bool


def parse_json(text: str) -> object:
    """Parse JSON, converting whole numbers to integers. Raise ``ValueError`` on duplicate keys or malformed input."""

    def reject_duplicate_keys(pairs: list) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return members

    def parse_number(literal: str) -> float:
        return (
            int(value)
            if (value := float(literal)).is_integer() and abs(value) <= 2**53
            else value
        )

    return json.loads(
        text, object_pairs_hook=reject_duplicate_keys, parse_float=parse_number
    )


def to_canonical_json(value: object) -> str:
    """Serialize a value as compact JSON with sorted keys and minimal escaping. Reject infinities and NaN."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def is_reference(value: object) -> bool:
    return (
        isinstance(value, dict)
        and list(value) == [REFERENCE_KEY]
        and isinstance(value[REFERENCE_KEY], str)
    )


def references(value: object) -> set[str]:
    """Return the IDs of all calls whose results the value references."""
    if is_reference(value):
        return {value[REFERENCE_KEY]}
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return set().union(*map(references, children))


def check_schema(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema has an unsupported keyword that :func:`find_violations` would ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - KEYWORDS - set(BOUNDS) - ANNOTATIONS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [
        schema.get("items", True),
        schema.get("additionalProperties", True),
        *schema.get("anyOf", ()),
    ]
    for subschema in (*subschemas, *schema.get("properties", {}).values()):
        check_schema(subschema)


def find_violations(value: object, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield each schema violation as ``<path>: <keyword>``. References are valid wherever a value is allowed."""
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or is_reference(value):
        return
    yield from (
        f"{path}: {keyword}"
        for keyword in sorted(schema)
        if not _satisfies_keyword(value, keyword, schema[keyword])
    )
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{name}: required"
            for name in schema.get("required", ())
            if name not in value
        )
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            yield from find_violations(
                value[name],
                schema.get("properties", {}).get(name, additional_schema),
                f"{path}.{name}",
            )


def _satisfies_keyword(value: object, keyword: str, constraint: object) -> bool:
    if keyword in BOUNDS:
        json_type, compare = BOUNDS[keyword]
        return type(value) not in TYPES[json_type] or compare(
            value if json_type == "number" else len(value), constraint
        )
    match keyword:
        case "type":
            return any(
                type(value) in TYPES[name]
                for name in (
                    [constraint] if isinstance(constraint, str) else constraint
                )
            )
        case "enum":
            return any(
                _satisfies_keyword(value, "const", option) for option in constraint
            )
        case "const":
            return to_canonical_json(value) == to_canonical_json(
                parse_json(to_canonical_json(constraint))
            )
        case "pattern":
            return not isinstance(value, str) or bool(re.search(constraint, value))
        case "anyOf":
            return not all(
                any(find_violations(value, subschema)) for subschema in constraint
            )
    return True
