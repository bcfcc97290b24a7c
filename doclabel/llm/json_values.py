"""Parsing, schema validation and canonical serialisation of the JSON in tool calls."""

import json
import math
import re
from collections.abc import Iterable, Iterator, Mapping

# Supported JSON Schema keywords. The last group holds annotations, which are not validated.
KEYWORDS = {
    *("type", "enum", "required", "properties", "additionalProperties", "items"),
    *("minimum", "maximum", "minLength", "maxLength", "minItems", "maxItems"),
    *("$schema", "title", "description", "default", "examples"),
}
TYPE_NAMES = {
    type(None): {"null"},
    bool: {"boolean"},
    int: {"integer", "number"},
    float: {"number"},
    str: {"string"},
    list: {"array"},
    dict: {"object"},
}
LIMITS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
REFERENCE_KEY = "$result"
MAX_DEPTH = 200
_LONE_SURROGATE = re.compile(f"[{chr(0xD800)}-{chr(0xDFFF)}]")


def parse(text: str) -> object:
    """Parse strict JSON, converting whole numbers to integers regardless of notation.

    Raises `ValueError` on duplicate keys, non-finite numbers or nesting beyond `MAX_DEPTH`.
    """
    try:
        value = json.loads(
            text,
            parse_float=_parse_number,
            parse_constant=_parse_number,
            object_pairs_hook=_build_unique_key_dict,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    level = [value]
    for _ in range(MAX_DEPTH):
        level = [child for parent in level for child in _children(parent)]
        if not level:
            return value
    raise ValueError("nested too deeply")


def canonical(value: object) -> str:
    """Serialise a value as canonical JSON: sorted keys, no whitespace and minimal escaping."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _LONE_SURROGATE.sub(lambda match: json.dumps(match[0])[1:-1], text)


def find_references(value: object) -> Iterator[str]:
    """Yield the call id of every ``{"$result": id}`` reference in a value."""
    if _is_reference(value):
        yield value[REFERENCE_KEY]
    for child in _children(value):
        yield from find_references(child)


def check_schema(schema: Mapping | bool) -> None:
    """Raise `ValueError` if a schema uses a keyword that `find_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := set(schema) - KEYWORDS:
        raise ValueError(
            f"unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def find_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield the path and cause of each schema violation. A reference may replace any value."""
    if schema is False:
        yield f"{path} is not allowed"
    if isinstance(schema, bool) or _is_reference(value):
        return
    allowed_types = schema.get("type", TYPE_NAMES[type(value)])
    if TYPE_NAMES[type(value)].isdisjoint(
        [allowed_types] if isinstance(allowed_types, str) else allowed_types
    ):
        yield f"{path} breaks type"
        return
    if "enum" in schema:
        enum_values = parse(json.dumps(schema["enum"]))
        if canonical(value) not in map(canonical, enum_values):
            yield f"{path} breaks enum"
    if type(value) in LIMITS:
        min_keyword, max_keyword = LIMITS[type(value)]
        size = len(value) if isinstance(value, (str, list)) else value
        if size < schema.get(min_keyword, size):
            yield f"{path} breaks {min_keyword}"
        if size > schema.get(max_keyword, size):
            yield f"{path} breaks {max_keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        yield from (
            f"{path}.{k} is missing"
            for k in schema.get("required", ())
            if k not in value
        )
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            child_path = f"{path}.{canonical(key)[1:-1]}"
            yield from find_violations(
                value[key], properties.get(key, additional_schema), child_path
            )


def _is_reference(value: object) -> bool:
    target = (
        value.get(REFERENCE_KEY)
        if isinstance(value, dict) and len(value) == 1
        else None
    )
    return isinstance(target, str) and not _LONE_SURROGATE.search(target)


def _children(value: object) -> Iterable:
    return (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _build_unique_key_dict(pairs: list[tuple[str, object]]) -> dict:
    if len(value := dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return value
