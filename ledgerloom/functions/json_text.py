"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes, ignores content after the first value and tolerates
some syntax errors, so two concatenated responses would parse as one. These functions wrap the input
in an array ending in a sentinel, which is only reached if the input is exactly one JSON value.
"""

import re
from functools import cache

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ledgerloom.functions.sql import let, struct_of

# Lift the limits of Spark's JSON parser, which treats valid JSON that exceeds them as malformed.
NO_JSON_LIMITS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
_OPTIONS_SQL = "map({})".format(
    ", ".join(
        f"'{name}', '{value}'"
        for name, value in (_STRICT_OPTIONS | NO_JSON_LIMITS).items()
    )
)


def parse_json_objects(text: str, object_type: str, *, batches: bool = True) -> str:
    """Build SQL that parses exactly one JSON object or, with ``batches``, one JSON array into an array of objects.

    Any other input yields null. A field or entry that does not match ``object_type`` becomes null, and its
    siblings keep their values and positions. Nearly all inputs are parsed in a single pass; only those flagged
    as corrupt fall back to being validated as a whole and then parsed element by element.
    """
    is_batch = (
        rf"NOT startswith({text}, '{{') AND {text} RLIKE r'^\s*\['"
        if batches
        else "false"
    )
    array_fragments = f"if(is_batch, '', '['), {text}, if(is_batch, '', ']')"
    fast_path = f"""from_json(
        concat('{{"lists":[', {array_fragments}, ',null]}}'), 'lists array<array<{object_type}>>, flaw string', {_OPTIONS_SQL})"""
    fallback = rf"""transform(
        if({text} RLIKE r'^\s*"', NULL, {_split_json_array(array_fragments)}),
        element -> {_parse_per_entry(object_type)})"""
    elements = let(
        "parsed",
        fast_path,
        f"if(parsed.flaw IS NULL, {_unwrap_before_sentinel('parsed.lists')}, {fallback})",
    )
    objects = "if(is_batch OR array_size(elements) = 1, filter(elements, element -> element IS NOT NULL), NULL)"
    return let("is_batch", is_batch, let("elements", elements, objects))


def parse_json_object(text: str, object_type: str) -> str:
    """Build SQL that parses exactly one JSON object, yielding null for any other input."""
    return f"get({parse_json_objects(text, object_type, batches=False)}, 0)"


def is_json(text: str) -> str:
    """Build SQL that checks whether ``text`` is exactly one JSON value of any type."""
    array_fragments = f"'[', {text}, ']'"
    # Parse failures are slow, so reject obvious non-JSON with a regex first.
    looks_like_json = rf"""{text} RLIKE r'^\s*([{{\["]|[-+.\w]++\s*\z)'"""
    return f"(if({looks_like_json}, array_size({_split_json_array(array_fragments)}), 0) <=> 1)"


def json_string(text: str) -> str:
    """Build SQL that encodes ``text`` as a JSON string literal."""
    return let(
        "quoted", f"to_json(array({text}))", "substring(quoted, 2, length(quoted) - 2)"
    )


def rename_field(
    text: str, old_name: str, new_name: str, *, if_followed_by: str
) -> str:
    """Build SQL that renames a JSON field wherever its value starts with ``if_followed_by``.

    A schema allows one type per field and cannot distinguish null from missing. Renaming before parsing gives
    each variant its own field, which is much cheaper than parsing the JSON once per variant.
    """
    pattern = rf'"{old_name}"(?=\s*:\s*{re.escape(if_followed_by)})'
    return f"""regexp_replace({text}, r'{pattern}', '"{new_name}"')"""


@cache
def _parse_per_entry(object_type: str) -> str:
    """Build SQL that parses the JSON string ``element``, reading its array and map entries as strings first.

    Otherwise, ``from_json`` discards an entire array or map when a single entry does not match the schema.
    """
    return _parse_nested_entry("element", DataType.fromDDL(object_type))


def _parse_nested_entry(text: str, target_type: DataType) -> str:
    opening_bracket = "[" if isinstance(target_type, ArrayType) else "{"
    shallow_value = (
        f"from_json({text}, '{_to_shallow_type(target_type)}', {_OPTIONS_SQL})"
    )
    return f"if(startswith({text}, '{opening_bracket}'), {let('outline', shallow_value, _expand_shallow_value('outline', target_type))}, NULL)"


def _get_nested_entry_type(container_type: DataType) -> DataType | None:
    """Return the array element type or map value type if it is a complex type, otherwise None."""
    entry_type = getattr(container_type, "elementType", None) or getattr(
        container_type, "valueType", None
    )
    return (
        entry_type if isinstance(entry_type, ArrayType | MapType | StructType) else None
    )


def _to_shallow_type(target_type: DataType) -> str:
    """Return the DDL for ``target_type`` with complex array elements and map values replaced by strings."""
    if isinstance(target_type, StructType):
        return f"struct<{', '.join(f'`{field.name}` {_to_shallow_type(field.dataType)}' for field in target_type)}>"
    if _get_nested_entry_type(target_type) is None:
        return target_type.simpleString()
    return (
        "array<string>" if isinstance(target_type, ArrayType) else "map<string, string>"
    )


def _expand_shallow_value(value: str, target_type: DataType) -> str:
    """Build SQL that converts a value parsed with the :func:`_to_shallow_type` schema to ``target_type``."""
    if isinstance(target_type, StructType):
        shallow_fields = {
            field.name: f"{value}.`{field.name}`" for field in target_type
        }
        fields = {
            field.name: _expand_shallow_value(
                shallow_fields[field.name], field.dataType
            )
            for field in target_type
        }
        return (
            value
            if fields == shallow_fields
            else f"if({value} IS NULL, NULL, {struct_of(**fields)})"
        )
    if (entry_type := _get_nested_entry_type(target_type)) is None:
        return value
    parsed_entry = _parse_nested_entry("entry", entry_type)
    if isinstance(target_type, ArrayType):
        return f"transform({value}, entry -> {parsed_entry})"
    return f"transform_values({value}, (name, entry) -> {parsed_entry})"


def _split_json_array(fragments: str) -> str:
    """Build SQL that concatenates ``fragments`` and splits the resulting JSON array into string elements.

    The result is null unless the fragments form exactly one JSON array.
    """
    arrays = f"from_json(concat('[', {fragments}, ',null]'), 'array<array<string>>', {_OPTIONS_SQL})"
    return let("lists", arrays, _unwrap_before_sentinel("lists"))


def _unwrap_before_sentinel(arrays: str) -> str:
    return f"if(array_size({arrays}) = 2 AND get({arrays}, 1) IS NULL, get({arrays}, 0), NULL)"
