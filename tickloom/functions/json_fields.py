"""Strict parsing of top-level JSON object fields, built on ``from_json``.

On its own, ``from_json`` ignores trailing text, accepts a number where a string was declared, and
keeps an earlier value of a duplicate key when the last one has the wrong type. Nearly all messages
are unaffected and need only one typed parse. Ambiguous messages fall back to a second parse that
preserves the JSON type of every value.

The helpers take and return SQL expressions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_fault')"

# Prefixed to every string before parsing, so that "1" and 1 remain distinguishable.
_MARKER = "~"
_STRING_LITERAL = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'
_POSSIBLE_NON_STRING_PATTERN = r'\A(?:[\["]|[-+.\deE]++\z|true\z|false\z)'


class JsonField(NamedTuple):
    """A mapping from a case-sensitive JSON key to an output column.

    ``kind`` is ``string``, ``bigint``, ``double`` or ``boolean`` to accept only that JSON type, or
    ``text`` to return the content of a string and the JSON text of any other value.
    """

    column: str
    key: str
    kind: str

    @property
    def sql_type(self) -> str:
        return "string" if self.kind == "text" else self.kind


def with_json_fields(
    df: DataFrame, column: str, fields: Sequence[JsonField]
) -> DataFrame:
    """Parse the string or binary ``column`` as JSON, adding ``is_object`` and a column for each of ``fields``.

    ``is_object`` is true if the input is exactly one JSON object in valid UTF-8. A field that is missing,
    null or of the wrong type becomes null without affecting the other fields.
    """
    fast_path_checks = ["typed IS NOT NULL", "typed._fault IS NULL"] + [
        f"typed.{field.column} NOT RLIKE r'{_POSSIBLE_NON_STRING_PATTERN}'"
        for field in fields
        if field.kind == "string"
    ]
    result_expr = f"IF({' AND '.join(fast_path_checks)}, typed, {_parse_preserving_types('_text', fields)})"
    parsed_expr = _bind_variable(
        "typed", _parse_flat_object("_text", fields), result_expr
    )
    return (
        df.selectExpr("*", f"try_validate_utf8(string({column})) AS _text")
        # Use a generator so that predicate pushdown does not repeat the parse; see ``evaluate_once``.
        .selectExpr("*", f"inline(array({parsed_expr}))").selectExpr(
            *df.columns,
            "_fault IS NULL AS is_object",
            *[field.column for field in fields],
        )
    )


def _bind_variable(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_flat_object(text: str, fields: Sequence[JsonField]) -> str:
    """Extract ``fields`` and ``_fault`` in one typed parse; null unless ``text`` looks like a single flat object."""
    json_schema = ", ".join(f"`{field.key}` {field.sql_type}" for field in fields)
    output_schema = ", ".join(f"{field.column}: {field.sql_type}" for field in fields)
    # The cast renames by position, because Spark cannot resolve keys that differ only in case.
    parsed_expr = f"CAST(from_json({text}, '{json_schema}, _fault string', {_STRICT_JSON_OPTIONS}) AS struct<{output_schema}, _fault: string>)"
    # With no closing brace before the last byte, there can be no trailing text after the object.
    without_last_byte = f"string(left(binary({text}), octet_length({text}) - 1))"
    return f"IF(startswith({text}, '{{') AND NOT contains({without_last_byte}, '}}'), {parsed_expr}, NULL)"


def _parse_preserving_types(text: str, fields: Sequence[JsonField]) -> str:
    """Extract ``fields``, preserving JSON types. ``_fault`` is set only if ``text`` is not a single object."""
    struct_args = ", ".join(
        f"'{field.column}', {_bind_variable('found', get_member('members', field.key), cast_member('found', field.kind))}"
        for field in fields
    )
    error_expr = "IF(members IS NULL, 'no object', NULL)"
    return _bind_variable(
        "members",
        parse_object_members(text),
        f"named_struct({struct_args}, '_fault', {error_expr})",
    )


def evaluate_once(*columns: str) -> str:
    """Project the named ``columns`` so that downstream filters reuse their values instead of recomputing them.

    Catalyst pushes a filter below a projection by inlining its expressions, but stops at a generator.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def parse_object_members(text: str) -> str:
    """Parse ``text`` into (key, value) structs in reverse order; null unless it is exactly one object.

    Read keys and values with :func:`get_member`, :func:`cast_member` and :func:`get_member_type`.
    """
    marked_text = f"""regexp_replace({text}, r'{_STRING_LITERAL}', '"{_MARKER}$1')"""
    # All input keys are marked, so the unmarked sentinel is the second element only if nothing follows the object.
    objects_expr = f"""from_json(concat('[', {marked_text}, ',{{"end":""}}]'), 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"""
    members_expr = "IF(map_contains_key(get(objects, 1), 'end'), reverse(map_entries(objects[0])), NULL)"
    return _bind_variable("objects", objects_expr, members_expr)


def get_member(members: str, key: str) -> str:
    """Return the value of the last occurrence of ``key``."""
    return f"get({members}, int(array_position({members}.key, '{_MARKER}{key}')) - 1).value"


def cast_member(value: str, kind: str) -> str:
    """Cast a member's key or value to a :class:`JsonField` ``kind``, or null on a type mismatch."""
    if kind == "boolean":
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    if kind in ("bigint", "double"):
        return f"try_cast({value} AS {kind})"
    return f"IF(startswith({value}, '{_MARKER}'), substr({value}, 2), {value if kind == 'text' else 'NULL'})"


def get_member_type(value: str) -> str:
    """Return the JSON type name of a member's value."""
    return f"""CASE
        WHEN {value} IS NULL THEN 'null'
        WHEN startswith({value}, '{_MARKER}') THEN 'string'
        WHEN startswith({value}, '{{') THEN 'object'
        WHEN startswith({value}, '[') THEN 'array'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        ELSE 'number'
    END"""
