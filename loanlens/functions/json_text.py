"""Strict parsing of JSON objects whose keys are not known in advance.

``from_json`` with a string map schema keeps every member, but loses whether ``true`` or ``7`` was quoted and
ignores text after the first value; ``parse_json`` rejects duplicate keys. Every JSON string is therefore
prefixed with a marker before parsing. In this module, a *token* is a value in the resulting map: a
marker-prefixed string, the JSON text of any other value, or null.
"""

from __future__ import annotations

from loanlens.functions import cells, sql

_MARKER = "~"
_JSON_STRING = sql.text(r'(?s)"((?:[^"\\]++|\\.)*+"?)')
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_OBJECT_ARRAY_TYPE = "'array<map<string, string>>'"


def parse_document(document: str) -> str:
    """Parse a JSON document for use with ``get_member_token``.

    A sentinel object with an unprefixed key is appended. The document cannot produce such a key, so finding the
    sentinel as the second element proves there is no trailing content after the document's first value.
    """
    prefixed = f"""regexp_replace({document}, {_JSON_STRING}, '"{_MARKER}$1')"""
    return f"""from_json(concat('[', {prefixed}, ',{{"end":0}}]'), {_OBJECT_ARRAY_TYPE}, {_STRICT_JSON_OPTIONS})"""


def get_member_token(parsed: str, name: str) -> str:
    """Return the token of the last top-level member ``name``, or null if the document is not a single object."""
    matches = f"filter(map_entries(get({parsed}, 0)), member -> member.key = {sql.text(_MARKER + name)})"
    return f"if(map_contains_key(get({parsed}, 1), 'end'), try_element_at({matches}, -1).value, NULL)"


def parse_object_array(token: str) -> str:
    """Parse a token holding an array of objects or nulls into an array of maps; return null for any other token."""
    return f"from_json(if(startswith({token}, '['), {token}, NULL), {_OBJECT_ARRAY_TYPE}, {_STRICT_JSON_OPTIONS})"


def to_member_map(parsed_object: str) -> str:
    """Convert a parsed object to a map from member name to token, keeping the last value for duplicate keys."""
    keys = f"map_keys({parsed_object})"
    entries = f"map_entries({parsed_object})"
    is_last = f"NOT array_contains(slice({keys}, place + 2, size({keys})), entry.key)"
    deduplicated = f"""if(size(array_distinct({keys})) = size({keys}),
        {entries}, filter({entries}, (entry, place) -> {is_last}))"""
    return f"map_from_entries(transform({deduplicated}, entry -> struct(substr(entry.key, 2), entry.value)))"


def token_to_string(token: str) -> str:
    """Return the value of a JSON string, or null for any other token."""
    return f"if(startswith({token}, '{_MARKER}'), substr({token}, 2), NULL)"


def token_to_double(token: str) -> str:
    """Convert a JSON number, boolean (1 or 0) or numeric string to a double; return null for any other token."""
    return f"""CASE substr({token}, 1, 1)
        WHEN '{_MARKER}' THEN {cells.to_double(f"substr({token}, 2)")}
        WHEN 't' THEN 1D
        WHEN 'f' THEN 0D
        WHEN '[' THEN NULL
        WHEN '{{' THEN NULL
        ELSE try_cast({token} AS double)
    END"""


def token_to_long(token: str) -> str:
    """Convert a JSON integer that fits in 64 bits to a bigint; return null for any other token."""
    return f"if({token} RLIKE '^-?[0-9]+$', try_cast({token} AS bigint), NULL)"
