"""Strict JSON parsing and typed accessors for parsed values.

A JSON value is represented as a variant, and a JSON object as a map from keys to variants. A
missing member is SQL null, while a JSON ``null`` is a variant null. Defaults apply only to missing
members, so the distinction is preserved throughout.

Variants do not round-trip losslessly: ``5.0`` loses its fractional part, ``1e999`` becomes a string
and a lone surrogate becomes ``?``. JSON text is therefore stored verbatim, with new members appended.
When it has to be restructured, ``escape_literals`` protects these values during parsing.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.functions.evaluation import with_column_evaluated_once
from plugtide.functions.numbers import DECIMAL_PATTERN
from plugtide.session import JSON_DEFAULTS

JSON_OBJECT_TYPE = "map<string, variant>"
JSON_OBJECT_ARRAY_TYPE = f"array<{JSON_OBJECT_TYPE}>"

# Maps the first three letters of the `schema_of_variant` result to a JSON type.
_JSON_TYPES = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object'
)"""

_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UP_TO_NUMBER_PATTERN = r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
# Unicode escapes for surrogates and for the two control characters `escape_literals` uses as sentinels.
_UNSAFE_ESCAPE_PATTERN = "(?:000[01]|[dD][89a-fA-F][0-9a-fA-F]{2})"


def with_parsed_json(
    df: DataFrame, text: Column, column_name: str, data_type: str = "variant"
) -> DataFrame:
    """Add a column with the parsed value, or null unless the *entire* text is strict JSON of ``data_type``.

    Duplicate keys keep their last value. Spark's parser also rejects nesting beyond about 1,000 levels,
    numbers over 1,000 digits, keys over 50,000 characters and strings over 20 million characters.
    It stops after the first value, so the text is wrapped in an array with its own hash as the second
    element. Trailing content displaces the hash and can therefore be detected.
    """
    for key, value in JSON_DEFAULTS.items():
        if df.sparkSession.conf.get(key) != value:
            raise RuntimeError(
                f"Set {key} to {value}, as build_session does, before parsing JSON"
            )
    wrapped_json = F.expr(
        "try_parse_json('[' || _text || ',' || xxhash64(_text) || ']')"
    )
    value = F.expr(
        f"""CASE WHEN try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64(_text)
                 THEN try_variant_get(_sealed, '$[0]', '{data_type}') END"""
    )
    parsed_df = df.withColumn("_text", text).withColumn("_sealed", wrapped_json)
    return with_column_evaluated_once(parsed_df, column_name, value).drop(
        "_text", "_sealed"
    )


def escape_literals(text: Column | str) -> Column:
    """Encode numbers and unsafe Unicode escapes as sentinel-prefixed strings. Valid JSON stays valid."""
    escaped_text = F.regexp_replace(
        text, _build_escape_pattern(_UNSAFE_ESCAPE_PATTERN), r"$1\\u0001$2"
    )
    return F.regexp_replace(
        escaped_text,
        rf"{_UP_TO_NUMBER_PATTERN}({_NUMBER_PATTERN})(?!\s*+:)",
        r'$1"\\u0000$2"',
    )


def parse_escaped_members(text: Column | str) -> Column:
    """Apply ``escape_literals`` and parse the result into a map. The text must be a JSON object."""
    return as_object(F.try_parse_json(escape_literals(text)))


def to_unescaped_json(value: Column | str) -> Column:
    """Serialize a value parsed from ``escape_literals`` output to JSON, restoring the original literals."""
    with_numbers_restored = F.regexp_replace(
        F.to_json(value), r'"\\u0000([^"]*+)"', "$1"
    )
    return F.regexp_replace(
        with_numbers_restored, _build_escape_pattern("0001"), r"$1\\u"
    )


def _build_escape_pattern(hex_digits: str) -> str:
    """Build a regex capturing the text before the next matching escape and its digits, skipping other escapes."""
    return rf"(?s)\G((?:[^\\]++|\\(?!u{hex_digits}).)*+)\\u({hex_digits})"


def deduplicate_keys(text: Column, parsed_value: Column, members: Column) -> Column:
    """Trim valid JSON text and remove duplicate keys, keeping the last value of each.

    ``parsed_value`` is the parsed text, and ``members`` is its map if it is an object. The text is rewritten
    only if parsing dropped a colon, which cannot happen when an object has one comma fewer than members.
    """

    def count_char(char: str, column: Column) -> Column:
        return F.octet_length(column) - F.octet_length(F.replace(column, F.lit(char)))

    trimmed = F.btrim(text, F.lit(" \t\n\r"))
    has_unique_keys = (count_char(",", text) + 1 == F.size(members)) | (
        count_char(":", F.to_json(parsed_value)) >= count_char(":", text)
    )
    return F.when(has_unique_keys, trimmed).otherwise(
        to_unescaped_json(F.try_parse_json(escape_literals(text)))
    )


def append_member(text: Column, key: str, value: Column) -> Column:
    """Append a member to a serialized JSON object. The text must have no surrounding whitespace."""
    prefix = F.left(text, F.length(text) - 1)
    separator = F.when(F.rtrim(prefix, F.lit(" \t\n\r")) == "{", "").otherwise(",")
    member_json = F.to_json(F.struct(value.alias(key)), {"ignoreNullFields": "false"})
    return F.concat(prefix, separator, F.substr(member_json, F.lit(2)))


def get_member(members: Column | str, key: Column | str) -> Column:
    """Return an object's member as a variant, or null if the key is missing.

    Uses a map lookup because ``variant_get`` throws and catches an exception for each missing key.
    """
    return F.try_element_at(members, F.lit(key))


def json_type(value: Column | str) -> Column:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return F.try_element_at(
        F.expr(_JSON_TYPES), F.substring(F.schema_of_variant(value), 1, 3)
    )


def as_object(value: Column | str) -> Column:
    """Return a JSON object as a map of its members, or null for any other value."""
    return F.try_variant_get(value, "$", JSON_OBJECT_TYPE)


def as_string(value: Column | str) -> Column:
    """Return the content of a JSON string, or null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def as_number(value: Column | str) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return F.when(json_type(value) == "number", F.try_variant_get(value, "$", "double"))


def as_integer(value: Column | str) -> Column:
    """Return a 64-bit JSON integer literal as a bigint, or null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def extract_numeric_text(json_text: Column) -> Column:
    """Extract numeric text from a serialized JSON number, boolean (as 1 or 0) or numeric string."""
    return (
        F.when(
            json_text.rlike(rf'\A"?{DECIMAL_PATTERN}"?\z'),
            F.btrim(json_text, F.lit('"')),
        )
        .when(json_text == "true", "1")
        .when(json_text == "false", "0")
    )


def build_object(values: Mapping[str, Column]) -> Column:
    """Build a JSON object from scalar or variant columns. SQL null becomes JSON ``null``."""
    pairs = [(F.lit(key), value.cast("variant")) for key, value in values.items()]
    return F.create_map(*(column for pair in pairs for column in pair)).cast(
        JSON_OBJECT_TYPE
    )


def set_members(members: Column, values: Mapping[str, Column]) -> Column:
    """Add or overwrite the given keys in an object. A null object is treated as empty."""
    new_members = build_object(values)
    unchanged_members = F.map_filter(members, lambda key, _: ~key.isin(*values))
    return F.coalesce(F.map_concat(unchanged_members, new_members), new_members)


def set_default_member(members: Column | str, key: str, value: Column) -> Column:
    """Add the key to an object if it is missing. An existing value is kept, even if null."""
    with_default = F.map_concat(members, build_object({key: value}))
    return F.coalesce(F.when(~F.map_contains_key(members, key), with_default), members)
