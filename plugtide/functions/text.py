"""Text decoding, trimming and CSV splitting."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The lookbehind keeps matching linear when the text contains a long run of internal whitespace.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"

# Quoting can only begin at the start of a field. An unterminated quote consumes the rest of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
_CSV_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def strip_to_null(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Return null if the result is empty."""
    return F.nullif(F.regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters. Avoids ``lower``, which costs each executor seconds of ICU initialization."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of fields.

    ``from_csv`` needs the field count in advance and converts empty fields to null, but callers
    need to count fields and preserve empty strings. Lines without quotes use a plain split.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_content = F.regexp_extract(field, rf"\A{_QUOTED_FIELD_PATTERN}", 1)
    suffix = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
    return F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)


def matches_glob(text: Column, glob: str) -> Column:
    """Check whether the entire text matches a glob with the wildcards ``*`` and ``?``.

    The glob is translated to ``LIKE`` so that a simple prefix pattern is pushed down to the scan.
    """
    glob_to_like = {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"}
    return text.like(glob.translate(str.maketrans(glob_to_like)))


def split_names(names: str | Iterable[str] | None) -> list[str]:
    """Return trimmed, non-empty names from an iterable or comma-separated string, keeping duplicates."""
    parts = names.split(",") if isinstance(names, str) else names or ()
    return [name for name in map(str.strip, parts) if name]
