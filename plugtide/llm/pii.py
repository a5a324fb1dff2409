"""Detect and redact personally identifiable information (PII), including obfuscated forms.

Each text is scanned as is, and again after a chain of transducers has normalized escapes, homoglyphs,
spelled-out digits and words that stand for ``@`` and ``.``. Each transducer records its edits, so a
span in the normalized text maps back to its exact offsets in the original.
"""

import html
import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from plugtide.llm.words import to_utf8_bytes

PII_TYPES = ("email", "ip", "card", "phone")

# Cyrillic letters, Greek letters, dots and dashes that NFKC does not normalize to the ASCII they resemble.
_HOMOGLYPHS = {
    **dict(
        zip(
            "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ",
            "acdehijopqswxyABCEHIJKMOPSTXY",
            strict=True,
        )
    ),
    **dict(zip("αικνορυΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aikvopuABEHIKMNOPTXYZ", strict=True)),
    **dict(zip("。｡·‐‑‒–−", "...-----", strict=True)),
}
# The names of 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = "(?:" + "|".join(_DIGIT_BY_NAME) + r")\b"
# Spoken forms of digits. These are also common words, so they only match after a digit name.
_SPOKEN_DIGITS = _DIGIT_BY_NAME | {"oh": "0", "zwo": "2"}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_SPOKEN_DIGIT_PATTERN = re.compile(
    rf"(?:({'|'.join(_REPEAT_COUNTS)})[ -])?({'|'.join(_SPOKEN_DIGITS)})\b"
)
_AT_PATTERN = "(?:at|arroba|arobase)"
_DOT_PATTERN = "(?:dot|punkt|point|punto)"
_DOMAIN_LABEL_PATTERN = "[a-z0-9-]{1,63}"

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_RUN_PATTERN = re.compile(r"[0-9+][0-9 ().+-]{6,}")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Identifiers embedded in a longer numeric run: a card number as one token or exactly four groups of four
# digits, and the longest possible phone number that is followed by a space.
_EMBEDDED_PII_PATTERNS = {
    "card": re.compile(
        r"(?<![0-9])(?<![0-9]-)"
        r"(?:(?:[0-9]-?){12,18}[0-9]|(?<![0-9]{4} )[3-6][0-9]{3}(?: [0-9]{4}){3}(?! [0-9]{4}\b))(?![0-9-])"
    ),
    "phone": re.compile(r"\+[0-9](?:[ ().-]{0,3}[0-9]){8,14}(?= )"),
}

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


class Span(NamedTuple):
    """The location of an identifier in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add the columns ``pii_spans`` (the result of ``find_spans`` on ``text``) and ``redacted_text``.

    Redaction replaces each span with a placeholder such as ``[EMAIL]``; overlapping spans share one
    placeholder. Null text has no spans and stays null. Rows are processed independently and other
    columns pass through unchanged; existing columns with either output name are overwritten.
    """
    findings = _build_findings_column()
    redacted = F.coalesce(findings.redacted, "text")
    return documents.withColumns(
        {"pii_spans": findings.spans, "redacted_text": redacted}
    )


def redact_documents(documents: DataFrame) -> DataFrame:
    """Redact ``text`` and update ``n_chars`` if present, keeping the same rows and columns."""
    redacted = _build_findings_column().redacted
    updated_columns = {
        "text": F.coalesce(redacted, "text"),
        "n_chars": F.coalesce(F.length(redacted), "n_chars"),
    }
    return documents.withColumns(
        {
            name: value
            for name, value in updated_columns.items()
            if name in documents.columns
        }
    )


def _build_findings_column() -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_pii(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _detect_and_redact(text.as_py().decode(errors="replace"))
                for text in texts
            ],
            _FINDINGS_TYPE,
        )

    return detect_pii(to_utf8_bytes())


def _detect_and_redact(text: str) -> tuple[list[Span], str | None]:
    """Return the PII spans and the redacted text, which is ``None`` if there is nothing to redact."""
    spans = find_spans(text)
    return spans, redact(text, spans) if spans else None


def find_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and phone numbers, sorted by kind and start offset.

    Unobfuscated identifiers are always reported as is. An identifier that only matches after
    normalization, or is embedded in a longer numeric run, is added as ``disguised`` unless an
    unobfuscated span of the same kind already covers it.
    """
    raw_spans = list(_find_identifiers(text))
    plain_spans = [span for span in raw_spans if not span.disguised]
    normalized, alignments = text, []
    for transducer in _TRANSDUCERS:
        normalized, alignment = transducer.apply(normalized)
        alignments.append(alignment)
    if normalized == text:
        return [
            span
            for span in raw_spans
            if not span.disguised
            or _is_plausible(span.kind, text[span.start : span.end])
        ]

    spans = list(plain_spans)
    for kind, start, end, _ in _find_identifiers(normalized):
        identifier = normalized[start:end]
        for alignment in reversed(alignments):
            start = alignment.source_of(start)[0]
            end = alignment.source_of(end - 1)[1]
        span = Span(kind, start, end, disguised=True)
        if _is_plausible(kind, identifier) and not _is_already_detected(
            span, identifier, plain_spans
        ):
            spans.append(span)
    return sorted(spans, key=_span_sort_key)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span, or group of overlapping spans, with a single placeholder."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _span_sort_key(span: Span) -> tuple[int, int]:
    return PII_TYPES.index(span.kind), span.start


def _is_already_detected(span: Span, identifier: str, plain_spans: list[Span]) -> bool:
    """Check whether a plain span of the same kind covers ``span``, ignoring an adjacent digit word such as "one"."""
    insertion_index = bisect_right(
        plain_spans,
        _span_sort_key(span._replace(start=span.end - 1)),
        key=_span_sort_key,
    )
    candidate = plain_spans[insertion_index - 1] if insertion_index else None
    if not candidate or candidate.kind != span.kind or candidate.end <= span.start:
        return False
    is_covered = candidate.start <= span.start and span.end <= candidate.end
    return is_covered or len(
        re.sub(r"^[0-9] | [0-9]$", "", identifier)
    ) == candidate.end - candidate.start < len(identifier)


def _find_identifiers(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass its validation.

    An invalid match may still contain an identifier, such as a card number followed by its expiry date.
    """
    yield from _find_emails(text)
    numeric_runs = [run.span() for run in _NUMERIC_RUN_PATTERN.finditer(text)]
    detectors = (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        for match in (
            match for run in numeric_runs for match in pattern.finditer(text, *run)
        ):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
            elif kind in _EMBEDDED_PII_PATTERNS:
                submatches = _EMBEDDED_PII_PATTERNS[kind].finditer(text, *match.span())
                yield from (
                    Span(kind, *submatch.span(), disguised=True)
                    for submatch in submatches
                    if is_valid(submatch[0])
                )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outward from the ``@``; a regex starting with the local part would be quadratic."""
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start()


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_plausible(kind: str, text: str) -> bool:
    """Rules out what normalization makes of prose: "it closed at 3 point 5", or one word over and over."""
    if kind == "email":
        tld = text.rpartition(".")[2]
        return tld.isalpha() and len(tld) > 1
    return kind == "ip" or len(set(_extract_digits(text))) > 1


class _Alignment:
    """Records one transducer's edits to map output offsets back to input offsets."""

    def __init__(self):
        self._starts, self._edits = [0], [(0, 0, 0)]

    def add(self, start: int, end: int, source_start: int, source_end: int) -> None:
        self._starts.append(start)
        self._edits.append((end, source_start, source_end))

    def source_of(self, position: int) -> tuple[int, int]:
        """Return the range of input characters that produced the output character at ``position``."""
        end, source_start, source_end = self._edits[
            bisect_right(self._starts, position) - 1
        ]
        if position < end:
            return source_start, source_end
        source_position = source_end + position - end
        return source_position, source_position + 1


class _Transducer:
    """Rewrites regex matches and records the alignment. Matching runs on the text with A-Z lowercased."""

    def __init__(self, pattern: str, rewrite: Callable[[str], str]):
        self._pattern = re.compile(pattern)
        self._rewrite = rewrite

    def apply(self, text: str) -> tuple[str, _Alignment]:
        parts = []
        alignment = _Alignment()
        input_offset = 0
        output_offset = 0
        for match in self._pattern.finditer(text.encode().lower().decode()):
            replacement = self._rewrite(match[0])
            if replacement != match[0]:
                start = output_offset + match.start() - input_offset
                parts += [text[input_offset : match.start()], replacement]
                input_offset = match.end()
                output_offset = start + len(replacement)
                alignment.add(start, output_offset, *match.span())
        return "".join(parts) + text[input_offset:], alignment


def _normalize_character(character: str) -> str:
    """Map a character to its ASCII equivalent if it has one, and drop invisible format characters."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else _HOMOGLYPHS.get(character, character)


def _build_bracketed_pattern(word_pattern: str) -> str:
    suffix_pattern = rf" ?{word_pattern} ?[\])}}>] ?"
    return rf" [\[({{<]{suffix_pattern}|[\[({{<]{suffix_pattern}"


def _parse_spoken_digits(names: str) -> str:
    return "".join(
        _SPOKEN_DIGITS[name] * _REPEAT_COUNTS.get(repeat, 1)
        for repeat, name in _SPOKEN_DIGIT_PATTERN.findall(names)
    )


def _unescape(escape: str) -> str:
    return unquote(escape) if escape.startswith("%") else html.unescape(escape)


_TRANSDUCERS = (
    # Decode HTML character references and percent-encoded "@", "." and "+".
    _Transducer(
        r"&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus|nbsp|shy);|%(?:40|2e|2b)",
        _unescape,
    ),
    # Skip accented Latin letters: they are not homoglyphs and are too frequent to look up individually.
    _Transducer(r"[^\x00-\x7F\xC0-\xFF]", _normalize_character),
    _Transducer(
        rf"\b{_DIGIT_NAME_PATTERN}(?:(?:, |[ -]){_SPOKEN_DIGIT_PATTERN.pattern})*",
        _parse_spoken_digits,
    ),
    _Transducer(r"plus(?<!\wplus) ?(?=[0-9])", lambda _: "+"),
    _Transducer(_build_bracketed_pattern(f"(?:{_AT_PATTERN}|@)"), lambda _: "@"),
    # A bare "at" is common in prose, so it only matches before a domain whose dot is also obfuscated, or
    # between a local part that ends in a digit and a domain with a well-known TLD.
    _Transducer(
        rf" (?:@ |{_AT_PATTERN} (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,4}}{_DOMAIN_LABEL_PATTERN}(?: {_DOT_PATTERN} | ?[\[({{<] ?(?:{_DOT_PATTERN}|\.) ?[\])}}>]))"
        rf"|(?<=[0-9] ){_AT_PATTERN} (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{1,4}}(?:com|org|net|edu|gov)\b))",
        lambda _: "@",
    ),
    _Transducer(
        _build_bracketed_pattern(rf"(?:{_DOT_PATTERN}|\.)")
        + rf"| (?:{_DOT_PATTERN}|\.) ",
        lambda _: ".",
    ),
)
