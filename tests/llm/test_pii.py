"""Identifiers against the plain patterns, and disguises. Every address and number is made up for the test."""

import itertools
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plugtide.llm import pii, queries
from tests.llm.corpora import sha256
from tests.support import assert_same_rows, read_table_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, candidate):
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    return {
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }.get(kind, True)


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_embedded_cards(text):
    """Yield spans of valid card numbers (one token or four 4-digit groups) inside invalid card matches."""
    for match in re.finditer(PATTERNS["card"], text or ""):
        token_spans = [
            (match.start() + token.start(), match.start() + token.end())
            for token in re.finditer("[^ ]+", match[0])
        ]
        for length, group in itertools.groupby(
            token_spans, lambda span: span[1] - span[0]
        ):
            group = list(group)
            for start, end in (
                [(group[0][0], group[-1][1])] if length == len(group) == 4 else group
            ):
                if is_valid("card", text[start:end]) and not is_valid("card", match[0]):
                    yield "card", start, end


def format_spans(spans):
    return ",".join(
        f"{kind}:{start}:{end}"
        for kind in PATTERNS
        for span_kind, start, end in sorted(spans)
        if span_kind == kind
    )


def test_detects_plain_identifiers_and_ignores_prose(spark, corpus_dir):
    expected = []
    for doc_id, text, *_ in read_table_rows(corpus_dir, "documents"):
        spans = find_reference_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(format_spans(spans)),
                format_spans([*spans, *find_embedded_cards(text)]),
            )
        )
    assert_same_rows(queries.personal_data_spans(spark, corpus_dir), expected)


TEXT_FRAGMENTS = [
    *"a_@.. -+()019é",
    "@b.c",
    "255",
    "256",
    "1.2.3",
    "4111",
    "1111",
    " at ",
    " dot ",
    "two ",
    "​",
    "７",
]


@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "%40", "&#46;", "&#1;", "double ", "oh "]),
        max_size=40,
    ).map("".join)
)
@settings(max_examples=2000, deadline=None)
def test_plain_spans_match_reference_patterns(text):
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] com"),
        ("email", "Jo(AT)example(.)org"),
        ("email", "jo dot ann at mail dot example dot com"),
        ("email", "jo.81 at mail7.example.com"),
        ("email", "jo @ example . com"),
        ("email", "jо@ехample.com"),
        ("email", "jo​＠exam­ple．com"),
        ("email", "oﬃce arroba example punto es"),
        ("email", "&#106;o&#64;example&#X2E;com"),
        ("email", "jo&commat;exam&shy;ple&period;co&#109;"),
        ("email", "jo&#xFF20;example [dot] com"),
        ("email", "jo%40example%2Eorg"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "one nine two dot zero dot two dot 7"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111 1111 eins-eins-eins-eins"),
        ("phone", "%2B1&nbsp;202&nbsp;555&nbsp;0143"),
        ("phone", "plus one two oh two, triple five, oh one double-four"),
        ("phone", "plus One two zero two, five five five, zero one four three"),
        ("phone", "+𝟏 (٢٠٢) 555–0143"),
    ],
)
def test_obfuscated_span_maps_to_exact_original_offsets(kind, disguise):
    prefix = "😀 ﬁve​ [dot] seven things: "
    suffix = "; then two more"
    spans = pii.find_spans(prefix + disguise + suffix)
    assert spans == [(kind, len(prefix), len(prefix + disguise), True)]
    assert (
        pii.redact(prefix + disguise + suffix, spans)
        == f"{prefix}[{kind.upper()}]{suffix}"
    )


@pytest.mark.parametrize(
    "text",
    [
        "look at example.com",
        "it closed at 3 point 5",
        "dos " * 17,
        "at one point . nine",
        "someone at home",
    ],
)
def test_prose_is_not_flagged_as_obfuscated_pii(text):
    assert pii.find_spans(text) == []


def test_standalone_number_words_and_escapes_are_not_flagged():
    assert (
        pii.find_spans(
            "oh, oh, double oh " * 9 + "at 50%40 &#64; &#xD800;&#9999999;&#0;&#1; R&D"
        )
        == []
    )


def test_adjacent_number_word_does_not_extend_plain_span():
    assert pii.find_spans("call +1 (202) 555-0143 one more time") == [
        ("phone", 5, 22, False)
    ]
    assert pii.find_spans("call +1 (202) 555-01 four three") == [
        ("phone", 5, 20, False),
        ("phone", 5, 31, True),
    ]


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("+1 (202) 555-0143 192.0.2.17", "[PHONE] [IP]"),
        ("4111 1111 1111 1111 12/27", "[CARD] 12/27"),
        ("4111111111111111 5500-0000-0000-0004", "[CARD] [CARD]"),
        ("one thing: 192.0.2.17 4111111111111111", "one thing: [IP] [CARD]"),
        ("3000 4111 1111 1111 1111 2000", "3000 4111 1111 1111 1111 2000"),
    ],
)
def test_adjacent_number_does_not_prevent_detection(text, redacted):
    spans = pii.find_spans(text)
    assert pii.redact(text, spans) == redacted
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1-",
        "1.",
        "a@",
        "@a.",
        "+1 ",
        "one ",
        " at ",
        "x@y.zz one ",
        "[ ",
        "０",
    ],
)
def test_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    pii.find_spans(unit * 100_000)
    assert time.process_time() - start_time < 10


def test_redaction_preserves_rows_and_columns(frame):
    rows = [
        (1, "to 10.0.0.1@example.com.", 24, "x"),
        (None, None, None, None),
        (2, "", 7, "y"),
        (2, "", 7, "y"),
    ]
    documents_df = frame(
        rows, "doc_id bigint, text string, n_chars bigint, pii_spans string"
    )
    assert_same_rows(
        pii.redact_documents(documents_df), [(1, "to [EMAIL].", 11, "x"), *rows[1:]]
    )
    redacted_df = pii.find_personal_data(documents_df).select("redacted_text")
    assert_same_rows(redacted_df, [("to [EMAIL].",), (None,), ("",), ("",)])
