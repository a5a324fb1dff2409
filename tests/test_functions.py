"""Tests for the column functions, comparing them with Python's parsers on generated input."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plugtide.functions import json_values, numbers, text, times
from tests import brute_force
from tests.support import at, collect_rows

batch_settings = settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def batches_of(strategy):
    """Return a strategy for lists of 200 values, so a single Spark job checks a whole batch."""
    return st.lists(strategy, min_size=200, max_size=200)


def concatenated_strings(*tokens):
    return st.lists(st.sampled_from(tokens), max_size=9).map("".join)


@pytest.fixture
def apply(frame):
    def apply_to_values(column_fn, values, data_type="string"):
        result_df = frame([(value,) for value in values], f"x {data_type}").select(
            column_fn(F.col("x"))
        )
        return [result for (result,) in collect_rows(result_df)]

    return apply_to_values


@batch_settings
@given(batches_of(concatenated_strings(",", '"', '""', "a", " ", "\\", "ä")))
def test_csv_fields_matches_python_csv_module(apply, lines):
    assert apply(text.csv_fields, lines) == [
        brute_force.parse_csv_line(line) for line in lines
    ]


@batch_settings
@given(
    batches_of(
        concatenated_strings(
            "0", "7", "922337203685477580", ".", "-", "+", "e", " ", "d", "NaN", "\n"
        )
    )
)
def test_numbers_parse_strictly(apply, inputs):
    assert apply(numbers.parse_decimal, inputs) == list(
        map(brute_force.decimal_in, inputs)
    )
    assert apply(numbers.parse_integer, inputs) == list(
        map(brute_force.integer_in, inputs)
    )


@batch_settings
@given(batches_of(st.binary(max_size=8)))
def test_invalid_utf8_replacement_matches_python(apply, values):
    assert apply(text.decode_utf8, values, "binary") == [
        v.decode(errors="replace") for v in values
    ]


json_texts = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**70), 2**70)
    | st.floats(-1e9, 1e9)
    | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=5,
).map(json.dumps)


@batch_settings
@given(
    batches_of(
        json_texts
        | concatenated_strings(
            "{", "}", "[", "]", ",", '"a":', '"', "1", "null", " ", "NaN", "\\"
        )
    )
)
def test_json_parsing_accepts_only_complete_strict_json(frame, inputs):
    parsed_df = json_values.with_parsed_json(
        frame([(t,) for t in inputs], "text string"), F.col("text"), "value"
    )
    for source, serialized in collect_rows(
        parsed_df.select("text", F.to_json("value"))
    ):
        assert brute_force.parse_strict_json(
            serialized
        ) == brute_force.parse_strict_json(source), source


@batch_settings
@given(
    batches_of(
        json_texts
        | concatenated_strings(
            *'[]{},:"1-\\', "\\u0000", "\\u0001", "\\ud83d", "u0000", ".0", "0", "e1"
        )
    )
)
def test_escaped_literals_round_trip_exactly(frame, inputs):
    def parse_lossless(json_text):
        return json.loads(json_text, parse_int=str.encode, parse_float=str.encode)

    inputs = [
        *inputs,
        '[1.0,"2.0 \\" 3.0",-0.00,5.0e1,1e999]',
        json.dumps(["a.0\n", 1.5] * 50_000),
        "9" * 1200,
    ]
    inputs += [
        "{1:2}",
        "[01]",
        r'{"\u00001": "\u00002", "\\u0001": ["\"\u0000\u00010041\\\ud83d"]}',
    ]
    parsed_df = json_values.with_parsed_json(
        frame([(t,) for t in inputs], "text string"),
        json_values.escape_literals("text"),
        "value",
    )
    for source, serialized in collect_rows(
        parsed_df.select("text", json_values.to_unescaped_json("value"))
    ):
        is_valid = brute_force.parse_strict_json(source) is not brute_force.INVALID_JSON
        assert (
            parse_lossless(serialized) == parse_lossless(source)
            if is_valid
            else serialized is None
        ), source


def test_json_parsing_raises_instead_of_changing_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    with pytest.raises(RuntimeError, match="allowDuplicateKeys"):
        json_values.with_parsed_json(session.range(1), F.lit("1"), "value")


def test_decimal_to_integer_conversion_is_exact(apply):
    nines = "9" * 30
    inputs = [
        f"1.{nines}",
        f"-0.{nines}",
        f"1{nines}e-30",
        f"0.001{nines}e3",
        f"{2**63 - 1}.{nines}",
        str(2**63),
    ]
    inputs += [
        "1e-400",
        f"1.{'0' * 30}1",
        "1.000",
        "-20",
        "2e1",
        "0",
        "-0.0e5",
        ".5",
        "+7.",
        str(-(2**63)),
    ]
    truncated = [
        brute_force.null_on_overflow(int(Decimal(literal)), 64) for literal in inputs
    ]
    assert apply(numbers.truncate_decimal, inputs) == truncated
    assert apply(numbers.whole_decimal, inputs) == [
        n if n == Decimal(t) else None for n, t in zip(truncated, inputs)
    ]


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    inputs = [" a\t b　\n", "  ", "", None, "a" + " " * 200_000 + "b"]
    assert apply(text.strip_to_null, inputs) == ["a\t b", None, None, None, inputs[-1]]


def test_glob_treats_only_asterisk_and_question_mark_as_wildcards(apply):
    names = ["a_1%.csv", "ab1%.csv", "a_1x.csv", "a_12%.csv", "a_1%", "A_1%.csv"]
    matches = apply(lambda name: text.matches_glob(name, "a_?%*"), names)
    assert matches == [True, False, False, False, True, False]


def test_split_names_drops_blanks_and_keeps_duplicates():
    assert (
        text.split_names(" a, b,,a ,")
        == text.split_names(["a ", "b", " ", "a"])
        == ["a", "b", "a"]
    )
    assert text.split_names(None) == text.split_names("") == []


def test_parse_instant_requires_iso_8601_with_utc_offset(apply):
    cases = {
        "2025-03-03T00:00:01Z": at(1),
        "2025-03-03T00:00:00.000001+00:00": at(0.000001),
        "2025-03-03T00:00:00,5Z": at(0.5),
        "2025-03-03T01:31+01:30": at(60),
        "2025-03-02T23:00:00-0100": at(0),
        "2025-03-03T02:00:00+02": at(0),
        "2025-03-03T00:00:00": None,
        "2025-03-03 00:00:00Z": None,
        "2025-03-03T00:00:00Z\n": None,
        "2025-03-03T00:00:00UTC": None,
        "2025-02-30T00:00:00Z": None,
        "2025-03-03": None,
        "": None,
    }
    assert apply(times.parse_instant, cases) == list(cases.values())


def test_time_functions_use_utc_for_pre_epoch_timestamps(apply):
    instants = [datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)]
    hour_start = datetime(1969, 12, 31, 23, tzinfo=timezone.utc)
    assert apply(
        lambda t: times.floor_time(t, times.SECONDS_PER_HOUR), instants, "timestamp"
    ) == [hour_start]
    assert apply(times.utc_date, instants, "timestamp") == [date(1969, 12, 31)]
    assert apply(times.utc_hour, instants, "timestamp") == [23]
    assert apply(times.utc_minute, instants, "timestamp") == [59]
    assert apply(times.format_instant, instants, "timestamp") == [
        "1969-12-31T23:59:59.999999Z"
    ]
