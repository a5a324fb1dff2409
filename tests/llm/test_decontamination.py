"""Tests comparing the Wu-Manber search with a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plugtide.llm import decontamination, queries
from plugtide.llm.words import Words
from plugtide.llm.wu_manber import WuManber
from tests.llm.corpora import SCHEMAS, lower, generate_text, sha256, make_ngrams
from tests.support import assert_same_rows, read_table_rows


def expected_contamination(documents, items, ngram_size=13):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in make_ngrams(
            tokenize(text), max(min(ngram_size, len(tokenize(text))), 1)
        ):
            item_ids_by_ngram[ngram].add(str(item_id))
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, *_ in documents:
        words = tokenize(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(make_ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), len(hits), sorted(matched_ids), bool(
            hits
        ) and 20 * len(hits) >= len(words)


def test_contamination_matches_brute_force_lookup(spark, corpus_dir):
    reference = expected_contamination(
        read_table_rows(corpus_dir, "documents"),
        read_table_rows(corpus_dir, "benchmark"),
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), contaminated)
        for *counts, ids, contaminated in reference
    ]
    assert_same_rows(queries.benchmark_contamination(spark, corpus_dir), expected)


def test_multi_block_benchmark_matches_brute_force_lookup(frame, texts):
    rng = random.Random(4)
    items = [(n, " ".join(rng.choices("abcd", k=rng.randint(3, 9)))) for n in range(20)]
    documents = [
        (n, " ".join(rng.choices("abcde", k=rng.randint(0, 400)))) for n in range(40)
    ]
    contamination = decontamination.find_contamination(
        texts(documents),
        frame(items, SCHEMAS["benchmark"]),
        window_words=5,
        item_block_bytes=300,
    )
    actual = contamination.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert_same_rows(actual, list(expected_contamination(documents, items, 5)))


def test_drops_rows_at_five_percent_overlap_regardless_of_null_or_duplicate_ids(
    frame, texts
):
    item_text = generate_text("item", 13)
    at_limit = f"{item_text} {generate_text(1, 247)}"
    under_limit = f"{item_text} {generate_text(1, 248)}"
    clean_rows = [(1, under_limit), (1, under_limit), (None, "clean"), (2, None)]
    documents = texts(
        [*clean_rows, (1, at_limit), (None, item_text), (3, item_text), (3, item_text)]
    )
    actual = decontamination.drop_contaminated(
        documents, frame([(None, item_text)], SCHEMAS["benchmark"])
    )
    assert actual.columns == documents.columns
    assert_same_rows(actual.select("doc_id", "text"), clean_rows)


WORD_LISTS = st.lists(
    st.sampled_from([b"a", b"b", b"a-long-word-1", b"a-long-word-2"]), max_size=300
)


@given(
    source=WORD_LISTS, texts=st.lists(WORD_LISTS, max_size=3), length=st.integers(1, 6)
)
@settings(deadline=None)
def test_wu_manber_shifts_never_skip_a_match(source, texts, length):
    source = source + [b"a"] * length
    patterns = Words([b" ".join(source)])
    text = Words([b" ".join(words) for words in texts])
    matches = WuManber(patterns, patterns.window_starts(length), length).search(text)
    expected = [
        (text_offset + start, pattern_index)
        for text_offset, words in zip(text.bounds, texts)
        for start, ngram in enumerate(make_ngrams(words, length))
        for pattern_index, pattern in enumerate(make_ngrams(source, length))
        if ngram == pattern
    ]
    assert sorted(zip(*matches)) == expected


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words, positions: np.zeros(len(positions), np.uint64)
    )
    patterns = Words([b"a b c", b"c d e"])
    matches = WuManber(patterns, patterns.window_starts(3), 3).search(
        Words([b"x a b c d e a b d"])
    )
    assert sorted(zip(*matches)) == [(1, 0), (3, 1)]
