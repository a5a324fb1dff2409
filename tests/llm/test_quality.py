"""Test quality counts against a Python reference, and learned thresholds against labels and injected outliers."""

from collections import Counter

from plugtide.llm import quality, queries
from tests.llm.corpora import generate_text, make_ngrams, split_words
from tests.support import assert_same_rows, collect_rows, read_table_rows

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, words string, row_hash string"


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(trigrams := make_ngrams(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_documents_df(frame, rows):
    return frame([(*row, "x", "y", "z") for row in rows], DOCUMENTS_SCHEMA)


def test_counts_match_python_reference(spark, corpus_dir):
    results = collect_rows(queries.quality_verdicts(spark, corpus_dir))
    expected = [
        (doc_id, *expected_base_counts(text))
        for doc_id, text, *_ in read_table_rows(corpus_dir, "documents")
    ]
    assert_same_rows([row[:7] for row in results], expected)
    assert all(
        is_kept == (not base_failed and not violations)
        for *_, base_failed, is_kept, violations in results
    )


def test_filter_decisions_match_labels(spark, sample_dir):
    labels = {
        doc_id: bool(label)
        for doc_id, label, _ in read_table_rows(sample_dir, "labels")
    }
    results = collect_rows(
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (labels[row[0]], row[-2]) for row in results if row[0] in labels
    )
    assert confusion_matrix[True, False] <= 0.005 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_outlier_thresholds_depend_on_language_and_source(no_broadcasts, frame):
    def generate_table_text(seed):
        return generate_text(seed, 100).replace("\n", " | \n").replace("an", "an%")

    rows = [(n, generate_text(n, 100), "en", "news") for n in range(300)]
    rows += [(1000 + n, generate_table_text(n), "en", "tables") for n in range(100)]
    rows += [
        (2000 + n, generate_text(n, 100, syllables=6), "de", "news") for n in range(100)
    ]
    rows += [
        (3000, generate_text(0, 100, syllables=6), "de", "rare"),
        (3001, generate_text(0, 100), "rare", None),
    ]
    rows += [
        (-1, generate_table_text(-1), "en", "news"),
        (-2, generate_text(0, 100, syllables=6), "en", "news"),
    ]
    rows += [
        (-3, generate_text(0, 100), "de", "rare"),
        (-4, generate_text(0, 100).upper(), None, None),
    ]
    documents_df = no_broadcasts.read.parquet(
        *make_documents_df(frame, rows).inputFiles()
    )
    rejected_df = quality.evaluate_quality(documents_df.repartition(5)).filter(
        "NOT kept"
    )
    expected = [
        (-1, ["symbols"]),
        (-2, ["word_length"]),
        (-3, ["word_length"]),
        (-4, ["capitals"]),
    ]
    assert_same_rows(rejected_df.select("doc_id", "broken_rules"), expected)


def test_filters_each_row_by_its_own_text_without_python_udfs(frame):
    valid_rows = [
        (1, generate_text(1, 90), None, "a"),
        (1, generate_text(1, 90), None, "a"),
        (None, generate_text(2, 90), "a", None),
    ]
    documents_df = make_documents_df(
        frame, [*valid_rows, (1, "short", None, "a"), (None, None, None, None)]
    )
    filtered_df = quality.drop_low_quality(documents_df)
    assert_same_rows(filtered_df, [(*row, "x", "y", "z") for row in valid_rows])
    for result_df in (
        quality.compute_text_counts(documents_df),
        quality.evaluate_quality(documents_df),
        filtered_df,
    ):
        assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
