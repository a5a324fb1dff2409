"""Test the distributed Katz model against an in-memory reference model and on held-out documents."""

import itertools
import json
import math
import random
import shutil
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from plugtide.llm import katz, parcels, queries
from tests.llm.corpora import lower, make_ngrams, split_words
from tests.support import assert_same_rows, collect_rows, read_table_rows

START, END = object(), object()


class ReferenceKatzModel:
    """Reference model that computes backoff weights by definition, summing lower-order probabilities."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for ngram in itertools.chain.from_iterable(map(self.ngrams, texts)):
            for start in range(order):
                self.after[ngram[start:-1]][ngram[-1]] += 1
        spectra = [Counter() for _ in range(order)]
        for context, next_word_counts in self.after.items():
            spectra[len(context)].update(next_word_counts.values())
        self.discounts = [
            dict(enumerate(katz.compute_good_turing_discounts(spectrum)))
            for spectrum in spectra
        ]
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def ngrams(self, text):
        return make_ngrams(
            [START] * (self.order - 1) + split_words(lower(text)) + [END], self.order
        )

    def seen(self, context):
        counts = self.after.get(context, Counter())
        discounted = {
            word: n - self.discounts[len(context)].get(n, 0) / katz.FIXED_POINT_SCALE
            for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: count / total for word, count in discounted.items()}

    def weight(self, context):
        lower_order_mass = (
            math.fsum(
                self.probability(word, context[1:]) for word in self.seen(context)
            )
            if context
            else 0
        )
        return (1 - math.fsum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, word, context):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(word, context[1:]) if context else 1
        )

    def scores(self, text):
        """Return ``(n_tokens, n_known, base_score, score)`` for the text."""
        unigrams = self.after[()]
        ngrams = self.ngrams(text)
        counts = [unigrams[ngram[-1]] for ngram in ngrams]
        total = unigrams.total() + len(unigrams) + 1
        base_score = sum(math.log10((count + 1) / total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram[-1], ngram[:-1])) for ngram in ngrams
        )
        return len(counts), sum(map(bool, counts)), base_score, score


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(400)]
    weights = [1 / (rank + 1) ** 1.3 for rank in range(400)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


def test_scores_match_reference_model(spark, corpus_dir, sample_dir):
    rows = read_table_rows(corpus_dir, "documents")
    documents = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text, *_ in rows
    ]
    reference = ReferenceKatzModel(
        [text for _, held_out, text in documents if not held_out], 3
    )
    expected = []
    for doc_id, held_out, text in documents:
        n_tokens, n_known, base_score, score = reference.scores(text)
        expected.append(
            (
                doc_id,
                held_out,
                n_tokens,
                n_known,
                reference.after[()].total(),
                base_score,
                score,
            )
        )
    actual = collect_rows(queries.katz_scores(spark, corpus_dir))
    assert_same_rows(actual, expected)
    if corpus_dir == sample_dir:
        assert (
            sum(
                score - base_score
                for _, held_out, *_, base_score, score in actual
                if held_out
            )
            > 0
        )


@pytest.mark.parametrize("order", [1, 4])
def test_saved_model_scores_larger_corpus_across_blocks(
    spark, texts, tiny_groups, tmp_path, order
):
    training_texts = [*generate_zipf_texts(1, 60), None, "A a", "A a"]
    katz.train_model(
        texts([(None, text) for text in training_texts]),
        str(tmp_path / "it's a model"),
        order,
    )
    rows = [
        *enumerate(generate_zipf_texts(2, 500)),
        (None, None),
        (7, "never seen"),
        (7, "never seen"),
    ]
    scores_df = katz.score_documents(
        texts(rows), katz.load_model(spark, str(tmp_path / "it's a model")), passes=2
    )
    reference = ReferenceKatzModel(training_texts, order)
    assert_same_rows(
        scores_df, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


@pytest.fixture
def delivered(monkeypatch):
    """Track the number of records shuffled by each ``parcels.deliver`` call."""
    record_counts = []
    original_deliver = parcels.deliver

    def deliver_spy(messages_df, *args, **kwargs):
        record_counts.append(
            sum(size for (size,) in messages_df.select("size").collect())
        )
        return original_deliver(messages_df, *args, **kwargs)

    monkeypatch.setattr(parcels, "deliver", deliver_spy)
    return record_counts


def test_scoring_training_text_skips_bigram_lookup(texts, tmp_path, delivered):
    corpus = generate_zipf_texts(4, 80)
    documents_df = texts(list(enumerate(corpus)))
    reference = ReferenceKatzModel(corpus, 3)
    vocab_size = len({word for text in corpus for word in split_words(text)})
    padded = [
        token for text in corpus for token in (START, START, *split_words(text), END)
    ]
    n_trigrams = len(set(make_ngrams([START, START, *padded], 3)))
    model = katz.train_model(documents_df, str(tmp_path / "model"))
    assert (
        delivered.count(vocab_size) == 1
    ), "training gets the word ids without asking for them"

    delivered.clear()
    assert_same_rows(
        katz.score_documents(documents_df, model),
        [(n, *reference.scores(t)) for n, t in enumerate(corpus)],
    )
    # One request and one reply per word id, unigram (including the start and end tokens) and trigram.
    assert sum(delivered) == 2 * (vocab_size + (vocab_size + 2) + n_trigrams)


@pytest.mark.parametrize("order", [2, 3])
def test_edge_case_scores_are_identical_with_and_without_stored_denominators(
    spark, texts, tmp_path, order
):
    edge_cases = [(None, None), (1, ""), (1, " "), *[(2, "always the same")] * 9]
    training_rows = [*edge_cases, *enumerate(generate_zipf_texts(5, 60))]
    rows = [
        *training_rows,
        *enumerate(generate_zipf_texts(6, 30)),
        (3, "never seen"),
        (3, "always the w1"),
    ]
    model = katz.train_model(texts(training_rows), str(tmp_path / "with"), order)

    path_mapping = {
        "vocabulary": "vocabulary",
        "ngrams": "ngrams",
        "longest/entries": f"ngrams/{order}",
    }
    for source, target in path_mapping.items():
        shutil.copytree(tmp_path / "with" / source, tmp_path / "without" / target)
    metadata = json.loads((tmp_path / "with" / "model.json").read_text())
    assert metadata.pop("has_denominators")
    (tmp_path / "without" / "model.json").write_text(json.dumps(metadata))

    models = [model, katz.load_model(spark, str(tmp_path / "without"))]
    with_denominators, without_denominators = (
        collect_rows(katz.score_documents(texts(rows), variant)) for variant in models
    )
    assert Counter(with_denominators) == Counter(without_denominators)
    reference = ReferenceKatzModel([text for _, text in training_rows], order)
    assert_same_rows(
        with_denominators, [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_reference_model_distributions_sum_to_one():
    reference = ReferenceKatzModel(
        [*generate_zipf_texts(3, 100), *["always the same"] * 9], 3
    )
    assert all(len(discounts) > 2 for discounts in reference.discounts)
    for context in [*list(reference.after)[::20], ("always", "the"), ("never", "seen")]:
        assert math.fsum(
            reference.probability(word, context) for word in [*reference.after[()], "?"]
        ) == pytest.approx(1)


def test_discounts_reserve_singleton_mass():
    spectrum = {1: 138741, 2: 25413, 3: 10531, 4: 5997, 5: 3565, 6: 2486, 7: 1754}
    discounts = katz.compute_good_turing_discounts(spectrum)
    cutoff_correction = 6 * spectrum[6] / spectrum[1]
    assert 1 - discounts[1] / katz.FIXED_POINT_SCALE == pytest.approx(
        (2 * 25413 / 138741 - cutoff_correction) / (1 - cutoff_correction), abs=1e-4
    )
    assert sum(
        discounts[n] * spectrum[n] for n in range(1, 7)
    ) / katz.FIXED_POINT_SCALE == pytest.approx(138741, rel=1e-4)
    assert len(katz.compute_good_turing_discounts(spectrum | {5: 9000})) == 5
    assert (
        katz.compute_good_turing_discounts({2: 50})
        == katz.compute_good_turing_discounts({})
        == [0]
    )
