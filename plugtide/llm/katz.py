"""An n-gram language model with Good-Turing discounts and backoff (Katz, 1987).

    P(w | h) = (count(h w) - discount) / count(h ·)     if h w was seen
             = weight(h) · P(w | h without its first word)     otherwise
    weight(h) = mass reserved by the discounts after h / lower-order mass of the words unseen after h

Discounts are fixed-point values (multiples of 1 / ``FIXED_POINT_SCALE``), so both masses are stored as
integer sums, and every distribution sums to exactly one regardless of Spark's aggregation order. The
mass reserved by the unigrams goes to a single out-of-vocabulary class. If all n-grams of a context are
too frequent to be discounted, its count is incremented by one so that no word has zero probability.

No n-grams are pruned. Each order is a Parquet table, sharded by a hash of the whole n-gram to avoid
skew from frequent words or contexts. The longest n-grams are stored with their denominators, so a
token whose n-gram was observed is scored with a single lookup. Only the remaining tokens back off.
"""

import dataclasses
import json
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.llm import parcels, vocabulary
from plugtide.llm.arrays import (
    distinct,
    reduce_by_group,
    find_record_indices,
    offsets,
    concat_ranges,
)
from plugtide.scratch import Scratch, materialize
from plugtide.sources.filesystem import Folder

ORDER = 3
MAX_DISCOUNTED_COUNT = 5
FIXED_POINT_SCALE = 1 << 16
SCORING_PASSES = 3

# An entry holds its word ids, its count and, below the highest order, three sums over the (n + 1)-grams
# that have it as their context: their counts, their discounts, and the discounted counts of their suffixes.
_NUM_CONTEXT_SUMS = 3
# Entries use their order ``n`` as the topic. Blocks request full entries on ``n`` and only counts on ``-n``.
_DENOMINATORS_TOPIC = 0
_LONGEST_NGRAMS_SCHEMA = "receiver bigint, longest binary"
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclasses.dataclass(frozen=True)
class KatzModel:
    """Metadata of a stored model: the location of its tables and the parameters that every task needs.

    ``discounts[n - 1][c]`` is the fixed-point discount for an n-gram seen ``c`` times. If
    ``has_denominators`` is set, the highest order is stored in the ``longest`` table instead of ``ngrams``.
    """

    path: str
    shards: int
    buckets: int
    discounts: Sequence[Sequence[int]]
    train_tokens: int
    distinct_tokens: int
    reserved_for_unknown: int
    has_denominators: bool = False

    @property
    def order(self) -> int:
        return len(self.discounts)

    @property
    def orders(self) -> range:
        return range(1, self.order + 1)

    @property
    def backoff_orders(self) -> range:
        return self.orders[:-1] if self.has_denominators else self.orders

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return parcels.read_bucketed_table(spark, f"{self.path}/{name}", self.buckets)


def load_model(spark: SparkSession, path: str) -> KatzModel:
    """Load the model that ``train_model`` saved at ``path``."""
    return KatzModel(
        **json.loads(Folder(spark, path).read_text("model.json")) | {"path": path}
    )


def compute_good_turing_discounts(
    spectrum: Mapping[int, int], max_discounted: int = MAX_DISCOUNTED_COUNT
) -> list[int]:
    """Return fixed-point Katz discounts indexed by count. The last one applies to all higher counts.

    ``spectrum[c]`` is the number of n-grams seen ``c`` times. If it is too irregular to keep every
    discounted count positive and at most its original value, the cutoff is lowered, in the worst case
    until nothing is discounted.
    """
    for cutoff in range(max_discounted, 1, -1):
        num_ngrams = [spectrum.get(count, 0) for count in range(cutoff + 2)]
        undiscounted = (cutoff + 1) * num_ngrams[cutoff + 1]
        if all(num_ngrams[1 : cutoff + 1]) and undiscounted < num_ngrams[1]:
            scale, counts = FIXED_POINT_SCALE * num_ngrams[1] / (
                num_ngrams[1] - undiscounted
            ), range(1, cutoff + 1)
            discounts = [
                round(
                    scale
                    * (count - (count + 1) * num_ngrams[count + 1] / num_ngrams[count])
                )
                for count in counts
            ]
            if all(
                0 <= discount < count * FIXED_POINT_SCALE
                for count, discount in zip(counts, discounts)
            ):
                return [0, *discounts, 0]
    return [0]


def train_model(
    documents: DataFrame,
    path: str,
    order: int = ORDER,
    max_discounted: int = MAX_DISCOUNTED_COUNT,
) -> KatzModel:
    """Count all n-grams in the ``(doc_id, text)`` rows and save the model to a new directory.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null text is
    treated as empty, and duplicate rows are counted each time; ids and other columns are ignored.
    With empty input, every token is unknown and has probability one.
    """
    spark = documents.sparkSession
    has_denominators = order > 1
    with Scratch(spark) as scratch:
        blocks = parcels.store(
            vocabulary.build_lexicon_blocks(documents), scratch.new_path()
        )
        num_tokens = blocks.agg(F.sum("n_tokens")).first()[0] or 0
        shards = parcels.shard_count(spark, num_tokens)
        words, word_ids = vocabulary.learn_vocabulary(
            blocks, shards, scratch.new_path()
        )
        parcels.store(words, f"{path}/vocabulary")
        ngrams = vocabulary.apply_with_word_ids(
            blocks,
            word_ids,
            shards,
            partial(_count_block_ngrams, order, shards),
            parcels.PARCELS,
        )
        table_name = "longest/entries" if has_denominators else f"ngrams/{order}"
        ngram_table = parcels.store(
            parcels.apply_per_receiver(ngrams, partial(_merge_counts, order)),
            f"{path}/{table_name}",
        )

    spectrum = _compute_frequency_spectrum(ngram_table, order, max_discounted)
    discounts = [compute_good_turing_discounts(spectrum, max_discounted)]
    for n in range(order - 1, 0, -1):
        with Scratch(spark) as scratch:
            # Aggregate the (n + 1)-grams by suffix to get this order's counts, and send those back to their shards.
            suffixes = parcels.apply_per_receiver(
                ngram_table, partial(_send_suffixes, n, order, shards)
            )
            counts_and_replies = parcels.apply_per_receiver(
                suffixes, partial(_count_suffixes, n)
            )
            counts, replies = parcels.store_with_replies(
                counts_and_replies, scratch.new_path(), n
            )
            spectrum = _compute_frequency_spectrum(counts, n, max_discounted)
            discounts.insert(0, compute_good_turing_discounts(spectrum, max_discounted))
            context_sums = parcels.deliver(
                replies,
                ngram_table,
                partial(_sum_by_context, n, order, shards, discounts[:2]),
            )
            entries = parcels.deliver(
                context_sums, counts, partial(_merge_entries, n, order)
            )
            if n == order - 1:
                entries, replies = parcels.store_with_replies(
                    entries, scratch.new_path(), n
                )
                denominators = parcels.deliver(
                    replies, ngram_table, partial(_collect_denominators, order, shards)
                )
                parcels.store(denominators, f"{path}/longest/denominators")
            ngram_table = parcels.store(entries, f"{path}/ngrams/{n}")

    reserved_mass = sum(
        discount * spectrum.get(count, 0) for count, discount in enumerate(discounts[0])
    )
    buckets = parcels.get_bucket_count(spark)
    distinct_tokens = sum(spectrum.values())
    model = KatzModel(
        path,
        shards,
        buckets,
        discounts,
        num_tokens,
        distinct_tokens,
        reserved_mass,
        has_denominators,
    )
    Folder(spark, path).publish_text(
        "model.json", json.dumps(dataclasses.asdict(model))
    )
    return model


def score_documents(
    documents: DataFrame, model: KatzModel, passes: int = SCORING_PASSES
) -> DataFrame:
    """Compute the log10 probability of the full text of each ``(doc_id, text)`` row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score``, and
    ``base_score``, a unigram baseline with add-one smoothing. Null text is treated as empty and has
    only an end token. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input gives empty output.

    Document blocks are split across ``passes`` sequential passes, so that executor disks hold the
    lookup data of only one pass at a time.
    """
    spark = documents.sparkSession
    replica_capacity = model.shards * parcels.get_target_group_size(spark)
    ngrams = model.table(spark, "ngrams")

    def score_pass(blocks: DataFrame, num_tokens: int) -> DataFrame:
        look_up = partial(
            parcels.deliver, replicas=math.ceil(num_tokens / replica_capacity)
        )
        with Scratch(spark) as lookup_scratch:
            if model.has_denominators:
                requests = parcels.apply_per_receiver(
                    blocks, partial(_request_longest_ngrams, model)
                )
                replies = look_up(
                    requests,
                    model.table(spark, "longest"),
                    partial(_look_up_longest_ngrams, model.order),
                )
                longest_stats = parcels.deliver(
                    replies,
                    blocks,
                    partial(_collect_longest_ngram_stats, model),
                    _LONGEST_NGRAMS_SCHEMA,
                )
                blocks = blocks.join(
                    parcels.store(longest_stats, lookup_scratch.new_path()).hint(
                        "merge"
                    ),
                    "receiver",
                )
            replies = look_up(
                parcels.apply_per_receiver(
                    blocks, partial(_request_backoff_ngrams, model)
                ),
                ngrams,
                partial(_look_up_backoff_ngrams, model),
            )
            return materialize(
                parcels.deliver(
                    replies, blocks, partial(_score_block, model), _SCORES_SCHEMA
                )
            )

    with Scratch(spark) as scratch:
        with Scratch(spark) as lexicon_scratch:
            blocks = parcels.store(
                vocabulary.build_lexicon_blocks(documents), lexicon_scratch.new_path()
            )
            pass_col = F.pmod("receiver", F.lit(passes))
            tokens_by_pass = dict(
                blocks.groupBy(pass_col).agg(F.sum("n_tokens")).collect()
            ) or {0: 0}
            # A lexicon has far fewer words than its block has tokens, so one pass's replica count covers all blocks.
            replicas = math.ceil(max(tokens_by_pass.values()) / replica_capacity)
            word_ids = vocabulary.look_up_words(
                blocks, model.table(spark, "vocabulary"), model.shards, replicas
            )
            # Materialize the small replies to free the large requests' shuffle files before rewriting the blocks.
            blocks_with_ids = vocabulary.apply_with_word_ids(
                blocks,
                parcels.materialize_messages(word_ids, lexicon_scratch.new_path()),
                model.shards,
            )
            blocks = parcels.store(blocks_with_ids, scratch.new_path())
        pass_scores = [
            score_pass(blocks.filter(pass_col == pass_id), num_tokens)
            for pass_id, num_tokens in tokens_by_pass.items()
        ]
        return reduce(DataFrame.union, pass_scores)


class _TokenBlock:
    """A block flattened into an array of *slots*: start padding, words and an end token for each document.

    The context of a token's n-gram is the (n - 1)-gram that ends in the previous slot.
    """

    def __init__(self, row: pa.Table, order: int):
        doc_lengths = row["sizes"][0].values.to_numpy()
        first_token_slots = offsets(order + doc_lengths)[:-1] + order - 1
        self.per_document = doc_lengths + 1
        self.token_slots = concat_ranges(first_token_slots, self.per_document)
        self._lexicon = np.append(
            vocabulary.unpack_lexicon(row), [vocabulary.END, vocabulary.START]
        )
        self._codes = np.full(self.token_slots[-1] + 1, -1)
        self._codes[self.token_slots] = np.insert(
            vocabulary.unpack_codes(row), np.cumsum(doc_lengths), -2
        )
        self._padded_ids = np.pad(
            self._lexicon[self._codes], (order, 0), constant_values=vocabulary.START
        )

    def ngrams(
        self, n: int, slots: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-grams that end in ``slots``, and each slot's index into them.

        For ``n == 1``, all unigrams are returned regardless of ``slots``.
        """
        if n == 1:
            unigrams, indices = distinct(self._lexicon[None])
            return unigrams, indices[self._codes]
        ngrams, inverse = distinct(
            sliding_window_view(self._padded_ids, len(self._codes))[-n:, slots]
        )
        indices = np.zeros_like(self._codes)
        indices[slots] = inverse
        return ngrams, indices


def _sum_by_key(
    keys: np.ndarray, values: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record of summed values per distinct key, and each input key's index into those records."""
    unique_keys, inverse = distinct(keys)
    return (
        np.vstack(
            [
                unique_keys,
                *(reduce_by_group(np.add, field, inverse) for field in values),
            ]
        ),
        inverse,
    )


def _count_value_fields(n: int, order: int) -> int:
    """Return the number of value fields after an entry's ``n`` word ids, for a model of the given order."""
    return 1 if n == order else 1 + _NUM_CONTEXT_SUMS


def _get_observed_ngrams(
    shard: pa.Table, n: int, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's n-grams and their counts, excluding start padding that occurs only as a context."""
    entries = parcels.unpack_messages(shard, n + _count_value_fields(n, order))[: n + 1]
    if not entries[n].all():
        entries = entries.compress(entries[n] > 0, axis=1)
    return entries[:n], entries[n]


def _look_up_discounts(discounts: Sequence[int], counts: np.ndarray) -> np.ndarray:
    return np.take(discounts, counts, mode="clip")


def _count_block_ngrams(n: int, shards: int, row: pa.Table) -> pa.Table:
    ngrams, indices = _TokenBlock(row, n).ngrams(n)
    records = np.vstack([ngrams, np.bincount(indices)]).compress(
        ngrams[-1] != vocabulary.START, axis=1
    )
    return parcels.send(records, parcels.assign_shards(records[:n], shards))


def _merge_counts(n: int, arrived: pa.Table) -> pa.Table:
    records = parcels.unpack_messages(arrived, n + 1)
    return parcels.keep(
        _sum_by_key(records[:n], records[n:])[0],
        parcels.get_receiver_id(arrived),
        topic=n,
    )


def _compute_frequency_spectrum(
    ngram_table: DataFrame, n: int, max_discounted: int
) -> dict[int, int]:
    """Return the number of n-grams with each count. Counts too high to affect any discount share one bin."""

    def compute_histograms(batches):
        for shard in (
            pa.table(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        ):
            histogram = np.bincount(
                np.minimum(parcels.unpack_messages(shard, n + 1)[n], max_discounted + 2)
            )
            yield pa.record_batch(
                {"seen": np.arange(len(histogram)), "ngrams": histogram}
            )

    return dict(
        ngram_table.mapInArrow(compute_histograms, "seen bigint, ngrams bigint")
        .groupBy("seen")
        .sum("ngrams")
        .collect()
    )


def _send_suffixes(n: int, order: int, shards: int, shard: pa.Table) -> pa.Table:
    longer_ngrams, counts = _get_observed_ngrams(shard, n + 1, order)
    records, _ = _sum_by_key(longer_ngrams[1:], [counts])
    return parcels.send(
        records,
        parcels.assign_shards(records[:n], shards),
        parcels.get_receiver_id(shard),
    )


def _count_suffixes(n: int, arrived: pa.Table) -> pa.Table:
    records = parcels.unpack_messages(arrived, n + 1)
    aggregated, inverse = _sum_by_key(records[:n], records[n:])
    replies = parcels.build_replies(arrived, aggregated[n:].take(inverse, axis=1))
    return pa.concat_tables(
        [parcels.keep(aggregated, parcels.get_receiver_id(arrived), topic=n), replies]
    )


def _sum_by_context(
    n: int,
    order: int,
    shards: int,
    discounts: Sequence[Sequence[int]],
    shard: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    suffix_discounts, longer_discounts = discounts
    longer_ngrams, counts = _get_observed_ngrams(shard, n + 1, order)
    suffixes, inverse = distinct(longer_ngrams[1:])
    (suffix_counts,) = parcels.align_replies(
        parcels.assign_shards(suffixes, shards), replies, 1
    )
    covered_mass = (
        suffix_counts * FIXED_POINT_SCALE
        - _look_up_discounts(suffix_discounts, suffix_counts)
    )[inverse]
    records, _ = _sum_by_key(
        longer_ngrams[:n],
        [counts, _look_up_discounts(longer_discounts, counts), covered_mass],
    )
    return parcels.send(
        records,
        parcels.assign_shards(records[:n], shards),
        parcels.get_receiver_id(shard),
    )


def _merge_entries(n: int, order: int, own: pa.Table, arrived: pa.Table) -> pa.Table:
    """Merge a shard's counts with the incoming context sums to build its entries.

    If the entries are contexts of the longest n-grams, also reply with those n-grams' denominators.
    """
    counts = parcels.unpack_messages(own, n + 1)
    context_sums = parcels.unpack_messages(arrived, n + _NUM_CONTEXT_SUMS)
    values = [
        np.pad(counts[n], (0, context_sums.shape[1])),
        *np.pad(context_sums[n:], ((0, 0), (counts.shape[1], 0))),
    ]
    entries, inverse = _sum_by_key(np.hstack([counts[:n], context_sums[:n]]), values)
    shard_row = parcels.keep(
        entries, parcels.get_receiver_id(own if own.num_rows else arrived), topic=n
    )
    if n < order - 1:
        return shard_row
    total_count, reserved_mass, _ = entries[-_NUM_CONTEXT_SUMS:]
    denominators = total_count + (reserved_mass == 0)
    return pa.concat_tables(
        [
            shard_row,
            parcels.build_replies(
                arrived, denominators[None, inverse[counts.shape[1] :]]
            ),
        ]
    )


def _collect_denominators(
    order: int, shards: int, shard: pa.Table, replies: pa.Table
) -> pa.Table:
    """Collect the denominator of each of a shard's longest n-grams, in entry order."""
    longest_ngrams, _ = _get_observed_ngrams(shard, order, order)
    contexts, inverse = distinct(longest_ngrams[:-1])
    denominators = parcels.align_replies(
        parcels.assign_shards(contexts, shards), replies, 1
    )
    return parcels.keep(
        denominators.take(inverse, axis=1),
        parcels.get_receiver_id(shard),
        _DENOMINATORS_TOPIC,
    )


def _answer_ngram_requests(
    requests: pa.Table, ngrams: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Reply with the stored values of each requested n-gram, or zeros if it is not found."""
    indices = find_record_indices(
        ngrams, parcels.unpack_messages(requests, len(ngrams))
    )
    return parcels.build_replies(
        requests, np.pad(values, ((0, 0), (0, 1))).take(indices, axis=1)
    )


def _request_longest_ngrams(model: KatzModel, row: pa.Table) -> pa.Table:
    ngrams, _ = _TokenBlock(row, model.order).ngrams(model.order)
    return parcels.send(
        ngrams,
        parcels.assign_shards(ngrams, model.shards),
        parcels.get_receiver_id(row),
    )


def _look_up_longest_ngrams(order: int, shard: pa.Table, arrived: pa.Table) -> pa.Table:
    entries = parcels.unpack_messages(parcels.about(shard, order), order + 1)
    values = np.vstack(
        [
            entries[order],
            parcels.unpack_messages(parcels.about(shard, _DENOMINATORS_TOPIC), 1),
        ]
    )
    return _answer_ngram_requests(arrived, entries[:order], values)


def _collect_longest_ngram_stats(
    model: KatzModel, row: pa.Table, replies: pa.Table
) -> pa.Table:
    """Collect the count and denominator of the longest n-gram for each token in a block."""
    tokens = _TokenBlock(row, model.order)
    ngrams, indices = tokens.ngrams(model.order)
    ngram_stats = parcels.align_replies(
        parcels.assign_shards(ngrams, model.shards), replies, 2
    )
    token_stats = ngram_stats.take(indices[tokens.token_slots], axis=1)
    return pa.table(
        {"receiver": row["receiver"], "longest": [parcels.pack(token_stats)]}
    )


def _unpack_longest_ngram_stats(
    model: KatzModel, row: pa.Table, tokens: _TokenBlock
) -> np.ndarray:
    """Unpack the output of ``_collect_longest_ngram_stats``. Zeros mean that the token must back off."""
    num_tokens = len(tokens.token_slots)
    return (
        parcels.unpack(row["longest"][0].as_py(), num_tokens)
        if model.has_denominators
        else np.zeros((2, num_tokens), np.int64)
    )


class _NgramRequests:
    """Order-``n`` lookups for the tokens in the given slots: full entries for contexts, only counts otherwise."""

    def __init__(
        self, model: KatzModel, tokens: _TokenBlock, slots: np.ndarray, n: int
    ):
        is_needed = np.zeros(tokens.token_slots[-1] + 1, np.bool_)
        is_needed[slots] = is_needed[slots - 1] = True
        self._ngrams, self.places = tokens.ngrams(n, np.flatnonzero(is_needed))
        self._receivers = parcels.assign_shards(self._ngrams, model.shards)
        self._fields = _count_value_fields(n, model.order)
        is_context = np.zeros(len(self._receivers), np.bool_)
        is_context[self.places[slots - 1]] = True
        self._topics = [(n, is_context, self._fields), (-n, ~is_context, 1)]

    def send(self, sender: int) -> Iterator[pa.Table]:
        for topic, mask, _ in self._topics:
            yield parcels.send(
                self._ngrams.compress(mask, axis=1),
                self._receivers[mask],
                sender,
                topic,
            )

    def answers(self, replies: pa.Table) -> np.ndarray:
        values = np.zeros((self._fields, len(self._receivers)), np.int64)
        for topic, mask, num_fields in self._topics:
            values[:num_fields, mask] = parcels.align_replies(
                self._receivers[mask], parcels.about(replies, topic), num_fields
            )
        return values


def _request_backoff_ngrams(model: KatzModel, row: pa.Table) -> pa.Table:
    tokens = _TokenBlock(row, model.order)
    requests = []
    slots = tokens.token_slots[_unpack_longest_ngram_stats(model, row, tokens)[0] == 0]
    for n in model.backoff_orders:
        requests.extend(
            _NgramRequests(model, tokens, slots, n).send(parcels.get_receiver_id(row))
        )
    return pa.concat_tables(requests)


def _look_up_backoff_ngrams(
    model: KatzModel, shard: pa.Table, arrived: pa.Table
) -> pa.Table:
    replies = []
    for n in model.backoff_orders:
        entries = parcels.unpack_messages(
            parcels.about(shard, n), n + _count_value_fields(n, model.order)
        )
        replies.append(
            _answer_ngram_requests(parcels.about(arrived, n), entries[:n], entries[n:])
        )
        replies.append(
            _answer_ngram_requests(
                parcels.about(arrived, -n), entries[:n], entries[n : n + 1]
            )
        )
    return pa.concat_tables(replies)


class _BackoffEvaluator:
    """Computes backoff probabilities for the given slots of a block, from entries indexed by order and slot."""

    def __init__(
        self,
        model: KatzModel,
        tokens: _TokenBlock,
        slots: np.ndarray,
        replies: pa.Table,
    ):
        self._model = model
        self._values = {}
        self._places = {}
        for n in model.backoff_orders:
            requests = _NgramRequests(model, tokens, slots, n)
            self._values[n], self._places[n] = (
                requests.answers(replies),
                requests.places,
            )

    def counts(self, n: int, slots: np.ndarray) -> np.ndarray:
        if n not in self._model.backoff_orders:
            return np.zeros(len(slots), np.int64)
        return self._values[n][0].take(self._places[n][slots])

    def _context(
        self, n: int, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fixed-point total, reserved and covered mass for the context of each slot's n-gram."""
        if n == 1:
            corpus_sums = [
                [self._model.train_tokens],
                [self._model.reserved_for_unknown],
                [0],
            ]
            total_count, reserved_mass, covered_mass = np.broadcast_to(
                corpus_sums, (_NUM_CONTEXT_SUMS, len(slots))
            )
        else:
            total_count, reserved_mass, covered_mass = self._values[n - 1][1:].take(
                self._places[n - 1][slots - 1], axis=1
            )
        pseudocount = np.where(reserved_mass == 0, FIXED_POINT_SCALE, 0)
        return (
            total_count * FIXED_POINT_SCALE + pseudocount,
            reserved_mass + pseudocount,
            covered_mass,
        )

    def log_probability(self, n: int, slots: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each slot's token given the previous ``n - 1`` tokens."""
        if n == 0:
            return np.zeros(len(slots))
        counts = self.counts(n, slots)
        total_mass, reserved_mass, covered_mass = self._context(n, slots)
        is_unseen = counts == 0
        discounted_counts = counts * FIXED_POINT_SCALE - _look_up_discounts(
            self._model.discounts[n - 1], counts
        )
        log_probs = np.log10(
            np.where(is_unseen, reserved_mass, discounted_counts) / total_mass
        )
        log_probs[is_unseen] += self.log_probability(n - 1, slots[is_unseen])
        if n > 1:
            lower_order_mass, _, _ = self._context(n - 1, slots[is_unseen])
            log_probs[is_unseen] -= np.log10(
                (lower_order_mass - covered_mass[is_unseen]) / lower_order_mass
            )
        return log_probs


def _score_observed_ngrams(
    model: KatzModel, row: pa.Table, tokens: _TokenBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return log10 probabilities for tokens whose longest n-gram was found, and a mask of the remaining tokens."""
    counts, denominators = _unpack_longest_ngram_stats(model, row, tokens)
    scores = np.zeros(len(counts))
    is_observed = counts > 0
    discounted_counts = counts[is_observed] * FIXED_POINT_SCALE - _look_up_discounts(
        model.discounts[-1], counts[is_observed]
    )
    scores[is_observed] = np.log10(
        discounted_counts / (denominators[is_observed] * FIXED_POINT_SCALE)
    )
    return scores, ~is_observed


def _score_block(model: KatzModel, row: pa.Table, replies: pa.Table) -> pa.Table:
    tokens = _TokenBlock(row, model.order)
    scores, needs_backoff = _score_observed_ngrams(model, row, tokens)
    evaluator = _BackoffEvaluator(
        model, tokens, tokens.token_slots[needs_backoff], replies
    )
    scores[needs_backoff] = evaluator.log_probability(
        model.order, tokens.token_slots[needs_backoff]
    )
    counts = evaluator.counts(1, tokens.token_slots)
    token_metrics = {
        "n_known": np.minimum(counts, 1),
        "base_score": np.log10(
            (counts + 1) / (model.train_tokens + model.distinct_tokens + 1)
        ),
        "score": scores,
    }
    doc_offsets = offsets(tokens.per_document)[:-1]
    doc_metrics = {
        name: np.add.reduceat(values, doc_offsets)
        for name, values in token_metrics.items()
    }
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "n_tokens": tokens.per_document,
            **doc_metrics,
        }
    )
