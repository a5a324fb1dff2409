"""Word ids for n-gram counting. The vocabulary grows with the corpus, so it is a sharded table.

Each block stores its distinct words in a *lexicon*, and only lexicon entries are sent to the shards. Each
shard assigns ids by descending frequency, so most tokens get small ids, which encode compactly.

Words are identified by a 64-bit hash. With a billion distinct words, the probability of any hash
collision is 3%, and it would most likely involve two words that each occur once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plugtide.llm import parcels
from plugtide.llm.arrays import distinct, reduce_by_group, find_record_indices
from plugtide.llm.blocks import BLOCK_COLUMNS, encode_blocks
from plugtide.llm.words import Words

UNKNOWN, START, END, _FIRST_WORD = range(4)
_WORDS, _IDS = range(2)

_LEXICON_COLUMNS = "n_tokens bigint, sizes array<bigint>, codes binary, n_distinct bigint, lexicon binary"
LEXICON_BLOCKS_SCHEMA = f"{BLOCK_COLUMNS}, {_LEXICON_COLUMNS}"


def build_lexicon_blocks(documents: DataFrame) -> DataFrame:
    """Dictionary-encode documents into blocks whose ``codes`` are indices into the block's ``lexicon``.

    Words are ASCII-lowercased. The lexicon holds each word's hash and count, sorted by descending
    frequency so that most codes are small. ``sizes`` holds the word count of each document, and
    ``n_tokens`` is the total word count plus one end token per document.
    """

    def encode(texts: list[bytes]) -> dict:
        words = Words(texts, lower=True)
        hashes, inverse_indices = distinct(words.hashes().view(np.int64)[None])
        counts = np.bincount(inverse_indices)
        order, ranks = _rank_by_frequency(counts)
        return {
            "n_tokens": [len(words) + len(texts)],
            "sizes": [words.counts()],
            "codes": [parcels.pack(ranks[None, inverse_indices])],
            "n_distinct": [hashes.shape[1]],
            "lexicon": [parcels.pack(np.vstack([hashes, counts]).take(order, axis=1))],
        }

    return encode_blocks(documents, encode, _LEXICON_COLUMNS)


def _rank_by_frequency(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word indices sorted by descending count, and each word's rank in that order."""
    order = np.argsort(-counts, kind="stable")
    ranks = np.empty_like(counts)
    ranks[order] = np.arange(len(counts))
    return order, ranks


def unpack_codes(block: pa.Table) -> np.ndarray:
    """Return the lexicon index of each word in a block."""
    return parcels.unpack(
        block["codes"][0].as_py(), block["sizes"][0].values.sum().as_py()
    )[0]


def unpack_lexicon(block: pa.Table) -> np.ndarray:
    """Return one record per distinct word in a block: its hash and count, or its id after ``apply_with_word_ids``."""
    return parcels.unpack(block["lexicon"][0].as_py(), block["n_distinct"][0].as_py())


def learn_vocabulary(
    blocks: DataFrame, num_shards: int, path: str
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (one row of word hashes and ids per shard) and the replies with each block's word ids.

    Both are read back from a new table written to ``path``.
    """

    def send_word_counts(block: pa.Table) -> pa.Table:
        lexicon = unpack_lexicon(block)
        return parcels.send(
            lexicon,
            parcels.assign_shards(lexicon[:1], num_shards),
            parcels.get_receiver_id(block),
            _IDS,
        )

    def assign_word_ids(messages: pa.Table) -> pa.Table:
        shard, (hashes, counts) = parcels.get_receiver_id(
            messages
        ), parcels.unpack_messages(messages, 2)
        distinct_hashes, inverse_indices = distinct(hashes[None])
        _, ranks = _rank_by_frequency(reduce_by_group(np.add, counts, inverse_indices))
        ids = _FIRST_WORD + ranks * num_shards + shard
        vocabulary_shard = parcels.keep(
            np.vstack([distinct_hashes, ids]), shard, _WORDS
        )
        return pa.concat_tables(
            [
                vocabulary_shard,
                parcels.build_replies(messages, ids[None, inverse_indices]),
            ]
        )

    return parcels.store_with_replies(
        parcels.apply_per_receiver(
            parcels.apply_per_receiver(blocks, send_word_counts), assign_word_ids
        ),
        path,
        _WORDS,
    )


def look_up_words(
    blocks: DataFrame, vocabulary: DataFrame, num_shards: int, replicas: int = 1
) -> DataFrame:
    """Return replies with the word ids of each block, using ``UNKNOWN`` for out-of-vocabulary words."""

    def send_requests(block: pa.Table) -> pa.Table:
        hashes = unpack_lexicon(block)[:1]
        return parcels.send(
            hashes,
            parcels.assign_shards(hashes, num_shards),
            parcels.get_receiver_id(block),
        )

    def look_up_ids(vocabulary_shard: pa.Table, requests: pa.Table) -> pa.Table:
        hashes, ids = parcels.unpack_messages(vocabulary_shard, 2)
        indices = find_record_indices(
            hashes[None], parcels.unpack_messages(requests, 1)
        )
        return parcels.build_replies(requests, np.append(ids, UNKNOWN)[None, indices])

    return parcels.deliver(
        parcels.apply_per_receiver(blocks, send_requests),
        vocabulary,
        look_up_ids,
        replicas=replicas,
    )


def apply_with_word_ids(
    blocks: DataFrame,
    replies: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table] = lambda block: block,
    schema: str = LEXICON_BLOCKS_SCHEMA,
) -> DataFrame:
    """Replace each block's lexicon with the word ids from ``replies``, then apply ``func`` to the block."""

    def process_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        ids = parcels.align_replies(
            parcels.assign_shards(unpack_lexicon(block)[:1], num_shards),
            block_replies,
            1,
        )
        return func(
            block.drop_columns("lexicon").append_column(
                "lexicon", [[parcels.pack(ids)]]
            )
        )

    return parcels.deliver(replies, blocks, process_block, schema)
