"""Byte-level BPE: Spark distributes the documents, and DuckDB applies the merges in each partition.

A word is a match of the split pattern and starts as one row per byte. A recursive query joins the
rows with the merge table and merges the leftmost lowest-ranked pair in every word at once, until
no mergeable pairs remain. Decoding is an ordered aggregation of the tokens' bytes.
"""

import base64
import itertools
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.llm.arrays import to_list_array, offsets, concat_ranges
from plugtide.llm.words import batch_by_size, to_utf8_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_TOKENS = 1 << 20

_BATCH_BYTES = 2 << 20
_QUERY_ROWS = 256 << 10
_MEMO_WORDS = 600_000
_MEMO_TOKENS = 4_000_000
_SEGMENT_BYTES = 64
_SEAM_TOKENS = 4
_ID_LISTS = pa.list_(pa.int32())

# Each row holds a token, its byte range [start, stop) in the word, and the next token. Merging a
# pair drops the left row, extends the right row and updates next_token in the preceding row.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE positions(word, start, stop, token, next_token, finished) AS (
    SELECT word, start, start + 1, token, next_token, false FROM word_bytes
    UNION ALL (
        WITH unfinished AS (FROM positions WHERE NOT finished),
        least AS (
            SELECT word, min((rank::BIGINT << 42) + (start::BIGINT << 21) + stop) AS pair
            FROM unfinished JOIN merges USING (token, next_token)
            GROUP BY word
        ),
        best AS (
            SELECT word, (pair >> 42)::INT AS rank, ((pair >> 21) & 2097151)::INT AS start,
                   (pair & 2097151)::INT AS stop
            FROM least
        )
        SELECT word,
               if(own.start = best.stop, best.start, own.start),
               own.stop,
               if(own.start = best.stop, best.rank, own.token),
               if(own.stop = best.start, best.rank, own.next_token),
               best.rank IS NULL
        FROM unfinished AS own LEFT JOIN best USING (word)
        WHERE own.start IS DISTINCT FROM best.start
    )
)
SELECT word, token FROM positions WHERE finished ORDER BY word, start
"""

JOIN_TOKEN_BYTES_SQL = """
SELECT text, unhex(string_agg(hex, '' ORDER BY position)) AS bytes, count(*) AS tokens
FROM token_positions JOIN vocabulary USING (token)
GROUP BY text
"""


class Tokenizer:
    """A BPE tokenizer for tiktoken rank files, which list one base64-encoded token and its id per line.

    ``rank_file`` is any path that Spark can read. It defaults to the multilingual vocabulary in the
    directory set by the ``TOKENIZER_DIR`` environment variable. There are no special tokens.

    All methods process rows independently, without a shuffle. Existing columns are preserved
    regardless of their contents, unless an output column has the same name and overwrites them.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        rank_file = (
            rank_file
            or Path(os.environ["TOKENIZER_DIR"], RANK_FILE).absolute().as_uri()
        )
        self._pattern = pattern
        self._vocabulary = spark.sparkContext.broadcast(
            _Vocabulary(_read_ranks(spark, rank_file))
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids``, matching tiktoken's encoding of the full ``text``. Null is treated as empty."""
        return documents.withColumn(
            "token_ids",
            self._per_partition(_Codec.encode, "array<int>", to_utf8_bytes()),
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes of ``token_ids``: empty for null input, and null if any id is unknown."""
        ids = F.coalesce(F.col("token_ids").cast("array<int>"), F.array())
        return encoded.withColumn(
            "decoded", self._per_partition(_Codec.decode, "binary", ids)
        )

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Run ``encode`` and then ``decode`` in the same Python worker."""
        result = self._per_partition(
            _Codec.round_trip, "token_ids array<int>, decoded binary", to_utf8_bytes()
        )
        return documents.withColumns(
            {"token_ids": result.token_ids, "decoded": result.decoded}
        )

    def _per_partition(
        self, codec_method: Callable, return_type: str, values: Column
    ) -> Column:
        vocabulary = self._vocabulary
        pattern = self._pattern

        @F.arrow_udf(return_type)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with duckdb.connect(
                config={"threads": 1, "temp_directory": ""}
            ) as database:
                codec = _Codec(database, vocabulary.value, pattern)
                for batch in batches:
                    yield from (
                        codec_method(codec, chunk)
                        for chunk in _bounded_slices(batch, _BATCH_BYTES)
                    )

        return apply_codec(values)


def _read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    lines = (
        spark.read.text(path)
        .filter(F.col("value") != "")
        .limit(MAX_TOKENS + 1)
        .toArrow()["value"]
    )
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, lines.to_pylist())
    }
    if len(lines) > MAX_TOKENS or not all(
        0 <= rank < MAX_TOKENS for rank in ranks.values()
    ):
        raise ValueError(
            f"{path} must have at most {MAX_TOKENS} tokens, with ids below that"
        )
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} must have a token for every single byte")
    return ranks


def _get_lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


def _bounded_slices(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Slice a binary or list array by cumulative length. A slice's last value may take it past ``limit``."""
    value_offsets = offsets(_get_lengths(values))[:-1]
    slice_starts = np.flatnonzero(np.diff(value_offsets // limit, prepend=-1)).tolist()
    return (
        values[start:end]
        for start, end in itertools.pairwise([*slice_starts, len(values)])
    )


class _TokenCache:
    """A per-worker cache of token ids by word, so that frequent words are encoded only once."""

    def __init__(self):
        self._numbers: dict[str, int] = defaultdict()
        self._tokens = pa.array([], _ID_LISTS)
        self._uses = np.zeros(0, np.int64)

    def encode(
        self,
        texts: Iterable[list[str]],
        encode_words: Callable[[list[bytes]], pa.Array],
    ) -> pa.Array:
        """Encode each text, given as a list of words. Only cache misses are passed to ``encode_words``."""
        interrupted = len(self._numbers) != len(self._uses)
        if (
            interrupted
            or len(self._uses) > _MEMO_WORDS
            or len(self._tokens.values) > _MEMO_TOKENS
        ):
            self._keep_most_used()
        n_cached = len(self._numbers)
        self._numbers.default_factory = itertools.count(n_cached).__next__
        ids_per_text = [
            np.fromiter(map(self._numbers.__getitem__, words), np.int32)
            for words in texts
        ]
        new_words = [
            word.encode() for word in itertools.islice(self._numbers, n_cached, None)
        ]
        self._tokens = pa.concat_arrays([self._tokens, encode_words(new_words)])
        word_ids = np.concatenate(ids_per_text)
        self._uses = np.pad(self._uses, (0, len(new_words))) + np.bincount(
            word_ids, minlength=n_cached
        )
        word_tokens = self._tokens.take(word_ids)
        return to_list_array(
            word_tokens.offsets.to_numpy()[offsets(list(map(len, ids_per_text)))],
            word_tokens.values,
        )

    def _keep_most_used(self) -> None:
        top_ids = np.argsort(-self._uses, kind="stable")[: _MEMO_WORDS // 2]
        top_ids = top_ids[
            np.cumsum(_get_lengths(self._tokens)[top_ids]) <= _MEMO_TOKENS // 2
        ]
        words = list(self._numbers)
        self._numbers.clear()
        self._numbers.update(
            zip(map(words.__getitem__, top_ids.tolist()), itertools.count())
        )
        self._tokens, self._uses = self._tokens.take(top_ids), self._uses[top_ids]


class _Vocabulary:
    """Token lookup tables, with a merge rule for every way to split a token into two other tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        self.tokens = pa.table(
            [np.int32(list(ranks.values())), list(map(bytes.hex, ranks))],
            ["token", "hex"],
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self.merges = pa.table(
            list(np.int32(merges).reshape(-1, 3).T), ["token", "next_token", "rank"]
        )
        # Each worker keeps its own copy of a broadcast value, so the cache is reused across tasks.
        self.memo = _TokenCache()


class _Codec:
    """The encoder and decoder for one partition."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, vocabulary: _Vocabulary, pattern: str
    ):
        self._database = database
        self._vocabulary = vocabulary
        self._pattern = regex.compile(pattern)
        database.from_arrow(vocabulary.merges).create("merges")
        database.from_arrow(vocabulary.tokens).create("vocabulary")
        # Keep the join order as written, with the small build side last; DuckDB cannot estimate the probe side.
        database.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = (text.decode(errors="replace") for text in texts.to_pylist())
        words = (self._pattern.findall(text, concurrent=False) for text in strings)
        return self._vocabulary.memo.encode(words, self._encode_words)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        return pa.concat_arrays(
            [self._join_bytes(chunk) for chunk in _bounded_slices(ids, _QUERY_ROWS)]
        )

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode words, splitting long ones into segments. As in tiktoken, in-vocabulary words skip merging."""
        ranks = np.fromiter(
            map(self._vocabulary.ranks.get, words, itertools.repeat(-1)), np.int32
        )
        is_long = np.fromiter(map(len, words), np.int64) > _SEGMENT_BYTES
        in_vocab, short, long = map(
            np.flatnonzero, (ranks >= 0, (ranks < 0) & ~is_long, (ranks < 0) & is_long)
        )
        parts = [
            to_list_array(np.arange(len(in_vocab) + 1), ranks[in_vocab]),
            self._contract([words[index] for index in short.tolist()]),
            pa.array(self._contract_long([words[index] for index in long]), _ID_LISTS),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.concatenate([in_vocab, short, long]), kind="stable")
        )

    def _contract(self, words: Sequence[bytes]) -> pa.ListArray:
        merged = [pa.array([], _ID_LISTS)]
        for batch in batch_by_size(words, len, _QUERY_ROWS):
            sizes = np.fromiter(map(len, batch), np.int32)
            tokens = self._vocabulary.of_byte[np.frombuffer(b"".join(batch), np.uint8)]
            next_tokens = np.roll(tokens, -1)
            next_tokens[np.cumsum(sizes) - 1] = -1
            word_ids, starts = _enumerate_runs(sizes)
            rows = pa.table(
                {
                    "word": word_ids,
                    "start": starts,
                    "token": tokens,
                    "next_token": next_tokens,
                }
            )
            self._database.register("word_bytes", rows)
            result = self._database.sql(CONTRACT_PAIRS_SQL).to_arrow_table()
            merged.append(
                to_list_array(
                    offsets(np.bincount(result["word"])),
                    result["token"].combine_chunks(),
                )
            )
        return pa.concat_arrays(merged)

    def _contract_long(self, words: Sequence[bytes]) -> list[list[int]]:
        """Encode words in segments and re-encode the boundaries, as merging a whole word takes quadratic time.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is. A
        boundary is therefore valid once re-encoding a window around it preserves the first and last token.
        """
        cache: dict[bytes, list[int]] = {}

        def encode_missing(chunks: Iterable[bytes]) -> None:
            missing = list({chunk for chunk in chunks if chunk not in cache})
            cache.update(zip(missing, self._contract(missing).to_pylist()))

        def get_boundary_bytes(left: list[int], right: list[int], radius: int) -> bytes:
            return b"".join(
                map(self._vocabulary.bytes_of.get, left[-radius:] + right[:radius])
            )

        def merge_segments(left: list[int], right: list[int]) -> list[int]:
            for radius in (_SEAM_TOKENS << shift for shift in itertools.count()):
                encode_missing([boundary := get_boundary_bytes(left, right, radius)])
                same_start = radius >= len(left) or cache[boundary][0] == left[-radius]
                if same_start and (
                    radius >= len(right) or cache[boundary][-1] == right[radius - 1]
                ):
                    left[-radius:] = cache[boundary] + right[radius:]
                    return left

        segments = [
            [w[i : i + _SEGMENT_BYTES] for i in range(0, len(w), _SEGMENT_BYTES)]
            for w in words
        ]
        encode_missing(itertools.chain.from_iterable(segments))
        adjacent_pairs = itertools.chain.from_iterable(
            map(itertools.pairwise, segments)
        )
        encode_missing(
            get_boundary_bytes(cache[left], cache[right], _SEAM_TOKENS)
            for left, right in adjacent_pairs
        )
        return [
            reduce(merge_segments, map(cache.get, rest), list(cache[first]))
            for first, *rest in segments
        ]

    def _join_bytes(self, ids: pa.ListArray) -> pa.Array:
        sizes = _get_lengths(ids)
        rows = pa.table(
            [*_enumerate_runs(sizes), ids.flatten()], ["text", "position", "token"]
        )
        self._database.register("token_positions", rows)
        decoded = [None if size else b"" for size in sizes]
        for index, text_bytes, n_tokens in self._database.sql(
            JOIN_TOKEN_BYTES_SQL
        ).fetchall():
            decoded[index] = text_bytes if n_tokens == sizes[index] else None
        return pa.array(decoded, pa.binary())


def _enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within its run, given consecutive run sizes."""
    run_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return run_ids, concat_ranges(np.zeros_like(sizes), sizes).astype(np.int32)
