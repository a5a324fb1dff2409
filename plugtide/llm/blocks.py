"""Corpus storage as numbered blocks of documents that can send parcels and receive replies."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugtide.llm import parcels
from plugtide.llm.arrays import to_list_array, offsets
from plugtide.llm.words import Words, select_ids_and_texts, iter_text_batches

BLOCK_COLUMNS = "receiver bigint, doc_ids array<bigint>"

_BYTES_PER_WORD = 6


def encode_blocks(
    documents: DataFrame, encode: Callable[[list[bytes]], dict], encoded_schema: str
) -> DataFrame:
    """Return one row per block of consecutive documents: block id, document ids and encoded texts.
    Block ids depend on the input partitioning, so materialize the result before using it.
    """
    block_bytes = _BYTES_PER_WORD * parcels.get_target_group_size(
        documents.sparkSession
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (ids, texts) in enumerate(
            iter_text_batches(batches, block_bytes), first_block_id
        ):
            yield pa.record_batch(
                {
                    "receiver": [block_id],
                    "doc_ids": to_list_array([0, len(ids)], ids),
                    **encode(texts),
                }
            )

    return select_ids_and_texts(documents).mapInArrow(
        encode_partition, f"{BLOCK_COLUMNS}, {encoded_schema}"
    )


def store_text_blocks(documents: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Write the documents as compressed ``TextBlock`` rows. Return the rows and the total word count."""

    def encode(texts: list[bytes]) -> dict:
        payload = zstandard.compress(b"".join(texts), 1)
        return {
            "n_words": [len(Words(texts))],
            "sizes": [list(map(len, texts))],
            "payload": [payload],
        }

    blocks = encode_blocks(
        documents, encode, "n_words bigint, sizes array<bigint>, payload binary"
    )
    stored = parcels.store(blocks, path)
    return stored, stored.agg(F.sum("n_words")).first()[0] or 0


class TextBlock:
    """A block of documents decoded from one stored row."""

    def __init__(self, row: pa.Table):
        self.number = parcels.get_receiver_id(row)
        self.doc_ids = row["doc_ids"][0].values
        data = zstandard.decompress(row["payload"][0].as_py())
        bounds = offsets(row["sizes"][0].values)
        self.words = Words(
            [data[start:end] for start, end in itertools.pairwise(bounds)]
        )

    def holders(self, positions: np.ndarray) -> np.ndarray:
        """Return the document id for each word position. Null ids map to the maximum int64 value."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()[
            self.words.text_of(positions)
        ]
