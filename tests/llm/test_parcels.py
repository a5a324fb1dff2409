"""Test the array helpers and the packed shuffle shared by the corpus operators."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays as numpy_arrays

from plugtide.llm import arrays, parcels
from plugtide.llm.blocks import store_text_blocks
from plugtide.llm.words import Words
from tests.llm.corpora import generate_text

MATRICES = numpy_arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(0, 400)))


@given(MATRICES)
@settings(deadline=None)
def test_replies_align_with_request_records(records):
    receivers = parcels.assign_shards(records, 5)
    requests = parcels.send(records, receivers, sender=9)
    inboxes = [requests.slice(i, 1) for i in reversed(range(len(requests)))]
    replies = [
        parcels.build_replies(inbox, ~parcels.unpack_messages(inbox, len(records)))
        for inbox in inboxes
    ]
    aligned_replies = parcels.align_replies(
        receivers, pa.concat_tables([requests[:0], *replies]), len(records)
    )
    assert np.array_equal(aligned_replies, ~records)


def test_mixed_size_messages_round_trip():
    records = np.random.default_rng(1).integers(0, 1000, (3, 5000))
    bounds = [0, 0, 1, 64, 128, 4000, 4002, 5000]
    messages = [
        parcels.keep(records[:, start:end], owner)
        for owner, (start, end) in enumerate(pairwise(bounds))
    ]
    received = pa.concat_tables(reversed(messages))
    assert np.array_equal(parcels.unpack_messages(received, 3), records)
    assert received["payload"].nbytes < records.nbytes / 4


def test_distinct_and_index_lookup_handle_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        arrays, "hash_records", lambda records: (records[0] % 3 << 60).view(np.uint64)
    )
    records = np.random.default_rng(1).integers(0, 7, (2, 500))
    unique_records, inverse_indices = arrays.distinct(records)
    assert unique_records.shape == np.unique(records, axis=1).shape
    assert np.array_equal(unique_records[:, inverse_indices], records)
    assert arrays.find_record_indices(
        unique_records, np.hstack([records, records + 7])
    ).tolist() == [*inverse_indices, *[-1] * 500]


@given(
    st.lists(
        st.lists(st.sampled_from([b"a", b"\0", b"12345678", b" ", b"\n", b"\xff"])).map(
            b"".join
        )
    )
)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(texts)
    tokens = words.take(np.arange(len(words))).to_pylist()
    assert tokens == [word for text in texts for word in text.split()]
    assert (
        len(set(tokens))
        == len(set(words.hashes()))
        == len(set(zip(tokens, words.hashes())))
    )


def test_deliver_does_not_shuffle_stored_table(texts, tiny_groups, tmp_path):
    blocks_df, n_words = store_text_blocks(
        texts([(n, generate_text(n, 200)) for n in range(9)]), str(tmp_path / "blocks")
    )
    assert n_words == 1800 and blocks_df.count() > 4
    messages_df = parcels.apply_per_receiver(blocks_df, lambda row: row)
    plan = (
        parcels.deliver(messages_df, blocks_df, lambda row, received: received)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert plan.toString().count("Exchange") == 1
