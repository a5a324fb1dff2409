"""Near-duplicate detection using SimHash and the anchor-point join of Afrati et al. (2012).

Anchors are the 64-bit words whose set-bit positions XOR to zero: the Hamming code of length 63,
with bit 0 unconstrained. Its covering radius is 1, so every fingerprint's nearest anchor (its *home*
anchor) is at most one bit away. A fingerprint within ``d`` bits of another is then within ``1 + d``
bits of the other's home anchor, so replicating each to all anchors within that distance co-locates
the pair.

An anchor is the home anchor of at most 64 distinct fingerprints and receives at most 43,745 at
distance 2, so no anchor becomes a hot key, regardless of the corpus.
"""

import functools
import itertools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.llm import parcels
from plugtide.llm.components import connected_components
from plugtide.llm.joins import filter_by_keys, salted_join
from plugtide.llm.words import to_utf8_bytes
from plugtide.operators.skew import get_shuffle_partitions
from plugtide.scratch import materialize

BITS = 64
COVERING_RADIUS = 1
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed integer.

    Shingles are ASCII-lowercased, space-joined word n-grams, including duplicates. A bit is set if it
    is set in the XXH64 of over half of them. A text shorter than ``shingle_words`` forms one shingle,
    and a null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return fingerprints(to_utf8_bytes(text))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``(doc_id, text)``.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Texts without words all have
    fingerprint 0, so they are grouped together. Rows with duplicate ids are each returned. Rows with a
    null id add no edges and get a null component. Other columns are ignored, and empty input produces
    empty output.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select(F.col("doc_id").cast("bigint"), fingerprint)
    )
    non_null_id_df = fingerprints_df.filter(F.col("doc_id").isNotNull())
    nodes_df = materialize(
        non_null_id_df.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )

    edges_df = link_similar_fingerprints(nodes_df.select("fingerprint"), max_distance)
    for join_key, node_col in (("left", "a"), ("right", "b")):
        edges_df = edges_df.join(
            nodes_df.toDF(join_key, node_col).hint("merge"), join_key
        )
    components_df = nodes_df.join(
        connected_components(edges_df).hint("merge"), "node", "left"
    ).select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    groups_df = salted_join(
        non_null_id_df, components_df, "fingerprint", spread_by="doc_id"
    )
    null_id_df = fingerprints_df.filter(F.col("doc_id").isNull())
    return null_id_df.unionByName(groups_df, allowMissingColumns=True)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each ``near_duplicate_groups`` group, with all its columns.

    Rows with the same id are kept or dropped together, and are deduplicated on ``(doc_id, text)``.
    Rows with a null id are always kept.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance).dropna(
        subset="doc_id"
    )
    is_canonical = F.max(F.col("doc_id") == F.col("component_id"))
    id_stats_df = groups_df.groupBy("doc_id").agg(
        is_canonical.alias("leads"), F.count("*").alias("copies")
    )
    duplicate_ids_df = materialize(
        id_stats_df.filter(~F.col("leads") | (F.col("copies") > 1))
    )
    join_keys = [F.col("doc_id")]
    unique_df = filter_by_keys(
        documents, join_keys, duplicate_ids_df.select("doc_id"), "anti"
    )
    repeated_id_df = filter_by_keys(
        documents, join_keys, duplicate_ids_df.filter("leads").select("doc_id"), "semi"
    )
    return unique_df.union(repeated_id_df.dropDuplicates(["doc_id", "text"]))


def link_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as all pairs within ``max_distance`` bits.

    The ``fingerprint`` values must be distinct. Each is replicated about 340 times at distance 2, and
    about 5,300 times at distance 3.
    """
    spark = fingerprints_df.sparkSession
    probes = _AnchorProbes(max_distance)
    fan_out = len(probes.flips) // BITS
    shards = parcels.shard_count(spark, fingerprints_df.count() * fan_out // 2)
    chunk_size = max(parcels.get_target_group_size(spark) // fan_out, 1)

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            for start in range(0, len(values), chunk_size):
                replicas = probes.copies(values[start : start + chunk_size])
                yield from parcels.send(
                    replicas, parcels.assign_shards(replicas[:1], shards)
                ).to_batches()

    def find_edges(messages: pa.Table) -> pa.Table:
        return pa.table(
            _build_spanning_edges(
                probes.close_pairs(parcels.unpack_messages(messages, 2))
            ),
            ["left", "right"],
        )

    partitioned_df = fingerprints_df.repartition(
        get_shuffle_partitions(fingerprints_df), "fingerprint"
    )
    return parcels.apply_per_receiver(
        partitioned_df.mapInArrow(replicate, parcels.PARCELS),
        find_edges,
        "left long, right long",
    )


def _compute_syndromes(values: np.ndarray) -> np.ndarray:
    """XOR the set-bit positions, giving 0 for an anchor and otherwise the bit to flip to get the home anchor."""
    return functools.reduce(
        operator.xor, ((values >> bit & 1) * bit for bit in range(BITS))
    )


class _AnchorProbes:
    """XOR masks that map a fingerprint to the anchors within the covering radius plus ``max_distance``."""

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        single_bits = [1 << bit for bit in range(BITS)]
        hamming_weights = range(COVERING_RADIUS + max_distance + 1)
        masks = [
            sum(bits)
            for weight in hamming_weights
            for bits in itertools.combinations(single_bits, weight)
        ]
        flips = np.array(masks, np.uint64).view(np.int64)
        # A mask maps a fingerprint to an anchor if and only if both have the same syndrome.
        self.flips = flips[np.argsort(_compute_syndromes(flips), kind="stable")]
        self._bounds = np.searchsorted(
            _compute_syndromes(self.flips), np.arange(BITS + 1)
        )
        # Each syndrome's first mask flips the fewest bits, so it maps to the home anchor.
        self._leads_home = np.isin(np.arange(len(flips)), self._bounds)

    def copies(self, fingerprints: np.ndarray) -> np.ndarray:
        """Replicate fingerprints as (anchor, index of the mask that recovers the fingerprint) records.

        A pair would otherwise be compared at both home anchors. The lower one is sufficient, so anchors
        greater than a fingerprint's own home anchor are skipped.
        """
        syndromes = _compute_syndromes(fingerprints)
        replicas = []
        for syndrome in np.unique(syndromes):
            start, end = self._bounds[syndrome : syndrome + 2]
            anchors = self.flips[start:end, None] ^ fingerprints[syndromes == syndrome]
            is_needed = anchors <= anchors[0]
            replicas.append(
                [
                    anchors[is_needed],
                    np.repeat(np.arange(start, end), is_needed.sum(axis=1)),
                ]
            )
        return np.concatenate(replicas, axis=1)

    def close_pairs(self, replicas: np.ndarray) -> np.ndarray:
        """Find pairs within ``max_distance`` by comparing each fingerprint with all replicas at its home anchor."""
        anchors, mask_idx = replicas
        fingerprints = anchors ^ self.flips[mask_idx]
        home_idx = np.flatnonzero(self._leads_home[mask_idx])
        home_idx = home_idx[np.argsort(anchors[home_idx])]
        probe_idx = np.arange(len(anchors))
        cursors = np.searchsorted(anchors[home_idx], anchors)
        matches = [np.empty((2, 0), np.int64)]
        while len(probe_idx) and len(home_idx):
            same_anchor = (cursors < len(home_idx)) & (
                anchors[home_idx].take(cursors, mode="clip") == anchors[probe_idx]
            )
            probe_idx = probe_idx[same_anchor]
            cursors = cursors[same_anchor]
            pairs = np.stack([fingerprints[home_idx[cursors]], fingerprints[probe_idx]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            matches.append(pairs[:, (distances > 0) & (distances <= self.max_distance)])
            cursors += 1
        return np.concatenate(matches, axis=1)


def _build_spanning_edges(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce the pairs to a spanning forest that links each node to the minimum node in its component."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    left, right = endpoints.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while not np.array_equal(roots[left], roots[right]):
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return [nodes[is_child], nodes[roots[is_child]]]
