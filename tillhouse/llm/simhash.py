"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Two
fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m segments. Each segment
is therefore used as a hash table key, the small Hamming ball around each key is probed, and the resulting candidates
are verified on all 64 bits.

Fingerprints are deduplicated before the search. To handle skew, large buckets are split into tiles that are verified
in separate tasks, and each task emits only the edges needed to keep its matches connected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_document_results,
    document_key,
    unpack_rows,
    text_or_empty,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import balanced_join, salted_join
from tillhouse.sources.scratch import Materializer, stored, working_tables

_FINGERPRINT_BITS = 64
_SEED = 42
# Small enough that the 16-bit counters cannot overflow.
_VOTES_PER_BATCH = 1 << 15
_TILE_SIZE = 512
_COMPARISONS_PER_BATCH = 1 << 19


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_segments: int = 2,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints that differ by at most `max_distance` bits.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64
    (seed 42) of more than half the shingles, including duplicates. Text shorter than a shingle forms a single shingle.
    Null text or text with no words has fingerprint zero and is grouped like any other. Increasing `n_segments` gives
    smaller Hamming balls but larger buckets; it does not change the result.

    Adds `fingerprint` and `component_id` (the smallest id in the group, null only if all its ids are null). Text is
    never truncated, and empty input gives empty output. See `llm.documents` for other row and column edge cases.
    """
    groups = _assign_groups(documents, shingle_words, max_distance, n_segments)
    return unpack_rows(
        join_document_results(documents, groups), ["fingerprint", "component_id"]
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    n_segments: int = 2,
) -> DataFrame:
    """Keep exactly one row, that of the earliest document, per group from `find_near_duplicate_groups`."""
    groups = _assign_groups(documents, shingle_words, max_distance, n_segments)
    return unpack_rows(
        join_document_results(documents, groups)
        .where("is_first")
        .dropDuplicates(DOCUMENT_KEY_COLUMNS),
        [],
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, n_segments: int
) -> DataFrame:
    with working_tables(documents.sparkSession, "simhash") as materialize:
        fingerprints = materialize(_compute_fingerprints(documents, shingle_words))
        distinct_fingerprints = materialize(
            fingerprints.select("fingerprint").distinct()
        )
        components = connected_components(
            find_hamming_edges(
                distinct_fingerprints, max_distance, n_segments, materialize
            ),
            "one",
            "other",
        )
        joined = salted_join(
            fingerprints,
            components.toDF("fingerprint", "root"),
            ["fingerprint"],
            "left",
            left_id=DOCUMENT_KEY_COLUMNS,
        )
        members = materialize(
            joined.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = members.groupBy("root").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
        )
        groups = salted_join(
            members, representatives, ["root"], left_id=DOCUMENT_KEY_COLUMNS
        ).select(
            *DOCUMENT_KEY_COLUMNS,
            "fingerprint",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == F.struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias(
                "is_first"
            ),
        )
        return stored(groups, "near-duplicates")


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Compute SimHash fingerprints map-side, so only one row per document is shuffled."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = documents.select(
        *document_key(), "doc_id", text_or_empty().cast("binary").alias("text")
    )
    schema = StructType(
        [*texts.drop("text").schema, StructField("fingerprint", LongType())]
    )
    fingerprints = texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words), schema
    )
    return fingerprints.groupBy(*DOCUMENT_KEY_COLUMNS, "doc_id").agg(
        F.min("fingerprint").alias("fingerprint")
    )


def _fingerprint_batches(
    batches: arrays.Batches, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            _compute_simhash(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash. On bytes, `lower` affects only A-Z and `split` uses only ASCII whitespace."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int,
    materialize: Materializer,
) -> DataFrame:
    """Return edges (`one`, `other`) that transitively connect all distinct fingerprints within `max_distance` bits."""
    if n_segments < 2 or _FINGERPRINT_BITS % n_segments or max_distance < 0:
        raise ValueError(
            "the distance cannot be negative, and the 64 bits must fall into two or more equal segments"
        )
    segment_bits = _FINGERPRINT_BITS // n_segments
    bucket_cols = ["segment", "key"]
    keys = [
        F.shiftrightunsigned("fingerprint", start).bitwiseAND((1 << segment_bits) - 1)
        for start in range(0, _FINGERPRINT_BITS, segment_bits)
    ]
    entries = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*keys)).alias(*bucket_cols)
    )

    tile_counts = entries.groupBy(*bucket_cols).agg(
        F.ceil(F.count("*") / _TILE_SIZE).alias("tiles")
    )
    with_tile_counts = balanced_join(
        entries,
        materialize(tile_counts.where(F.col("tiles") > 1)),
        bucket_cols,
        "left",
        left_id=["fingerprint"],
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1))).alias(
        "tile"
    )
    index = materialize(
        with_tile_counts.groupBy(*bucket_cols, tile).agg(
            F.collect_list("fingerprint").alias("members")
        )
    )

    bit_flips = [
        bits
        for radius in range(max_distance // n_segments + 1)
        for bits in combinations(range(segment_bits), radius)
    ]
    flip_masks = F.lit([sum(1 << bit for bit in bits) for bits in bit_flips])
    exploded = index.toDF("segment", "home", "home_tile", "probes").withColumn(
        "flip", F.explode(flip_masks)
    )
    # Compare each pair of tiles only once, probing from the side with the larger (key, tile).
    probes = exploded.withColumn("key", F.col("home").bitwiseXOR(F.col("flip"))).where(
        F.col("key") <= F.col("home")
    )
    tile_pairs = salted_join(
        probes.drop("flip"),
        index,
        bucket_cols,
        left_id=["home", "home_tile"],
        right_id=["tile"],
    )
    pair_order = F.when(F.col("key") < F.col("home"), 1).otherwise(
        F.col("home_tile") - F.col("tile")
    )
    candidates = tile_pairs.where(
        (pair_order > 0) | ((pair_order == 0) & (F.size("members") > 1))
    ).select("probes", "members")
    # The spanning forest depends on row order, so materialize it to avoid mixing output from different task attempts.
    return materialize(
        candidates.mapInArrow(
            partial(_verify_candidate_pairs, max_distance=max_distance),
            "one long, other long",
        )
    )


def _verify_candidate_pairs(
    batches: arrays.Batches, max_distance: int
) -> Iterator[pa.RecordBatch]:
    def get_list_lengths(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            pc.list_value_length(batch[side]).to_numpy().astype(np.int64)
            for side in ("probes", "members")
        ]

    for batch in arrays.split_batches(
        batches,
        lambda batch: np.multiply(*get_list_lengths(batch)),
        _COMPARISONS_PER_BATCH,
    ):
        probe_counts, member_counts = get_list_lengths(batch)
        members_per_probe = np.repeat(member_counts, probe_counts)
        member_offsets = np.repeat(
            np.cumsum(member_counts) - member_counts, probe_counts
        )
        one = np.repeat(batch["probes"].flatten().to_numpy(), members_per_probe)
        other = (
            batch["members"]
            .flatten()
            .to_numpy()[arrays.expand_ranges(member_offsets, members_per_probe)]
        )
        is_match = np.bitwise_count((one ^ other).view(np.uint64)) <= max_distance
        yield pa.record_batch(_build_spanning_forest(one[is_match], other[is_match]))


def _build_spanning_forest(one: np.ndarray, other: np.ndarray) -> dict[str, np.ndarray]:
    """Return one edge from each non-root node to its root, preserving the connected components of the input."""
    nodes, node_indices = np.unique(np.concatenate([one, other]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (is_unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, is_unmerged]
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return {"one": nodes[is_non_root], "other": nodes[parent[is_non_root]]}
