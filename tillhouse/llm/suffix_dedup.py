"""Suffix-array deduplication: remove every long byte string that has already occurred in the corpus.

A corpus-wide index does not fit on one machine, so the sliding windows are sharded such that identical windows are
co-located, and a separate Burrows-Wheeler index is built for each shard.

1. A window's *anchor* is its minimizer, a substring chosen by content alone. Identical windows have identical anchors,
   so a window whose anchor occurs only once does not need to be indexed.
2. One of the passages containing an anchor is chosen as its *owner*, and windows are partitioned by owner. Adjacent
   windows usually share an owner, so a repeated span is shuffled as a single record.
3. Within each shard, `burrows_wheeler` compares the actual bytes to find windows with an earlier occurrence.
4. An oversized owner is split across several shards. The first occurrences within each of those shards are processed
   in another iteration, using the whole window as the anchor, until no owner is split.

Hashes are only used for partitioning, so a collision can affect performance but never the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import bind_once
from tillhouse.llm import arrays, spans
from tillhouse.llm.burrows_wheeler import has_earlier_occurrence
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    join_document_results,
    select_keyed_texts,
    unpack_rows,
    text_or_empty,
)
from tillhouse.operators.joins import balanced_join, with_group_aggregate
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import Materializer, stored, working_tables

# A passage is a chunk of a document. It represents the windows that it fully contains.
_PASSAGE_KEY = [*DOCUMENT_KEY_COLUMNS, "offset"]
_PASSAGE_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, offset long"
_ANCHOR_BYTES = 32
# Sized so that the arrays for one batch fit in the CPU cache.
_BATCH_BYTES = 1 << 17


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 100, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove each byte covered by a substring of `min_length` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings never cross documents, may overlap, and are
    matched against the original input. `shard_bytes` sets the input size of one index, which needs about 150 times
    as much memory; it has no effect on the result.

    Adds `removed`, the maximal spans of removed UTF-8 bytes, and `kept`, the remaining bytes. `kept` is binary because
    a span boundary may fall inside a character. Nothing is removed from null, empty or too-short texts, long texts are
    never truncated, and empty input returns no rows. See `llm.documents` for other row and column edge cases.
    """
    if not 0 < 2 * min_length <= shard_bytes:
        raise ValueError(
            "min_length must be positive, and a shard must hold two strings of that length"
        )
    # A split owner has a shard with more windows than any passage, so each extra iteration removes some windows.
    passages = _split_into_passages(
        select_keyed_texts(documents),
        min_length,
        windows=shard_bytes // (2 * min_length),
    )
    with working_tables(documents.sparkSession, "suffix-dedup") as materialize:
        duplicate_dfs, anchor_length = [], min(_ANCHOR_BYTES, (min_length + 1) // 2)
        while not (duplicate_dfs and passages.isEmpty()):
            shards = _shard_passages(
                materialize(
                    _assign_passage_owners(
                        passages, min_length, anchor_length, materialize
                    )
                ),
                shard_bytes,
                materialize,
            )
            schema = f"{_PASSAGE_SCHEMA}, end long, content binary"
            search_results = materialize(
                shards.mapInArrow(partial(_search_shards, window=min_length), schema)
            )
            duplicate_dfs.append(search_results.where(F.col("content").isNull()))
            passages, anchor_length = (
                search_results.where(F.col("content").isNotNull()).drop("end"),
                min_length,
            )
        spans_agg = F.collect_list(spans.span(F.col("offset"), F.col("end"))).alias(
            "found"
        )
        duplicate_spans = stored(
            reduce(DataFrame.union, duplicate_dfs)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(spans_agg),
            "repeated-bytes",
        )

    annotated = join_document_results(documents, duplicate_spans).withColumn(
        "removed", spans.merge_spans(F.col("found"))
    )
    return unpack_rows(annotated, ["removed"]).withColumn(
        "kept", bind_once(text_or_empty().cast("binary"), _remove_repeated_spans)
    )


def _remove_repeated_spans(content: Column) -> Column:
    gaps = spans.gaps(F.col("removed"), F.length(content))
    return F.array_join(
        F.transform(gaps, lambda gap: spans.slice_bytes(content, gap).cast("string")),
        "",
    ).cast("binary")


def _split_into_passages(texts: DataFrame, window: int, windows: int) -> DataFrame:
    """Split each text into overlapping passages so that every window is contained in exactly one."""

    def split_content(content: Column) -> Column:
        def build_passage(offset: Column) -> Column:
            chunk = F.substring(content, offset + 1, F.lit(windows + window - 1))
            return F.struct(offset.cast("long").alias("offset"), chunk.alias("content"))

        return F.transform(
            F.sequence(F.lit(0), F.length(content) - window, F.lit(windows)),
            build_passage,
        )

    return texts.where(F.octet_length("text") >= window).select(
        *DOCUMENT_KEY_COLUMNS,
        F.inline(bind_once(F.col("text").cast("binary"), split_content)),
    )


def _assign_passage_owners(
    passages: DataFrame, window: int, anchor: int, materialize: Materializer
) -> DataFrame:
    """Return the passage segments whose anchors occur more than once, each with its `owner`."""
    # Sort so that a retried task sees the same batches.
    anchors = passages.sortWithinPartitions(*_PASSAGE_KEY).mapInArrow(
        partial(_list_anchors, window=window, anchor=anchor),
        f"{_PASSAGE_SCHEMA}, anchor long, surplus boolean",
    )
    occurrences = F.count("*").over(
        Window.partitionBy("anchor", F.when(F.col("surplus"), F.hash(*_PASSAGE_KEY)))
    )
    flagged_anchors = anchors.withColumn("shared", F.col("surplus") | (occurrences > 1))
    shared_anchors = materialize(
        flagged_anchors.where("shared").select(*_PASSAGE_KEY, "anchor")
    )

    anchor_owners = with_group_aggregate(
        shared_anchors,
        ["anchor"],
        "owner",
        "min",
        F.xxhash64(*_PASSAGE_KEY),
        row_id=_PASSAGE_KEY,
    )
    passage_owners = anchor_owners.groupBy(*_PASSAGE_KEY).agg(
        F.collect_set(F.struct("anchor", "owner")).alias("owners")
    )
    candidates = passages.join(passage_owners, _PASSAGE_KEY).dropDuplicates(
        _PASSAGE_KEY
    )
    split_fn = partial(_split_by_owner, window=window, anchor=anchor)
    return candidates.mapInArrow(
        split_fn, f"{_PASSAGE_SCHEMA}, end long, content binary, owner long"
    )


def _shard_passages(
    passages: DataFrame, shard_bytes: int, materialize: Materializer
) -> DataFrame:
    """Partition and sort passages by `shard`. `split` flags those whose owner is salted across multiple shards."""
    shard_count = F.ceil(F.sum(F.col("end") - F.col("offset")) / shard_bytes).alias(
        "parts"
    )
    oversized_owners = materialize(
        passages.groupBy("owner").agg(shard_count).where(F.col("parts") > 1)
    )
    sharded = balanced_join(
        passages, oversized_owners, ["owner"], "left", left_id=_PASSAGE_KEY
    ).select(
        *_PASSAGE_KEY,
        "content",
        F.xxhash64("owner", F.pmod(F.xxhash64(*_PASSAGE_KEY), F.col("parts"))).alias(
            "shard"
        ),
        F.col("parts").isNotNull().alias("split"),
    )
    return sharded.repartition(
        get_shuffle_partitions(passages.sparkSession), "shard"
    ).sortWithinPartitions("shard")


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: anchor hash, passage index, batch byte offset and window count."""

    anchor: np.ndarray
    passage: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, bounds: np.ndarray, window: int, anchor: int
) -> _AnchorRuns:
    ngram_length = min(anchor, 8)
    ngrams = arrays.sliding_uint64_view(data) << 8 * (8 - ngram_length)
    priorities, index_mask = arrays.pack_hash_indices(ngrams * arrays.HASH_MULTIPLIER)
    window_starts = arrays.expand_ranges(bounds[:-1], np.diff(bounds) - window + 1)
    minimizers = arrays.sliding_reduce(priorities, window - anchor + 1, np.minimum)[
        window_starts
    ]

    run_starts = arrays.find_run_starts(minimizers)
    anchor_offsets = (minimizers[run_starts] & index_mask).view(np.int64)
    hashes = reduce(
        arrays.hash_pairs,
        (
            ngrams[anchor_offsets + min(step, anchor - ngram_length)]
            for step in range(0, anchor, 8)
        ),
    )
    passage_indices = np.searchsorted(bounds, window_starts[run_starts], "right") - 1
    return _AnchorRuns(
        hashes.view(np.int64),
        passage_indices,
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _list_anchors(
    batches: arrays.Batches, window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of each passage.

    Two occurrences in a batch prove that an anchor is shared, so further ones are flagged `surplus` and do not need to
    be shuffled to the same task.
    """
    for batch in arrays.split_batches_by_bytes(batches, "content", _BATCH_BYTES):
        runs = _find_anchor_runs(
            *arrays.to_bytes_and_offsets(batch["content"]), window, anchor
        )
        sort_order = np.argsort(runs.anchor, kind="stable")
        hashes, passage_indices = runs.anchor[sort_order], runs.passage[sort_order]
        is_surplus = np.zeros(len(sort_order), bool)
        is_surplus[2:] = hashes[2:] == hashes[:-2]
        output_mask = ~is_surplus
        output_mask[arrays.find_run_starts(hashes, passage_indices)] = True
        keys = {
            name: batch[name].take(passage_indices[output_mask])
            for name in _PASSAGE_KEY
        }
        yield pa.record_batch(
            keys | {"anchor": hashes[output_mask], "surplus": is_surplus[output_mask]}
        )


def _split_by_owner(
    batches: arrays.Batches, window: int, anchor: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "content", _BATCH_BYTES):
        data, bounds = arrays.to_bytes_and_offsets(batch["content"])
        runs = _find_anchor_runs(data, bounds, window, anchor)
        owner_lookup = batch["owners"].flatten().sort(by="anchor")
        is_shared, lookup_indices = arrays.look_up(
            owner_lookup.field("anchor").to_numpy(), runs.anchor
        )
        owners = np.zeros(len(is_shared), np.int64)
        owners[is_shared] = owner_lookup.field("owner").to_numpy()[lookup_indices]

        first, count = arrays.find_true_runs(is_shared, owners, runs.passage)
        last = first + count - 1
        lengths = runs.start[last] + runs.windows[last] + window - 1 - runs.start[first]
        yield pa.record_batch(
            _slice_passages(batch, data, bounds, runs.start[first], lengths)
            | {"owner": owners[first]}
        )


def _slice_passages(
    batch: pa.RecordBatch,
    data: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> dict:
    """Extract byte ranges from a batch as new passages."""
    passage_indices = np.searchsorted(bounds, starts, "right") - 1
    offsets = (
        batch["offset"].to_numpy()[passage_indices] + starts - bounds[passage_indices]
    )
    content = arrays.to_binary_array(
        data[arrays.expand_ranges(starts, lengths)].astype(np.uint8), lengths
    )
    keys = {name: batch[name].take(passage_indices) for name in DOCUMENT_KEY_COLUMNS}
    return keys | {"offset": offsets, "end": offsets + lengths, "content": content}


def _rebatch_by_shard(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no shard spans batches. Small shards share a batch, and therefore an index."""
    buffered = []
    for batch in arrays.split_batches_by_bytes(batches, "content", _BATCH_BYTES):
        last_shard_start = arrays.find_run_starts(batch["shard"].to_numpy())[-1]
        if last_shard_start or (
            buffered and buffered[-1]["shard"][-1] != batch["shard"][0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_shard_start)])
            buffered = []
        buffered.append(batch.slice(last_shard_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _search_shards(batches: arrays.Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges with null content, and the unresolved ranges of split owners with their content."""
    for unsorted_batch in _rebatch_by_shard(batches):
        batch = unsorted_batch.sort_by([(name, "ascending") for name in _PASSAGE_KEY])
        data, byte_offsets = arrays.to_bytes_and_offsets(batch["content"])
        # Terminate each passage with a non-byte sentinel so that matches cannot cross passage boundaries.
        symbols = np.insert(data.astype(np.uint16), byte_offsets[1:], 256)
        bounds = byte_offsets + np.arange(len(byte_offsets))
        is_duplicate = has_earlier_occurrence(symbols, window)

        is_window_start = np.zeros(len(symbols), bool)
        is_window_start[
            arrays.expand_ranges(bounds[:-1], np.diff(byte_offsets) - window + 1)
        ] = True
        is_split = np.repeat(
            batch["split"].to_numpy(zero_copy_only=False), np.diff(bounds)
        )

        starts, window_counts = arrays.find_true_runs(is_window_start & is_duplicate)
        duplicates = _slice_passages(
            batch, symbols, bounds, starts, window_counts + window - 1
        )
        yield pa.record_batch(
            duplicates | {"content": pa.nulls(len(starts), pa.binary())}
        )
        starts, window_counts = arrays.find_true_runs(
            is_window_start & ~is_duplicate & is_split
        )
        yield pa.record_batch(
            _slice_passages(batch, symbols, bounds, starts, window_counts + window - 1)
        )
