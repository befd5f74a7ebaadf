"""Substring deduplication using fixed-block anchors: remove long word sequences that occur in an earlier document.

1. Split each document into blocks of half a window and index them. Any duplicate window contains a complete block
   of its first occurrence.
2. Probe the index with the rolling hash of every block-length n-gram. A probe hits the earliest block with its hash.
3. Extend hits word by word, in both directions, against the text around the matched block. Extensions of
   neighbouring hits overlap and together form a maximal exact match.
4. Comparing every probe with every block would be quadratic in the number of copies of a passage, so extend only one
   hit per block-length *segment* of a document (the `stretch` column). Windows that contain a hit but remain
   unresolved are then matched against each other by 128-bit fingerprint, which recovers any matches that another
   block would have produced.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import bind_once
from tillhouse.llm import arrays, spans
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    join_document_results,
    select_keyed_texts,
    unpack_rows,
    text_or_empty,
    split_words,
)
from tillhouse.operators.joins import balanced_join, salted_join
from tillhouse.sources.scratch import Materializer, stored, working_tables

_BATCH_BYTES = 1 << 21
# Approximate amount of input text indexed by each shard.
_TEXT_BYTES_PER_SHARD = 1 << 25

# Record kinds sent to a shard, in the order it must process them.
_BLOCKS, _PROBES, _CROWDED_PROBES = range(3)
_PROBE_RECORD = arrays.PackedRecordCodec(
    hash="u8", doc="i8", version="i4", position="i4"
)
_BLOCK_RECORD = arrays.PackedRecordCodec(
    hash="u8", doc="i8", version="i4", position="i4", first_byte="i4", end_byte="i4"
)
# Maximum probes with the same hash that one batch sends to a shard. The overflow skips the lookup and goes to step 4.
_CROWD = 8

_EXCERPT_COLUMNS = ["source_doc", "source_version", "first_byte", "end_byte"]
_HIT_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, stretch int, earlier boolean, "
    "source_doc long, source_version int, first_byte int, end_byte int, aligned_at int"
)


def remove_repeated_words(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input.
    Duplicates within a document, or between documents with the same id, are kept.

    Adds `removed` (the merged spans of removed word positions), `n_words`, and `kept` (the remaining words joined by
    single spaces). Nothing is removed from text that is null, empty or shorter than a window. Text is never truncated,
    and empty input gives empty output. See `llm.documents` for other row and column edge cases.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(documents)
    with working_tables(documents.sparkSession, "substring-dedup") as materialize:
        segments = materialize(_find_segments_with_hits(texts, window))
        extended = materialize(
            texts.join(_attach_source_excerpts(segments, texts), DOCUMENT_KEY_COLUMNS)
            .dropDuplicates(DOCUMENT_KEY_COLUMNS)
            .mapInArrow(
                partial(_extend_hits, window=window),
                f"{DOCUMENT_KEY_SCHEMA}, start long, end long, high long, low long",
            )
        )
        is_confirmed = F.col("high").isNull()
        duplicates = extended.where(is_confirmed).unionByName(
            _seen_earlier(extended.where(~is_confirmed), materialize)
        )
        collected_spans = F.collect_list(
            spans.span(F.col("start"), F.col("end"))
        ).alias("found")
        spans_by_doc = stored(
            duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(collected_spans),
            "repeated-words",
        )

    annotated = join_document_results(documents, spans_by_doc).withColumn(
        "removed", spans.merge_spans(F.col("found"))
    )
    tokenized = unpack_rows(annotated, ["removed"]).withColumn(
        "kept", split_words(text_or_empty())
    )
    words = F.col("kept")
    retained_slices = F.transform(
        spans.gaps(F.col("removed"), F.size(words)),
        lambda gap: spans.slice_array(words, gap),
    )
    return tokenized.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "kept": F.array_join(F.flatten(retained_slices), " "),
        }
    )


def _compute_block_and_margin(window: int) -> tuple[int, int]:
    """Return the largest block size for which every window contains a full block, and how far one can extend past it."""
    return (window + 1) // 2, window // 2


def _find_segments_with_hits(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments where a hit or a matched block starts, with the best hit on an earlier document, if any."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(
        text_bytes // _TEXT_BYTES_PER_SHARD + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    entries = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        partial(_emit_blocks_and_probes, window=window, shards=shards),
        "shard int, packed binary, kind long",
    )
    by_shard = entries.repartitionById(shards, "shard").sortWithinPartitions("kind")
    hits = by_shard.mapInArrow(partial(_probe_shard, window=window), _HIT_SCHEMA)
    best_hit = F.min(
        F.when(F.col("earlier"), F.struct(*_EXCERPT_COLUMNS, "aligned_at"))
    ).alias("best")
    return (
        hits.groupBy(*DOCUMENT_KEY_COLUMNS, "stretch")
        .agg(best_hit)
        .select(*DOCUMENT_KEY_COLUMNS, "stretch", "best.*")
    )


def _attach_source_excerpts(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect `hits` per document, each with an excerpt of the source text around its matched block."""
    excerpt_spans = F.collect_set(spans.span(F.col("first_byte"), F.col("end_byte")))
    spans_by_source = (
        segments.dropna()
        .groupBy("source_doc", "source_version")
        .agg(excerpt_spans)
        .toDF(*DOCUMENT_KEY_COLUMNS, "wanted")
    )

    def extract_excerpts(content: Column) -> Column:
        return F.transform(
            "wanted",
            lambda span: span.withField("excerpt", spans.slice_bytes(content, span)),
        )

    sources = texts.join(spans_by_source, DOCUMENT_KEY_COLUMNS).dropDuplicates(
        DOCUMENT_KEY_COLUMNS
    )
    exploded = sources.select(
        *DOCUMENT_KEY_COLUMNS,
        F.inline(bind_once(F.col("text").cast("binary"), extract_excerpts)),
    )
    excerpts = exploded.select(
        *DOCUMENT_KEY_COLUMNS,
        F.col("start").cast("int"),
        F.col("end").cast("int"),
        "excerpt",
    )
    hits = salted_join(
        segments,
        excerpts.toDF(*_EXCERPT_COLUMNS, "excerpt"),
        _EXCERPT_COLUMNS,
        "left",
        left_id=[*DOCUMENT_KEY_COLUMNS, "stretch"],
    )
    return hits.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_list(F.struct("stretch", "aligned_at", "excerpt")).alias("hits")
    )


def _seen_earlier(windows: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the windows whose fingerprint also occurs in a document with a smaller id."""
    doc_ranges = windows.groupBy("high", "low").agg(
        F.min("_doc").alias("first"), F.max("_doc").alias("last")
    )
    shared_fingerprints = materialize(
        doc_ranges.where(F.col("first") < F.col("last")).drop("last")
    )
    matched = balanced_join(
        windows,
        shared_fingerprints,
        ["high", "low"],
        left_id=[*DOCUMENT_KEY_COLUMNS, "start"],
    )
    return matched.where(F.col("_doc") > F.col("first")).drop("first")


def _emit_blocks_and_probes(
    batches: arrays.Batches, window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        for kind, columns in _entries(batch, window).items():
            packed = (_BLOCK_RECORD if kind == _BLOCKS else _PROBE_RECORD).pack(
                arrays.assign_shards(columns["hash"], shards), **columns
            )
            yield pa.record_batch(
                packed | {"kind": np.full(len(packed["shard"]), kind)}
            )


def _entries(batch: pa.RecordBatch, window: int) -> dict[int, dict[str, np.ndarray]]:
    """Build the block and probe records for the index shards, by kind. The batch must be sorted by document key."""
    block_size, margin = _compute_block_and_margin(window)
    words = arrays.TokenizedTexts(batch["text"])
    starts = words.windows(block_size)
    doc_indices = words.text[starts]
    probes = {
        "hash": arrays.rolling_hashes(words.hashes(), block_size)[starts],
        "doc": batch["_doc"].to_numpy()[doc_indices],
        "version": batch["_version"].to_numpy()[doc_indices],
        "position": words.position(starts),
    }

    is_block_start = probes["position"] % block_size == 0
    first_word = np.maximum(
        starts[is_block_start] - margin, words.bounds[doc_indices[is_block_start]]
    )
    last_word = (
        np.minimum(
            starts[is_block_start] + block_size + margin,
            words.bounds[doc_indices[is_block_start] + 1],
        )
        - 1
    )
    excerpt_bounds = {
        "first_byte": words.first_byte(first_word),
        "end_byte": words.end_byte(last_word),
    }

    # For a hot key, looking up the last probes is enough: if any of its probes hits an earlier document, so do they.
    order = arrays.argsort_hashes(probes["hash"])
    sorted_hashes = probes["hash"][order]
    is_overflow = np.zeros(len(order), bool)
    is_overflow[order[:-_CROWD][sorted_hashes[:-_CROWD] == sorted_hashes[_CROWD:]]] = (
        True
    )
    overflow = _select_rows(probes, is_overflow)
    overflow = _select_rows(
        overflow,
        arrays.find_run_starts(
            doc_indices[is_overflow], overflow["position"] // block_size
        ),
    )
    overflow["hash"] = arrays.hash_pairs(
        overflow["doc"].view(np.uint64), overflow["position"].view(np.uint64)
    )
    return {
        _BLOCKS: _select_rows(probes, is_block_start) | excerpt_bounds,
        _PROBES: _select_rows(probes, ~is_overflow),
        _CROWDED_PROBES: overflow,
    }


def _select_rows(
    columns: dict[str, np.ndarray], rows: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: column[rows] for name, column in columns.items()}


def _probe_shard(batches: arrays.Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Index a shard's blocks, keeping the earliest per hash, then stream its probes against the index."""
    index = _BLOCK_RECORD.unpack([])
    for kind, rows in groupby(
        arrays.iter_rows(batches, "kind", "packed"), itemgetter(0)
    ):
        payloads = map(itemgetter(1), rows)
        if kind == _BLOCKS:
            blocks = _BLOCK_RECORD.unpack(payloads)
            order = np.lexsort(
                [blocks[name] for name in ("position", "version", "doc", "hash")]
            )
            index = _select_rows(
                blocks, order[arrays.find_run_starts(blocks["hash"][order])]
            )
        elif kind == _PROBES:
            was_hit = np.zeros(len(index["hash"]), bool)
            for payload in payloads:
                probes, block_indices = _match_probes(
                    _PROBE_RECORD.unpack([payload]), index
                )
                was_hit[block_indices] = True
                yield _build_hit_batch(
                    probes, _select_rows(index, block_indices), window
                )
            yield _build_marker_hits(_select_rows(index, was_hit), window)
        else:
            yield from (
                _build_marker_hits(_PROBE_RECORD.unpack([payload]), window)
                for payload in payloads
            )


def _match_probes(
    probes: dict[str, np.ndarray], index: dict[str, np.ndarray]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the probes that match a block in the same or an earlier document, and the indices of those blocks.

    Self-matches are excluded.
    """
    order = arrays.argsort_hashes(probes["hash"])
    found, block_indices = arrays.look_up(index["hash"], probes["hash"][order])
    matched_probes = _select_rows(probes, order[found])
    matched_blocks = _select_rows(index, block_indices)
    is_self_match = np.logical_and.reduce(
        [
            matched_probes[name] == matched_blocks[name]
            for name in ("doc", "version", "position")
        ]
    )
    is_valid = (matched_blocks["doc"] <= matched_probes["doc"]) & ~is_self_match
    return _select_rows(matched_probes, is_valid), block_indices[is_valid]


def _build_hit_batch(
    probes: dict[str, np.ndarray], blocks: dict[str, np.ndarray], window: int
) -> pa.RecordBatch:
    """Build a batch of hits. `aligned_at` is where the excerpt's first word aligns in the probing document."""
    block_size, margin = _compute_block_and_margin(window)
    return pa.record_batch(
        {
            "_doc": probes["doc"],
            "_version": probes["version"],
            "stretch": probes["position"] // block_size,
            "earlier": blocks["doc"] < probes["doc"],
            "source_doc": blocks["doc"],
            "source_version": blocks["version"],
            "first_byte": blocks["first_byte"],
            "end_byte": blocks["end_byte"],
            "aligned_at": probes["position"] - np.minimum(blocks["position"], margin),
        }
    )


def _build_marker_hits(records: dict[str, np.ndarray], window: int) -> pa.RecordBatch:
    """Build hits that only flag their segments and have no earlier source text to extend against."""
    zero_offsets = np.zeros_like(records["position"])
    return _build_hit_batch(
        records,
        records | {"first_byte": zero_offsets, "end_byte": zero_offsets},
        window,
    )


def _extend_hits(batches: arrays.Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Extend hits into confirmed duplicate spans, and fingerprint the unresolved windows around each hit."""
    block_size, margin = _compute_block_and_margin(window)
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES // 4):
        hits = batch["hits"].flatten()
        doc_indices = np.repeat(
            np.arange(batch.num_rows), pc.list_value_length(batch["hits"]).to_numpy()
        )
        texts_and_excerpts = [batch["text"], hits.field("excerpt").fill_null(b"")]
        words = arrays.TokenizedTexts(
            pa.concat_arrays(
                [column.cast(pa.large_binary()) for column in texts_and_excerpts]
            )
        )
        is_confirmed = _flag_matching_windows(
            words, doc_indices, hits.field("aligned_at").fill_null(0).to_numpy(), window
        )

        segment_starts = hits.field("stretch").to_numpy() * block_size
        range_starts = np.maximum(segment_starts - margin, 0)
        range_ends = np.minimum(
            segment_starts + block_size, words.counts[doc_indices] - window + 1
        )
        is_candidate = np.zeros_like(is_confirmed)
        is_candidate[
            arrays.expand_ranges(
                words.bounds[doc_indices] + range_starts,
                np.maximum(range_ends - range_starts, 0),
            )
        ] = True

        starts, lengths = arrays.find_true_runs(
            is_confirmed, words.text[: len(is_confirmed)]
        )
        nulls = pa.nulls(len(starts), pa.int64())
        yield pa.record_batch(
            _build_word_ranges(batch, words, starts, lengths + window - 1)
            | {"high": nulls, "low": nulls}
        )
        starts, hashes = (
            np.flatnonzero(is_candidate & ~is_confirmed),
            words.hashes()[: len(is_confirmed)],
        )
        high, low = (
            arrays.rolling_hashes(word_hashes, window)[starts].view(np.int64)
            for word_hashes in (hashes, hashes.byteswap())
        )
        yield pa.record_batch(
            _build_word_ranges(batch, words, starts, window)
            | {"high": high, "low": low}
        )


def _flag_matching_windows(
    words: arrays.TokenizedTexts,
    doc_indices: np.ndarray,
    aligned_at: np.ndarray,
    window: int,
) -> np.ndarray:
    """Flag the windows that match their aligned excerpt. `words` has the documents first, then one excerpt per hit."""
    n_docs = len(words.counts) - len(doc_indices)
    n_doc_words = words.bounds[n_docs]
    word_ids = words.ids()
    hit_indices = words.text[n_doc_words:] - n_docs
    positions = aligned_at[hit_indices] + words.position(
        np.arange(n_doc_words, len(word_ids))
    )
    in_bounds = (positions >= 0) & (positions < words.counts[doc_indices[hit_indices]])
    aligned_indices = np.where(
        in_bounds, words.bounds[doc_indices[hit_indices]] + positions, 0
    )
    starts, lengths = arrays.find_true_runs(
        in_bounds & (word_ids[aligned_indices] == word_ids[n_doc_words:]), hit_indices
    )
    is_confirmed = np.zeros(n_doc_words, bool)
    is_confirmed[
        arrays.expand_ranges(
            aligned_indices[starts], np.maximum(lengths - window + 1, 0)
        )
    ] = True
    return is_confirmed


def _build_word_ranges(
    batch: pa.RecordBatch,
    words: arrays.TokenizedTexts,
    starts: np.ndarray,
    lengths: np.ndarray | int,
) -> dict:
    keys = {name: batch[name].take(words.text[starts]) for name in DOCUMENT_KEY_COLUMNS}
    return keys | {
        "start": words.position(starts),
        "end": words.position(starts) + lengths,
    }
