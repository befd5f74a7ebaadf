"""Per-language interpolated modified Kneser-Ney language models, trained and applied with Spark.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).
In back-off form, a text's log-probability is a simple sum: each token contributes the unknown-word log-probability,
and each known n-gram in the text, of any length, adds a *weight*. That weight is the log ratio of the n-gram's
probability to its back-off probability, plus the log of its own back-off factor as the next token's context.

Weights are stored in arrays sorted by n-gram hash, and the shard count scales with the corpus. To avoid hot shards,
a bounded number of the most frequent n-grams is broadcast; all others are looked up in their shard.

Words are identified by 32-bit hashes, so with billions of distinct words some rare ones collide and share counts.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    document_key,
    text_or_empty,
)
from tillhouse.operators.joins import balanced_join, salted_join
from tillhouse.session import default_settings
from tillhouse.sources.scratch import Materializer, stored, working_tables

_BATCH_BYTES = 1 << 21
# Spark overshoots the Arrow batch limit by one row, so stay just under two batches to avoid a tiny third one.
_MAX_ARROW_BATCH_BYTES = 2 * _BATCH_BYTES - (1 << 17)
_COUNTS_PER_BATCH = 1 << 16
# Approximate input text size per shard. The model retains far fewer n-grams, so its shards cover more text.
_TEXT_BYTES_PER_COUNT_SHARD = 12 << 20
_TEXT_BYTES_PER_MODEL_SHARD = 32 << 20
# Weights are quantized to integer multiples of this unit so that sums do not depend on summation order.
_NATS_PER_WEIGHT_UNIT = 1e-6
# Beginning-of-text and end-of-text tokens.
_BEGIN, _END = 0, 1
# Fallback discounts for counts of 1, 2 and 3+, used when a language has too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# The first, second, third and fifth primes of XXH64.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)

_LOOKUP_REQUEST = arrays.PackedRecordCodec(
    hash="u8", doc="i8", version="i4", weight="i8"
)
_LOOKUP_RESPONSE = arrays.PackedRecordCodec(doc="i8", version="i4", weight="i8")
_WEIGHT_COLUMNS = ["shard", "common", "hashes", "weights"]
_STATISTIC_COLUMNS = ["frequency", "mass", "total", "followers", "backoff"]


def select_language_texts(documents: DataFrame) -> DataFrame:
    """Select the model inputs: document key, `text` and `language` (a hash of `lang`). Null is its own language."""
    return documents.select(*language_key_columns(), text_or_empty().alias("text"))


def language_key_columns() -> list[Column]:
    """Return the document key and `language` column expressions."""
    return [*document_key(F.col("lang")), F.xxhash64("lang").alias("language")]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches sent to Python to a few megabytes.

    An executor holds several off-heap copies of each task's batch, and Spark's default is 64 MB.
    """
    return default_settings(
        spark,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(_MAX_ARROW_BATCH_BYTES)},
    )


@dataclass(frozen=True)
class _Sharding:
    """Shard layout for multi-pass processing. Each pass releases its shuffle files before the next starts."""

    passes: int
    per_pass: int

    @property
    def shards(self) -> int:
        return self.passes * self.per_pass

    def in_pass(self, hashes: np.ndarray, number: int) -> np.ndarray:
        return np.flatnonzero(arrays.assign_shards(hashes, self.passes) == number)


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model whose tables are materialized in shared storage.

    `weights` has two rows per `shard` of sorted `hashes` and their `weights`: one for `common` n-grams, one for the rest.
    `languages` holds the `unknown`-word log-probability per `language`, and `discounts` its highest-order discounts.
    `statistics` holds the inputs to each weight by `hash`: the n-gram's `frequency` and discounted `mass`, and its
    `total`, `followers` and `backoff` as a context. Statistics that do not apply are zero.
    """

    order: int
    sharding: _Sharding
    weights: DataFrame
    languages: DataFrame
    min_count: int
    discounts: DataFrame
    statistics: DataFrame

    def known_weights(self, texts: DataFrame) -> DataFrame:
        """Return `known_weight` in nats per document key, summed over all `select_language_texts` rows with that key.

        A text's log-probability is this weight plus `unknown` for each word and for the end-of-text token.
        """
        spark = texts.sparkSession
        common_table = self.weights.where("common").toArrow()
        hashes, weights = (
            common_table[name].combine_chunks().flatten().to_numpy()
            for name in ("hashes", "weights")
        )
        sort_indices = np.argsort(hashes)
        common = spark.sparkContext.broadcast(
            (hashes[sort_indices], weights[sort_indices])
        )
        seeded = texts.withColumn("seed", F.xxhash64("language"))

        def run_lookup_pass(number: int) -> DataFrame:
            build_requests = partial(
                _build_lookup_requests,
                order=self.order,
                sharding=self.sharding,
                number=number,
                common=common,
            )
            requests = seeded.mapInArrow(build_requests, "shard int, packed binary")
            rare_weights = self.weights.where(
                ~F.col("common")
                & (F.floor(F.col("shard") / self.sharding.per_pass) == number)
            )
            combined = requests.unionByName(
                rare_weights, allowMissingColumns=True
            ).repartitionById(self.sharding.per_pass, "shard")
            weights_first = combined.sortWithinPartitions(F.col("packed").isNotNull())
            serve_requests = partial(
                _serve_lookup_requests, groups=self.sharding.per_pass
            )
            responses = weights_first.mapInArrow(
                serve_requests, "shard int, packed binary"
            )
            by_document = responses.repartitionById(self.sharding.per_pass, "shard")
            return by_document.mapInArrow(
                _sum_lookup_responses, f"{DOCUMENT_KEY_SCHEMA}, weight long"
            )

        with limit_arrow_batch_size(spark), working_tables(
            spark, "ngram-lookups"
        ) as materialize:
            partial_sums = reduce(
                DataFrame.union,
                (
                    materialize(run_lookup_pass(number))
                    for number in range(self.sharding.passes)
                ),
            )
            document_weights = stored(
                partial_sums.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                    (F.sum("weight") * _NATS_PER_WEIGHT_UNIT).alias("known_weight")
                ),
                "weights",
            )
        common.destroy()
        return document_weights

    def entropies_as_only_copy(self, texts: DataFrame) -> DataFrame:
        """Return `own_entropy` in nats per token for each `content`, with its duplicates removed from the counts.

        `texts` must be materialized and have one row per `content`, with its `language`, `text` and the number of
        `copies` in the training corpus. Only the discounts are left as estimated on the whole language.
        """
        passes = self.sharding.passes
        texts_by_pass = (
            texts.where(F.pmod("content", F.lit(passes)) == number)
            for number in range(passes)
        )
        with limit_arrow_batch_size(texts.sparkSession):
            return reduce(DataFrame.union, map(self._pass_over_copies, texts_by_pass))

    def _pass_over_copies(self, texts: DataFrame) -> DataFrame:
        seeded = texts.withColumn("seed", F.xxhash64("language"))
        with working_tables(texts.sparkSession, "ngram-copies") as materialize:
            ngram_hashes = materialize(
                seeded.mapInArrow(
                    partial(_list_distinct_ngrams, order=self.order),
                    "content long, hash long",
                )
            )
            matched_stats = salted_join(
                ngram_hashes, self.statistics, ["hash"], left_id=["content"]
            )
            stats_by_content = matched_stats.groupBy("content").agg(
                F.collect_list(F.struct("hash", *_STATISTIC_COLUMNS)).alias("known")
            )
            with_discounts = balanced_join(
                seeded, self.discounts, ["language"], left_id=["content"]
            )
            compute_entropies = partial(
                _compute_deduplicated_entropies,
                order=self.order,
                min_count=self.min_count,
            )
            entropies = with_discounts.join(
                stats_by_content.hint("merge"), "content"
            ).mapInArrow(compute_entropies, "content long, own_entropy double")
            return stored(entropies, "own-entropies")


def fit_ngram_model(
    texts: DataFrame,
    order: int = 2,
    min_count: int = 3,
    passes: int = 2,
    broadcast_ngrams: int = 1_000_000,
) -> NgramModel:
    """Count all n-grams in the output of `select_language_texts` and fit one model per language.

    All counts contribute to the estimate. N-grams seen fewer than `min_count` times are then pruned and their mass goes
    to the back-off, so a text cannot inflate its own probability when the training corpus is scored. More `passes`
    reduce peak disk usage, and `broadcast_ngrams` bounds per-task memory; neither affects scores.
    """
    if min(order, min_count, passes) < 1:
        raise ValueError("order, min_count and passes must be positive")
    spark = texts.sparkSession
    with limit_arrow_batch_size(spark):
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count_sharding, model_sharding = (
        _Sharding(
            passes,
            max(
                text_bytes // (shard_bytes * passes),
                spark.sparkContext.defaultParallelism,
            ),
        )
        for shard_bytes in (_TEXT_BYTES_PER_COUNT_SHARD, _TEXT_BYTES_PER_MODEL_SHARD)
    )

    with limit_arrow_batch_size(spark), working_tables(
        spark, "ngram-estimates"
    ) as materialize:
        partial_stats, levels, discounts = [], [], {}
        for number in range(passes):
            # The raw counts are by far the largest table, so each pass keeps only their aggregates.
            with working_tables(spark, "ngram-counts") as materialize_counts:
                counts = materialize_counts(
                    _count_ngrams(texts, order, count_sharding, number)
                ).withColumn("count", F.col("frequency"))
                partial_stats.append(
                    _compute_ngram_stats(counts, order, min_count, materialize)
                )
        for length in range(order, 0, -1):
            stats = _NgramStats(
                *(
                    reduce(DataFrame.union, tables)
                    for tables in zip(*partial_stats, strict=True)
                )
            )
            estimated_discounts = _estimate_discounts(stats.count_classes)
            discounts[length] = (
                stored(estimated_discounts, "ngram-discounts")
                if length == order
                else materialize(estimated_discounts)
            )
            levels.insert(
                0, _apply_discounts(stats, length, discounts[length], materialize)
            )
            if length > 1:
                partial_stats = [
                    _compute_ngram_stats(
                        materialize(
                            _sum_stats(stats.endings, _token_columns(length - 1))
                        ),
                        length - 1,
                        min_count,
                    )
                ]

        entries, lower_order = [], None
        for length, (contexts, ngrams) in enumerate(levels, 1):
            estimates = _interpolate_probabilities(
                ngrams, length, contexts, lower_order, materialize
            )
            lower_order = materialize(
                estimates if length < order else estimates.drop("probability")
            )
            entries.append(_entries(lower_order, _token_columns(length), F.col("gain")))
            entries.append(
                _entries(
                    contexts,
                    _token_columns(length)[1:],
                    F.log("backoff") if length > 1 else F.lit(0.0),
                )
            )
            if length == 1:
                unknown_log_prob = F.log(
                    F.col("backoff") / (F.col("followers") + 1)
                ).alias("unknown")
                languages = stored(
                    contexts.select("language", unknown_log_prob), "ngram-languages"
                )

        by_hash = reduce(DataFrame.union, entries).groupBy("hash")
        weight = (
            F.round(F.sum("weight") / _NATS_PER_WEIGHT_UNIT).cast("int").alias("weight")
        )
        merged_entries = stored(
            by_hash.agg(
                weight, *(F.max(name).alias(name) for name in _STATISTIC_COLUMNS)
            ),
            "ngram-statistics",
        )
        weights = stored(
            _build_weight_shards(
                merged_entries, model_sharding.shards, broadcast_ngrams
            ),
            "ngram-weights",
        )
    return NgramModel(
        order,
        model_sharding,
        weights,
        languages,
        min_count,
        discounts[order],
        merged_entries.drop("weight"),
    )


def _token_columns(length: int) -> list[str]:
    """Return an n-gram's token column names: `back0` is the last token, `back1` the one before, and so on."""
    return [f"back{offset}" for offset in range(length)]


def _count_ngrams(
    texts: DataFrame, order: int, sharding: _Sharding, number: int
) -> DataFrame:
    """Count the `frequency` of each n-gram in the given pass, pre-aggregating each batch before the shuffle."""
    layout = arrays.PackedRecordCodec(
        language="i8", **dict.fromkeys(_token_columns(order), "i4"), frequency="u4"
    )
    count_batches = partial(
        _count_batches, order=order, sharding=sharding, number=number, layout=layout
    )
    by_language = texts.select("language", "text").sortWithinPartitions("language")
    partial_counts = by_language.mapInArrow(count_batches, "shard int, packed binary")
    schema = ", ".join(
        [
            "language long",
            *(f"{token} int" for token in _token_columns(order)),
            "frequency long",
        ]
    )
    sum_counts = partial(_sum_shard_counts, layout=layout)
    return partial_counts.repartitionById(sharding.per_pass, "shard").mapInArrow(
        sum_counts, schema
    )


class _NgramStats(NamedTuple):
    """Sufficient statistics for a set of n-grams of one order. They are additive across disjoint sets."""

    count_classes: DataFrame
    contexts: DataFrame
    endings: DataFrame
    kept: DataFrame


def _compute_ngram_stats(
    ngrams: DataFrame,
    length: int,
    min_count: int,
    materialize: Materializer = lambda df: df,
) -> _NgramStats:
    """Aggregate one order's statistics. `endings` are (n-1)-gram suffixes with a `count` of distinct preceding words."""
    tokens = _token_columns(length)
    count = F.col("count")
    is_retained = F.col("frequency") >= min_count
    frequency = F.sum("frequency").alias("frequency")
    count_classes = ngrams.groupBy("language").agg(
        *(F.count_if(count == k).alias(f"n{k}") for k in range(1, 5))
    )
    contexts = ngrams.groupBy("language", *tokens[1:]).agg(
        F.sum(count).alias("total"),
        F.count("*").alias("followers"),
        frequency,
        F.sum(F.when(is_retained, 0).otherwise(count)).alias("pruned"),
        *(
            F.count_if(is_retained & (_count_class() == k)).alias(f"kept{k}")
            for k in (1, 2, 3)
        ),
    )
    suffixes = ngrams.groupBy("language", *tokens[:-1]).agg(
        F.count("*").alias("count"), frequency
    )
    return _NgramStats(
        *map(
            materialize, [count_classes, contexts, suffixes, ngrams.where(is_retained)]
        )
    )


def _count_class() -> Column:
    return F.least("count", F.lit(3)).cast("int")


def _sum_stats(stats: DataFrame, tokens: list[str]) -> DataFrame:
    keys = ["language", *tokens]
    return stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in stats.columns if name not in keys)
    )


def _estimate_discounts(count_classes: DataFrame) -> DataFrame:
    """Estimate the three `discounts` per language from the number of n-grams with counts of 1, 2, 3 and 4."""
    count_of_counts = {k: F.sum(f"n{k}") for k in range(1, 5)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int, default: float) -> Column:
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(default)

    discounts = F.array(
        *(
            estimate_discount(k, default)
            for k, default in enumerate(_DEFAULT_DISCOUNTS, 1)
        )
    )
    return count_classes.groupBy("language").agg(discounts.alias("discounts"))


def _apply_discounts(
    stats: _NgramStats, length: int, discounts: DataFrame, materialize: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return one order's contexts with their `backoff` factor, and its retained n-grams with their discounted `mass`."""
    tokens = _token_columns(length)
    contexts = _sum_stats(stats.contexts, tokens[1:])
    if length > 1:
        contexts = contexts.where(F.col("pruned") < F.col("total"))
    backoff_mass = sum(
        (F.element_at("discounts", k) * F.col(f"kept{k}") for k in (1, 2, 3)),
        F.col("pruned"),
    )
    contexts = balanced_join(
        contexts, discounts, ["language"], left_id=tokens[1:]
    ).select(
        "language",
        *tokens[1:],
        "total",
        "followers",
        "frequency",
        (backoff_mass / F.col("total")).alias("backoff"),
    )
    ngrams = balanced_join(stats.kept, discounts, ["language"], left_id=tokens)
    mass = (F.col("count") - F.element_at("discounts", _count_class())).alias("mass")
    return materialize(contexts), ngrams.select("language", *tokens, "frequency", mass)


def _interpolate_probabilities(
    ngrams: DataFrame,
    length: int,
    contexts: DataFrame,
    lower_order: DataFrame | None,
    materialize: Materializer,
) -> DataFrame:
    """Compute each n-gram's `probability` and log `gain` over backing off to `lower_order` (uniform for unigrams)."""
    tokens = _token_columns(length)
    context_keys = ["language", *tokens[1:]]
    suffix_keys = ["language", *tokens[:-1]]
    if lower_order is None:
        ngrams = balanced_join(
            ngrams, contexts.drop("frequency"), context_keys, left_id=tokens
        )
        ngrams = ngrams.withColumn("shorter", 1 / (F.col("followers") + 1))
    else:
        ngrams = materialize(
            salted_join(
                ngrams,
                contexts.select(*context_keys, "total", "backoff"),
                context_keys,
                left_id=tokens,
            )
        )
        suffixes = lower_order.select(
            *suffix_keys, F.col("probability").alias("shorter")
        )
        ngrams = salted_join(ngrams, suffixes, suffix_keys, left_id=tokens)
    backoff_probability = F.col("backoff") * F.col("shorter")
    probability = F.col("mass") / F.col("total") + backoff_probability
    gain = F.log(probability / backoff_probability).cast("float").alias("gain")
    return ngrams.select(
        "language", *tokens, "frequency", "mass", probability.alias("probability"), gain
    )


def _entries(df: DataFrame, tokens: list[str], weight: Column) -> DataFrame:
    stat_columns = (
        name if name in df.columns else F.lit(0).alias(name)
        for name in _STATISTIC_COLUMNS
    )
    return df.select(
        F.xxhash64("language", *tokens).alias("hash"),
        weight.alias("weight"),
        *stat_columns,
    )


def _build_weight_shards(entries: DataFrame, shards: int, max_common: int) -> DataFrame:
    """Partition entries by shard, marking whole top frequency buckets as `common` up to `max_common` entries."""
    frequency_bucket = F.floor(4 * F.log2("frequency"))
    bucket_counts = sorted(
        entries.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(size for _, size in bucket_counts)
    common_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_counts, cumulative_counts, strict=True)
        if total <= max_common
    ]
    shard = F.shiftright(F.shiftrightunsigned("hash", 32) * shards, 32).cast("int")
    sharded = entries.select(
        shard.alias("shard"),
        frequency_bucket.isin(common_buckets).alias("common"),
        "hash",
        "weight",
    )
    schema = "shard int, common boolean, hashes array<long>, weights array<int>"
    return sharded.repartitionById(shards, "shard").mapInArrow(
        _sort_shard_entries, schema
    )


def _sort_shard_entries(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    """Sort one shard's entries in columnar form, which uses far less memory than a list of rows."""
    if not (batches := list(batches)):
        return
    (entries,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    for is_common in (False, True):
        rows = entries.filter(
            entries["common"].to_numpy(zero_copy_only=False) == is_common
        ).sort_by("hash")
        if rows.num_rows:
            list_arrays = [
                pa.ListArray.from_arrays([0, rows.num_rows], rows[name])
                for name in ("hash", "weight")
            ]
            yield pa.record_batch(
                [rows["shard"][:1], rows["common"][:1], *list_arrays],
                names=_WEIGHT_COLUMNS,
            )


def _extend_hashes(hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Extend each hash by one integer as Spark's `xxhash64` does: XXH64 of its four bytes, seeded by the prior hash."""
    prime1, prime2, prime3, prime5 = map(np.uint64, _XXH64_PRIMES)
    state = (hashes + (prime5 + 4)) ^ (tokens.view(np.uint32) * prime1)
    state = (state << 23 | state >> 41) * prime2 + prime3
    state = (state ^ state >> 33) * prime2
    state = (state ^ state >> 29) * prime3
    return state ^ state >> 32


def _extract_ngrams(
    batch: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the row index, position and `_token_columns` values of every token, including begin and end tokens."""
    words = arrays.TokenizedTexts(batch["text"])
    token_counts = words.counts + 2
    row = np.repeat(np.arange(batch.num_rows), token_counts)
    position = arrays.expand_ranges(np.zeros_like(token_counts), token_counts)
    tokens = np.full(len(row), _END, np.uint32)
    tokens[np.arange(len(words.text)) + 2 * words.text + 1] = np.maximum(
        words.hashes() >> 32, _END + 1
    )
    signed_tokens = tokens.view(np.int32)
    return (
        row,
        position,
        [
            np.where(position > offset, np.roll(signed_tokens, offset), _BEGIN)
            for offset in range(order)
        ],
    )


def _sum_by_hash(
    hashes: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total frequency for each distinct hash."""
    sort_indices = np.argsort(hashes)
    starts = arrays.find_run_starts(hashes[sort_indices])
    return sort_indices[starts], np.add.reduceat(
        frequencies[sort_indices], starts, dtype=np.int64
    )


def _count_batches(
    batches: arrays.Batches,
    order: int,
    sharding: _Sharding,
    number: int,
    layout: arrays.PackedRecordCodec,
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", 2 * _BATCH_BYTES):
        row, position, tokens = _extract_ngrams(batch, order)
        language = batch["language"].to_numpy()[row]
        hashes = reduce(_extend_hashes, tokens, language.view(np.uint64))
        selected = sharding.in_pass(hashes, number)
        selected = selected[position[selected] > 0]
        # Sort by the last token's high bits so that they compress to almost nothing.
        sort_keys = (
            tokens[0][selected].astype(np.uint64) >> 16 << 48
            | hashes[selected] << 16 >> 16
        )
        unique_indices, frequency = _sum_by_hash(
            sort_keys, np.ones(len(selected), np.int32)
        )
        selected = selected[unique_indices]
        columns = {
            name: token[selected]
            for name, token in zip(_token_columns(order), tokens, strict=True)
        }
        shards = arrays.assign_shards(hashes[selected], sharding.shards)
        yield pa.record_batch(
            layout.pack(
                shards, language=language[selected], frequency=frequency, **columns
            )
        )


def _sum_shard_counts(
    batches: arrays.Batches, layout: arrays.PackedRecordCodec
) -> Iterator[pa.RecordBatch]:
    columns = layout.unpack(packed for (packed,) in arrays.iter_rows(batches, "packed"))
    partial_counts = columns.pop("frequency")
    language, last_token, *context = columns.values()
    context_hashes = reduce(_extend_hashes, context, language.view(np.uint64))
    unique_indices, frequency = _sum_by_hash(
        _extend_hashes(context_hashes, last_token), partial_counts
    )
    # Clustering n-grams by context makes the table smaller and faster to aggregate.
    sort_indices = arrays.argsort_hashes(context_hashes[unique_indices])
    for start in range(0, len(sort_indices), _COUNTS_PER_BATCH):
        chunk = sort_indices[start : start + _COUNTS_PER_BATCH]
        selected = unique_indices[chunk]
        counts = {name: column[selected] for name, column in columns.items()}
        yield pa.record_batch(counts | {"frequency": frequency[chunk]})


def _look_up_weights(
    query_hashes: np.ndarray, hashes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and weights of the `query_hashes` found in the sorted `hashes` array."""
    sort_indices = arrays.argsort_hashes(query_hashes)
    matched, entry_indices = arrays.look_up(
        hashes, query_hashes[sort_indices].view(np.int64)
    )
    return sort_indices[matched], weights[entry_indices]


def _build_lookup_requests(
    batches: arrays.Batches,
    order: int,
    sharding: _Sharding,
    number: int,
    common: Broadcast,
) -> Iterator[pa.RecordBatch]:
    """Build shard lookup requests for non-broadcast n-grams, plus one per text carrying its summed broadcast weights."""
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        row, _, tokens = _extract_ngrams(batch, order)
        _, *hashes_by_length = accumulate(
            tokens,
            _extend_hashes,
            initial=batch["seed"].to_numpy().view(np.uint64)[row],
        )
        hashes = np.stack(hashes_by_length, axis=1).reshape(-1)
        selected = sharding.in_pass(hashes, number)
        hashes = hashes[selected]
        row = row[selected // order]

        matched, weights = _look_up_weights(hashes, *common.value)
        common_sums = np.bincount(row[matched], weights, batch.num_rows).astype(
            np.int64
        )
        hashes = np.delete(hashes, matched)
        row = np.concatenate([np.delete(row, matched), np.arange(batch.num_rows)])
        doc = batch["_doc"].to_numpy()
        version = batch["_version"].to_numpy()
        hashes = np.concatenate([hashes, _extend_hashes(doc.view(np.uint64), version)])
        columns = {
            "doc": doc[row],
            "version": version[row],
            "weight": np.pad(common_sums, (len(row) - len(common_sums), 0)),
        }
        yield pa.record_batch(
            _LOOKUP_REQUEST.pack(
                arrays.assign_shards(hashes, sharding.shards), hash=hashes, **columns
            )
        )


def _serve_lookup_requests(
    batches: arrays.Batches, groups: int
) -> Iterator[pa.RecordBatch]:
    """Look up and sum each text's weights in one shard. The shard's weight arrays, if any, must be the first row.

    With many shards, a text requests only one n-gram from most of them, so responses are packed like requests.
    """
    hashes = weights = np.empty(0, np.int64)
    partial_sums = [_LOOKUP_RESPONSE.unpack([])]
    for batch in batches:
        for row, packed in enumerate(batch["packed"]):
            if packed.is_valid:
                requests = _LOOKUP_REQUEST.unpack([packed.as_py()])
                matched, matched_weights = _look_up_weights(
                    requests.pop("hash"), hashes, weights
                )
                requests["weight"][matched] += matched_weights
                partial_sums.append(_sum_weights_by_document(**requests))
            else:
                hashes = batch["hashes"][row].values.to_numpy()
                weights = batch["weights"][row].values.to_numpy()
    responses = {
        name: np.concatenate([part[name] for part in partial_sums])
        for name in partial_sums[0]
    }
    partition_ids = arrays.assign_shards(
        _extend_hashes(responses["doc"].view(np.uint64), responses["version"]), groups
    )
    yield pa.record_batch(_LOOKUP_RESPONSE.pack(partition_ids, **responses))


def _sum_lookup_responses(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    responses = _LOOKUP_RESPONSE.unpack(
        packed for (packed,) in arrays.iter_rows(batches, "packed")
    )
    sort_indices = np.lexsort([responses["version"], responses["doc"]])
    sums = _sum_weights_by_document(
        **{name: column[sort_indices] for name, column in responses.items()}
    )
    yield pa.record_batch(list(sums.values()), names=[*DOCUMENT_KEY_COLUMNS, "weight"])


def _hash_ngrams_by_text(batch: pa.RecordBatch, order: int) -> list[np.ndarray]:
    """Return an n-gram hash matrix per text, with one row per length (0 to `order`) and one column per end position."""
    row, _, tokens = _extract_ngrams(batch, order)
    hashes_by_length = accumulate(
        tokens, _extend_hashes, initial=batch["seed"].to_numpy().view(np.uint64)[row]
    )
    return np.split(
        np.stack(list(hashes_by_length)).view(np.int64),
        arrays.find_run_starts(row)[1:],
        axis=1,
    )


def _list_distinct_ngrams(
    batches: arrays.Batches, order: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        sorted_hashes = [
            np.sort(text_hashes, axis=None)
            for text_hashes in _hash_ngrams_by_text(batch, order)
        ]
        distinct_hashes = [
            text_hashes[arrays.find_run_starts(text_hashes)]
            for text_hashes in sorted_hashes
        ]
        content = np.repeat(
            batch["content"].to_numpy(), list(map(len, distinct_hashes))
        )
        yield pa.record_batch(
            {"content": content, "hash": np.concatenate(distinct_hashes)}
        )


def _compute_deduplicated_entropies(
    batches: arrays.Batches, order: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        copies_and_discounts = arrays.iter_rows([batch], "copies", "discounts")
        entropies = [
            _compute_deduplicated_entropy(
                hashes,
                stats.values.sort(by="hash"),
                copies,
                np.array(discounts),
                min_count,
            )
            for hashes, stats, (copies, discounts) in zip(
                _hash_ngrams_by_text(batch, order), batch["known"], copies_and_discounts
            )
        ]
        yield pa.record_batch({"content": batch["content"], "own_entropy": entropies})


def _compute_deduplicated_entropy(
    hashes: np.ndarray,
    stats: pa.Array,
    copies: int,
    discounts: np.ndarray,
    min_count: int,
) -> float:
    """Compute a text's entropy as if it were counted only once, re-interpolating probabilities from unigrams up."""

    def look_up_stats(query_hashes: np.ndarray, *names: str) -> np.ndarray:
        matched, entry_indices = arrays.look_up(
            stats.field("hash").to_numpy(), query_hashes
        )
        values = np.zeros((len(names), len(query_hashes)))
        values[:, matched] = [
            stats.field(name).to_numpy()[entry_indices] for name in names
        ]
        return values

    ((vocab_size,),) = look_up_stats(hashes[0, :1], "followers")
    probability = 1 / (vocab_size + 1)
    for length in range(1, len(hashes)):
        ngrams, first_indices, ngram_indices, occurrences = np.unique_all(
            hashes[length, 1:]
        )
        contexts, context_indices = np.unique_inverse(hashes[length - 1, first_indices])
        frequency, mass = look_up_stats(ngrams, "frequency", "mass")
        total, backoff = look_up_stats(contexts, "total", "backoff")
        duplicate_counts = (copies - 1) * occurrences
        dedup_frequency = frequency - duplicate_counts
        dedup_mass = mass
        removed_counts = 0
        # Lower orders use continuation counts (distinct preceding words), so duplicates only affect their pruning.
        if length == len(hashes) - 1:
            dedup_mass = (
                dedup_frequency
                - discounts[np.clip(dedup_frequency, 1, 3).astype(int) - 1]
            )
            removed_counts = np.bincount(context_indices, duplicate_counts)
        dedup_mass = np.where(dedup_frequency >= min_count, dedup_mass, 0)
        backoff_mass = (
            backoff * total
            - removed_counts
            + np.bincount(context_indices, mass - dedup_mass)
        )
        backoff_mass, total = np.where(
            total > 0, [backoff_mass, total - removed_counts], 1
        )[:, context_indices[ngram_indices]]
        probability = (dedup_mass[ngram_indices] + backoff_mass * probability) / total
    return -np.log(probability).mean()


def _sum_weights_by_document(
    doc: np.ndarray, version: np.ndarray, weight: np.ndarray
) -> dict[str, np.ndarray]:
    starts = arrays.find_run_starts(doc, version)
    return {
        "doc": doc[starts],
        "version": version[starts],
        "weight": np.add.reduceat(weight, starts),
    }
