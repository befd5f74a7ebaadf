"""Quality rules: reject documents that are too short, too repetitive, or perplexity outliers.

Unusually high perplexity for a language indicates garbled text; unusually low perplexity indicates machine-generated
filler. Outlier bounds are derived from each language's own documents, so the perplexity rule removes nothing from a
corpus that has no such outliers.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    pack_rows,
    unpack_rows,
)
from tillhouse.llm.ngram_model import (
    NgramModel,
    fit_ngram_model,
    language_key_columns,
    select_language_texts,
    limit_arrow_batch_size,
)
from tillhouse.operators.joins import balanced_join, broadcast_if_small
from tillhouse.sources.scratch import stored, working_tables

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_BATCH_BYTES = 1 << 21
_REPEAT_WINDOW = 5
# MinHash settings for near-duplicate detection: signature size, words per shingle, and minimum shared hashes.
_PASSAGES = 8
_PASSAGE_WORDS = 8
_SHARED_PASSAGES = 2
# Total weight of a near-duplicate cluster in the quartiles. Scaled up because `percentile` needs integer weights.
_CLUSTER_WEIGHT = 1_000_000
_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules.

    Perplexity bounds are based on the interquartile range (IQR) of log perplexity per language, counting exact
    duplicates once and near-duplicates approximately once. The upper bound is `upper_fence` IQRs above that range, and
    the lower bound is `lower_fence` IQRs below it. Near-duplicates make even good text predictable, so a text that has
    them may score as low as `lower_share` times the lower quartile. Both bounds widen by `noise` / sqrt(token count)
    nats, because the mean of a short text is noisier.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    upper_fence: float = 2.0
    lower_share: float = 0.25
    noise: float = 4.0
    lower_fence: float = 3.0


def apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Evaluate each document's quality from its `text` and `lang`. If no `model` is given, fit one on all documents.

    Words are delimited by ASCII whitespace. Adds these columns:

    - `n_words`; `word_chars`, the code points in words; `n_symbols`, the characters among `#*$%&|<>`; `n_dup_lines`,
      the non-blank lines that duplicate an earlier line; and `n_repeat_words`, the words covered by five-word windows
      that occur more than once in the text.
    - `base_failed`: true if the text has too few words or too high a proportion of repeated words.
    - `perplexity`, and the document's `min_perplexity` and `max_perplexity` bounds. Exact duplicates do not lower a
      text's perplexity unless `model` is supplied, since its training corpus is unknown here.
    - `kept`: true if the base rules pass and the perplexity is not out of bounds.

    Null or empty text has no words and fails. A null `lang` is treated as its own language. If a language is unknown
    to the model, or all its documents fail the base rules, it has no bounds and only the base rules apply. Texts are
    never truncated, and empty input gives empty output. See `llm.documents` for other row and column edge cases.
    """
    texts = select_language_texts(documents)
    is_fitted_on_input = model is None
    model = model or fit_ngram_model(texts)
    long_fields = (f"{name} long" for name in ("language", "content", *COUNT_COLUMNS))
    hashed = texts.withColumn("content", F.xxhash64("language", "text"))
    metrics = hashed.mapInArrow(
        _measure, ", ".join([DOCUMENT_KEY_SCHEMA, *long_fields, "passages array<long>"])
    )
    distinct_metrics = metrics.groupBy(*metrics.columns).agg(F.count("*").alias("rows"))
    with limit_arrow_batch_size(documents.sparkSession):
        with_weights = stored(
            distinct_metrics.join(model.known_weights(texts), DOCUMENT_KEY_COLUMNS),
            "text-measures",
        )
    with_cluster_sizes = balanced_join(
        with_weights,
        _compute_cluster_sizes(with_weights),
        ["content"],
        "left",
        left_id=DOCUMENT_KEY_COLUMNS,
    ).fillna({"family": 1})

    word_count = F.col("n_words")
    token_count = F.col("n_words") + 1
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    scored = balanced_join(
        with_cluster_sizes,
        model.languages,
        ["language"],
        "left",
        left_id=DOCUMENT_KEY_COLUMNS,
    ).withColumns(
        {
            "base_failed": (word_count < thresholds.min_words) | too_repetitive,
            "entropy": -F.col("unknown")
            - F.col("known_weight") / (F.col("rows") * token_count),
        }
    )
    if is_fitted_on_input:
        duplicate_entropies = _compute_duplicate_entropies(hashed, with_weights, model)
        scored = balanced_join(
            scored,
            duplicate_entropies,
            ["content"],
            "left",
            left_id=DOCUMENT_KEY_COLUMNS,
        )
        scored = scored.withColumn("entropy", F.coalesce("own_entropy", "entropy"))
    bounds = stored(
        _compute_entropy_bounds(scored.where(~F.col("base_failed")), thresholds),
        "perplexity-bands",
    )
    margin = thresholds.noise / F.sqrt(token_count)
    lower_bound = F.when(
        F.col("family") > 1, F.least("lower", "family_lower")
    ).otherwise(F.greatest("lower", "family_lower"))
    min_entropy = lower_bound - margin
    max_entropy = F.col("upper") + margin
    result_columns = {
        "kept": ~F.col("base_failed")
        & F.coalesce(F.col("entropy").between(min_entropy, max_entropy), F.lit(True)),
        "perplexity": F.exp("entropy"),
        "min_perplexity": F.exp(min_entropy),
        "max_perplexity": F.exp(max_entropy),
    }
    results = balanced_join(
        scored, bounds, ["language"], "left", left_id=DOCUMENT_KEY_COLUMNS
    ).withColumns(result_columns)
    joined = pack_rows(documents, *language_key_columns()).join(
        results, [*DOCUMENT_KEY_COLUMNS, "language"]
    )
    return unpack_rows(joined, [*COUNT_COLUMNS, "base_failed", *result_columns])


def _compute_duplicate_entropies(
    texts: DataFrame, metrics: DataFrame, model: NgramModel
) -> DataFrame:
    """Compute `own_entropy` for each `content` that occurs more than once in the training corpus."""
    content_groups = metrics.groupBy("content").agg(
        F.sum("rows").alias("copies"),
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
    )
    with limit_arrow_batch_size(texts.sparkSession), working_tables(
        texts.sparkSession, "copied-texts"
    ) as materialize:
        representatives = materialize(
            content_groups.where(F.col("copies") > 1).select(
                "first.*", "content", "copies"
            )
        )
        duplicated_texts = (
            texts.join(
                broadcast_if_small(representatives), [*DOCUMENT_KEY_COLUMNS, "content"]
            )
            .drop(*DOCUMENT_KEY_COLUMNS)
            .distinct()
        )
        return model.entropies_as_only_copy(materialize(duplicated_texts))


def _compute_cluster_sizes(metrics: DataFrame) -> DataFrame:
    """Estimate the cluster size (`family`, in distinct texts) of each near-duplicate `content` from shared MinHashes."""
    with working_tables(metrics.sparkSession, "passages") as materialize:
        signatures = materialize(metrics.select("content", "passages").distinct())
        minhashes = signatures.select("content", F.explode("passages").alias("passage"))
        shared_minhashes = materialize(
            minhashes.groupBy("passage").count().where(F.col("count") > 1)
        )
        by_content = balanced_join(
            minhashes, shared_minhashes, ["passage"], left_id=["content"]
        ).groupBy("content")
        cluster_size = F.get(
            F.sort_array(F.collect_list("count"), asc=False), _SHARED_PASSAGES - 1
        )
        return stored(
            by_content.agg(cluster_size.alias("family")).dropna(), "text-families"
        )


def _compute_entropy_bounds(
    scored: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Compute `lower`, `family_lower` and `upper` entropy bounds per language. Rounding caps percentile state size."""
    distinct_texts = scored.groupBy("language", "content", "family").agg(
        F.min(F.round("entropy", 3)).alias("entropy")
    )
    quartiles = F.percentile(
        "entropy", [0.25, 0.5, 0.75], F.ceil(_CLUSTER_WEIGHT / F.col("family"))
    )
    q1 = quartiles[0]
    median = quartiles[1]
    q3 = quartiles[2]
    # Low-entropy texts that share no shingles can still skew Q1, so cap the IQR using the spread above the median.
    iqr = F.least(q3 - q1, 2 * (q3 - median))
    return distinct_texts.groupBy("language").agg(
        (q3 - iqr - thresholds.lower_fence * iqr).alias("lower"),
        (thresholds.lower_share * (q3 - iqr)).alias("family_lower"),
        (q3 + thresholds.upper_fence * iqr).alias("upper"),
    )


def _measure(batches: arrays.Batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, texts = (
            arrays.TokenizedTexts(batch["text"]),
            batch["text"].cast(pa.large_binary()).to_pylist(),
        )
        hashes = words.hashes()
        counts = [
            words.counts,
            [len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts],
            [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
            [_count_duplicate_lines(text) for text in texts],
            _count_repeated_words(words, hashes),
        ]
        keys = {
            name: batch[name] for name in (*DOCUMENT_KEY_COLUMNS, "language", "content")
        }
        yield pa.record_batch(
            keys
            | dict(zip(COUNT_COLUMNS, counts, strict=True))
            | {"passages": _compute_minhash_signatures(words, hashes)}
        )


def _compute_minhash_signatures(
    words: arrays.TokenizedTexts, word_hashes: np.ndarray
) -> pa.Array:
    """Return each text's minimum shingle hash in each of `_PASSAGES` buckets. Near-duplicates share most of them."""
    starts = words.windows(_PASSAGE_WORDS)
    sentinel = np.iinfo(np.uint64).max
    hashes = arrays.rolling_hashes(word_hashes, _PASSAGE_WORDS)[starts]
    minhashes = np.full(len(words.counts) * _PASSAGES, sentinel, np.uint64)
    np.minimum.at(
        minhashes,
        words.text[starts] * _PASSAGES
        + arrays.assign_shards(hashes, _PASSAGES).view(np.int64),
        hashes,
    )
    filled_buckets = np.flatnonzero(minhashes != sentinel)
    offsets = np.searchsorted(
        filled_buckets, np.arange(len(words.counts) + 1) * _PASSAGES
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), minhashes[filled_buckets].view(np.int64)
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: arrays.TokenizedTexts, word_hashes: np.ndarray
) -> np.ndarray:
    starts = words.windows(_REPEAT_WINDOW)
    window_hashes = arrays.rolling_hashes(word_hashes, _REPEAT_WINDOW)[starts]
    hashes = arrays.hash_pairs(window_hashes, words.text[starts].view(np.uint64))
    sort_indices = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[sort_indices]) == 0)
    is_repeated = np.zeros(len(words.text), bool)
    is_repeated[
        starts[
            sort_indices[np.concatenate([duplicate_indices, duplicate_indices + 1])],
            None,
        ]
        + np.arange(_REPEAT_WINDOW)
    ] = True
    return np.bincount(words.text[is_repeated], minlength=len(words.counts))
