"""Benchmark decontamination with spaced seeds: detect test items in training text despite word substitutions.

A seed hashes the words at the 1 positions of a fixed mask and ignores those at the 0 positions, as in Ma, Tromp and Li,
"PatternHunter" (2002). Seeds from every position of every document are joined to the benchmark's seeds, and each hit
is verified by comparing the surrounding words. Implemented entirely with built-in Spark functions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once, bind_once
from tillhouse.llm import spans
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    join_document_results,
    select_keyed_texts,
    unpack_rows,
    text_or_empty,
)
from tillhouse.operators.joins import balanced_join, salted_join
from tillhouse.sources.scratch import stored, working_tables

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SeedFamily:
    """Spaced-seed masks for detecting overlaps of `window` aligned words with at most `substitutions` mismatches.

    The family must be lossless: for any mismatch positions, some mask must fit in the window with no 1 on a mismatch.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "1110110011", "11010010111")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with differences at {mismatches}"
                )

    @property
    def shortest(self) -> int:
        """Minimum number of words needed to produce a seed."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed hit within its window."""
        return self.window - self.shortest


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Flag documents that overlap an item in `benchmark`, a table with `item_id` and `text` columns.

    Words are runs of letters and digits, compared case-insensitively. By default, 11 of 13 aligned words must match;
    positions outside either text count as mismatches. Items with fewer words than the match threshold must appear in
    full, and items shorter than every mask are ignored as too common.

    Adds `contaminated`, the sorted `item_ids`, and `overlaps` (the maximal matching word spans). Null or empty text on
    either side never matches. Duplicate items count once, and items with a null ID flag a document but are omitted from
    `item_ids`. Text is never truncated. An empty benchmark flags nothing, and empty input produces empty output.
    See `llm.documents` for how other edge cases and extra columns are handled.
    """
    result_cols = {
        "contaminated": F.col("found").isNotNull(),
        "item_ids": F.sort_array(F.coalesce("item_ids", F.array())),
        "overlaps": spans.merge_spans(F.col("found")),
    }
    return unpack_rows(
        join_document_results(
            documents, _find_overlaps(documents, benchmark, family)
        ).withColumns(result_cols),
        list(result_cols),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the documents that `find_contamination` would flag and return the rest unchanged."""
    return unpack_rows(
        join_document_results(
            documents, _find_overlaps(documents, benchmark, family)
        ).where("found IS NULL"),
        [],
    )


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily
) -> DataFrame:
    """Return the matching `item_ids` and spans (`found`) for each document with a verified overlap."""
    texts = select_keyed_texts(documents)
    with working_tables(documents.sparkSession, "decontamination") as materialize:
        seed_index = materialize(_build_seed_index(benchmark, family))
        seeds = _explode_seeds(texts, family).select(
            *DOCUMENT_KEY_COLUMNS, "position", "seed"
        )
        hits = balanced_join(
            seeds,
            materialize(seed_index.select("seed").distinct()),
            ["seed"],
            left_id=[*DOCUMENT_KEY_COLUMNS, "position"],
        )
        hits_by_doc = materialize(
            hits.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
                F.collect_set(F.struct("position", "seed")).alias("hits")
            )
        )

        def add_context(words: Column) -> Column:
            return F.transform(
                "hits",
                lambda hit: hit.withField(
                    "ours", _seed_context(words, hit["position"], family)
                ),
            )

        candidate_docs = balanced_join(
            texts, hits_by_doc, DOCUMENT_KEY_COLUMNS, left_id=DOCUMENT_KEY_COLUMNS
        )
        candidate_hits = materialize(
            candidate_docs.select(
                *DOCUMENT_KEY_COLUMNS, F.inline(bind_once(_word_hashes(), add_context))
            )
        )
        candidate_pairs = salted_join(
            candidate_hits,
            seed_index,
            ["seed"],
            left_id=[*DOCUMENT_KEY_COLUMNS, "position"],
            right_id=["item_id", "theirs"],
        )
        verified = candidate_pairs.withColumn(
            "span", evaluate_once(_verified_span(family))
        ).where("span IS NOT NULL")
        overlaps = verified.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("item_id"), F.collect_set("span")
        )
        return stored(
            overlaps.toDF(*DOCUMENT_KEY_COLUMNS, "item_ids", "found"), "contamination"
        )


def _word_hashes() -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _explode_seeds(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """Return one row with a `seed` hash for each `position` and each mask that fits at that position."""
    tokenized = texts.withColumn("words", evaluate_once(_word_hashes())).drop("text")
    last_pos = F.size("words") - family.shortest
    positions = tokenized.withColumn(
        "position", F.explode(F.when(last_pos >= 0, F.sequence(F.lit(0), last_pos)))
    )

    def hash_seed(mask_id: int, mask: str) -> Column:
        seed_words = (
            F.get("words", F.col("position") + offset) for offset in _mask_offsets(mask)
        )
        return F.when(
            F.col("position") + len(mask) <= F.size("words"),
            F.xxhash64(F.lit(mask_id), *seed_words),
        )

    seeds = F.array(
        *(hash_seed(mask_id, mask) for mask_id, mask in enumerate(family.masks))
    )
    return positions.withColumn("seed", F.explode(seeds)).where(
        F.col("seed").isNotNull()
    )


def _seed_context(words: Column, position: Column, family: SeedFamily) -> Column:
    """Return the words that any window containing the seed can cover, with nulls for out-of-range positions."""
    return F.transform(
        F.sequence(position - family.lead, position + family.window - 1),
        lambda i: F.get(words, i),
    )


def _build_seed_index(benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    """Index every benchmark item's seeds with their context words (`theirs`) and match threshold (`needed`)."""
    seeds = _explode_seeds(benchmark.select("item_id", "text"), family)
    context = _seed_context(F.col("words"), F.col("position"), family).alias("theirs")
    min_matches = F.least(
        F.size("words"), F.lit(family.window - family.substitutions)
    ).alias("needed")
    return seeds.select("seed", "item_id", context, min_matches).distinct()


def _verified_span(family: SeedFamily) -> Column:
    """Return the span from first to last match across a hit's windows that meet the threshold, or null if none do."""

    def build_span(matches: Column) -> Column:
        extra_matches = F.col("needed") - 1
        starts = F.filter(
            matches,
            lambda offset, i: F.get(matches, i + extra_matches) - offset
            < family.window,
        )
        ends = F.filter(
            matches,
            lambda offset, i: offset - F.get(matches, i - extra_matches)
            < family.window,
        )
        base_pos = F.col("position") - family.lead
        return F.when(
            F.size(starts) > 0,
            spans.span(
                base_pos + F.array_min(starts), base_pos + F.array_max(ends) + 1
            ),
        )

    offsets = F.sequence(F.lit(0), F.lit(family.lead + family.window - 1))
    return bind_once(
        F.filter(
            offsets, lambda offset: F.get("ours", offset) == F.get("theirs", offset)
        ),
        build_span,
    )
