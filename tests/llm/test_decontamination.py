"""Test decontamination against a brute-force reference that checks every alignment of every benchmark item."""

from collections import defaultdict
from itertools import combinations

import pytest
import regex

from tests.llm.corpora import (
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_input_rows,
    table,
    generate_repetitive_documents,
)
from tests.support.compare import assert_rows_equal
from tillhouse.llm import queries
from tillhouse.llm.decontamination import SeedFamily, find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document's id with the sorted ids of the benchmark items it overlaps."""

    def tokenize(text: str | None) -> list[str]:
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    inverted_index = defaultdict(list)
    for item_id, text in items:
        for item_pos, word in enumerate(words := tokenize(text)):
            if len(words) >= 8:
                inverted_index[word].append((item_id, min(len(words), 11), item_pos))

    def find_overlapping_items(text: str | None) -> set:
        matches_by_alignment = defaultdict(list)
        for doc_pos, word in enumerate(tokenize(text)):
            for item_id, min_matches, item_pos in inverted_index[word]:
                matches_by_alignment[item_id, min_matches, doc_pos - item_pos].append(
                    doc_pos
                )
        return {
            item_id
            for (item_id, min_matches, _), positions in matches_by_alignment.items()
            if any(
                last - first < 13
                for first, last in zip(positions, positions[min_matches - 1 :])
            )
        }

    return [
        (doc_id, tuple(sorted(find_overlapping_items(text)))) for doc_id, text in rows
    ]


def run_find_contamination(spark, rows, items):
    return find_contamination(
        create_corpus_df(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item_words = generate_text(1, 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    texts = [
        " ".join(
            "other" if pos in positions else word for pos, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    result_df = run_find_contamination(
        spark, enumerate(texts), [(1, " ".join(item_words))]
    ).select("doc_id", "contaminated")
    assert_rows_equal(
        result_df,
        [
            (doc_id, len(positions) == 2)
            for doc_id, positions in enumerate(substitutions)
        ],
    )


def test_shuffle_joins_match_brute_force_on_repetitive_texts(spark, as_if_large):
    rows = generate_repetitive_documents(1, "abc")
    items = generate_repetitive_documents(2, "abc", count=12)
    assert_rows_equal(
        run_find_contamination(spark, rows, items).select("doc_id", "item_ids"),
        brute_force_overlaps(rows, items),
    )


def test_edge_case_rows_and_benchmark_items(spark):
    short_text = "one two three four five six seven eight"
    long_text_suffix = " ".join(generate_text(2, 30_000).split()[-20:])
    items = [
        (1, long_text_suffix),
        (1, long_text_suffix),
        (2, None),
        (3, ""),
        (4, "Two words"),
        (5, short_text),
        (None, generate_text(5, 30)),
    ]
    rows = [
        *edge_case_documents(),
        (20, f"So: {short_text.upper().replace(' ', ', ')}!"),
        (21, short_text.replace("five", "5")),
    ]
    result_df = run_find_contamination(spark, rows, items).select(
        "doc_id", "contaminated", "item_ids", "overlaps.start", "overlaps.end"
    )
    expected_overlaps = {
        5: ((1,), (29_980,), (30_000,)),
        7: ((), (0,), (30,)),
        8: ((), (0,), (30,)),
        20: ((5,), (1,), (9,)),
    }
    assert_rows_equal(
        result_df,
        [
            (
                doc_id,
                doc_id in expected_overlaps,
                *expected_overlaps.get(doc_id, ((), (), ())),
            )
            for doc_id, _ in rows
        ],
    )


def test_empty_tables(spark):
    assert_rows_equal(
        run_find_contamination(spark, [], [(1, generate_text(1, 20))]), []
    )
    assert_rows_equal(
        run_find_contamination(spark, [(1, generate_text(1, 20))], []).select(
            "doc_id", "contaminated"
        ),
        [(1, False)],
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedFamily(masks=("1111111",))


def test_query_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    rows = read_input_rows(sf_dir, "documents", "doc_id", "text")
    items = read_input_rows(sf_dir, "benchmark", "item_id", "text")
    expected = [
        (doc_id, bool(item_ids), ",".join(map(str, item_ids)))
        for doc_id, item_ids in brute_force_overlaps(rows, items)
    ]
    assert any(contaminated for _, contaminated, _ in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, sf_dir).select(
            "doc_id", "contaminated", "items"
        ),
        expected,
    )
