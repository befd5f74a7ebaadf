"""Test SimHash clustering against a pairwise comparison of fingerprints computed in Python."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    edge_case_documents,
    generate_text,
    read_input_rows,
    table,
)
from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tillhouse.llm import queries, simhash
from tillhouse.sources.scratch import working_tables


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return component_by_node


def near_duplicate_components(fingerprints: set[int]) -> dict:
    return components(
        fingerprints,
        (
            (src, dst)
            for src in fingerprints
            for dst in fingerprints
            if (src ^ dst).bit_count() <= 3
        ),
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = near_duplicate_components({value for _, value in fingerprints})

    def get_min_doc_id(value: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in clusters[value] and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, f"{value:016x}", get_min_doc_id(value))
        for doc_id, value in fingerprints
    ]


def test_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        (20, "two WORDS"),
        (21, generate_text(2, 29_990)),
        (None, "all alone"),
    ]
    groups_df = simhash.find_near_duplicate_groups(create_corpus_df(spark, rows))
    assert_rows_equal(
        groups_df.selectExpr("doc_id", "printf('%016x', fingerprint)", "component_id"),
        brute_force_clusters(rows),
    )


@pytest.mark.parametrize("segments", [2, 4])
def test_tiled_search_matches_brute_force_components(spark, monkeypatch, segments):
    monkeypatch.setattr(simhash, "_TILE_SIZE", 4)
    rng = random.Random(segments)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        bits = rng.sample(range(rng.choice([16, 64])), rng.randint(2, 5))
        fingerprints.append(rng.choice(fingerprints) ^ sum(1 << bit for bit in bits))
    signed_df = table(
        spark,
        "fingerprint long",
        {(value - (value >> 63 << 64),) for value in fingerprints},
    )
    with working_tables(spark, "test") as store:
        signed_edges = to_normalized_tuples(
            simhash.find_hamming_edges(signed_df, 3, segments, store)
        )
        edges = [(src % 2**64, dst % 2**64) for src, dst in signed_edges]
    assert components(fingerprints, edges) == near_duplicate_components(
        set(fingerprints)
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (3, "a b c"),
        (2, "A  B c"),
        (2, "A  B c"),
        (None, "a b c"),
        (None, "x y"),
        (5, None),
        (6, ""),
    ]
    deduplicated_df = simhash.drop_near_duplicates(create_corpus_df(spark, rows))
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A  B c"), (None, "x y"), (5, None)],
    )


def test_empty_input(spark):
    assert_rows_equal(
        simhash.find_near_duplicate_groups(create_corpus_df(spark, [])), []
    )


def test_query_matches_reference(spark, data_dir):
    expected = brute_force_clusters(
        read_input_rows(data_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)


def test_counts_all_shingles_of_long_text_without_counter_overflow(spark):
    rows = [
        (1, "a b c"),
        (2, "A " * 70_000 + "b " * 70_100),
        (3, "b b b"),
        (4, "B b b"),
    ]
    groups_df = simhash.find_near_duplicate_groups(
        create_corpus_df(spark, rows)
    ).select("doc_id", "component_id")
    assert_rows_equal(groups_df, [(1, 1), (2, 2), (3, 2), (4, 2)])


def test_single_shingle_matches_spark_xxhash64_with_ascii_only_normalization(spark):
    cases = [
        (1, " ÉA\tB\u00a0C\x1cD\vE\n", "Éa b\u00a0c\x1cd e"),
        (2, "X\r\n😀", "x 😀"),
        (3, "İ" * 99, "İ" * 99),
    ]
    groups_df = simhash.find_near_duplicate_groups(
        table(spark, "doc_id long, text string, shingle string", cases)
    )
    assert_rows_equal(
        groups_df.select(F.col("fingerprint") == F.xxhash64("shingle")), [(True,)] * 3
    )
