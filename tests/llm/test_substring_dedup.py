"""Test substring deduplication against a reference that maps each window to the first document containing it."""

from hashlib import sha256

import pytest

from tests.llm.corpora import (
    create_corpus_df,
    distinct_sorted_by_id,
    edge_case_documents,
    generate_text,
    read_input_rows,
    generate_repetitive_documents,
)
from tests.support.compare import assert_rows_equal
from tillhouse.llm import queries, substring_dedup


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    """Return the document ID, original word count and deduplicated text for each row."""
    first_doc_by_window, results = {}, {}
    for doc_id, text in distinct_sorted_by_id(rows):
        words, removed_positions = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    b" ".join(words[start : start + window]), doc_id
                )
                != doc_id
            ):
                removed_positions.update(range(start, start + window))
        retained_bytes = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id, text] = doc_id, len(words), retained_bytes.decode()
    return [results[row] for row in rows]


def run_dedup(spark, rows, window=50):
    return substring_dedup.remove_repeated_words(
        create_corpus_df(spark, rows), window
    ).select("doc_id", "n_words", "kept")


def test_edge_cases(spark):
    assert_rows_equal(
        run_dedup(spark, edge_case_documents()),
        brute_force_dedup(edge_case_documents(), 50),
    )


@pytest.mark.parametrize(
    ("window", "letters"), [(9, "ab"), (6, "abcd"), (1, "abcdefghijklmnopqrstuvwxyz")]
)
def test_finds_duplicates_beyond_first_block_occurrence(spark, window, letters):
    rows = generate_repetitive_documents(window, letters)
    assert_rows_equal(run_dedup(spark, rows, window), brute_force_dedup(rows, window))


def test_match_extension_alone_finds_only_full_windows_at_every_alignment(
    spark, monkeypatch
):
    monkeypatch.setattr(
        substring_dedup, "_seen_earlier", lambda windows_df, store: windows_df.limit(0)
    )
    words = generate_text(1, 6000).split()
    excerpts = [
        (doc_id, words[101 * doc_id : 101 * doc_id + 49 + doc_id % 2])
        for doc_id in range(1, 51)
    ]
    rows = [
        (0, " ".join(words)),
        *(
            (doc_id, " ".join(["before", *excerpt, "after"]))
            for doc_id, excerpt in excerpts
        ),
    ]
    expected = [
        (doc_id, len(text.split()), "before after" if doc_id % 2 else text)
        for doc_id, text in rows
    ]
    assert_rows_equal(run_dedup(spark, rows), expected)


def test_empty_input(spark):
    assert_rows_equal(run_dedup(spark, []), [])


def test_query_matches_reference(spark, data_dir):
    expected = [
        (
            doc_id,
            word_count,
            word_count - len(retained_text.encode().split()),
            sha256(retained_text.encode()).hexdigest(),
        )
        for doc_id, word_count, retained_text in brute_force_dedup(
            read_input_rows(data_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert_rows_equal(queries.repeated_words(spark, data_dir), expected)
