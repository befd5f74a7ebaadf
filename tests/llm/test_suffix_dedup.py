"""Test suffix-array deduplication against a reference that tracks previously seen windows in a set."""

from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    distinct_sorted_by_id,
    edge_case_documents,
    generate_text,
    read_input_rows,
    generate_repetitive_documents,
)
from tests.support.compare import assert_rows_equal
from tillhouse.llm import queries
from tillhouse.llm.burrows_wheeler import (
    compute_lcp_array,
    has_earlier_occurrence,
    build_suffix_array,
)
from tillhouse.llm.suffix_dedup import remove_repeated_bytes


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    """Return the document ID, number of removed spans and retained bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in distinct_sorted_by_id(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, flag in zip(data, removal_mask) if not flag
        )
        results[doc_id, text] = (
            doc_id,
            sum(flag for flag, _ in groupby(removal_mask)),
            retained_bytes,
        )
    return [results[row] for row in rows]


def run_dedup(spark, rows, **options):
    return remove_repeated_bytes(create_corpus_df(spark, rows), **options).selectExpr(
        "doc_id", "size(removed)", "kept"
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=80),
    st.integers(1, 30),
)
def test_lcp_array_matches_sorted_rotations(values, threshold):
    symbols = np.array(values, np.uint16)
    rotations = [
        (values * (threshold + 1))[start : start + threshold]
        for start in range(len(values))
    ]
    sorted_rotations = sorted(rotations)
    expected = [0] + [
        len(commonprefix(pair)) for pair in zip(sorted_rotations, sorted_rotations[1:])
    ]
    assert (
        compute_lcp_array(
            symbols, build_suffix_array(symbols, threshold), threshold
        ).tolist()
        == expected
    )
    assert has_earlier_occurrence(symbols, threshold).tolist() == [
        rotation in rotations[:i] for i, rotation in enumerate(rotations)
    ]


def test_edge_cases(spark):
    assert_rows_equal(
        run_dedup(spark, edge_case_documents()),
        brute_force_dedup(edge_case_documents(), 100),
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = generate_text(1, 60).encode("ascii", "ignore").decode()[:200]
    rows = [
        (1, text[:100]),
        (2, text[100:]),
        (3, f"({text[:99]})"),
        (4, f"<{text[:100]}>"),
        (5, text[50:150]),
    ]
    expected = [
        (doc_id, 1, b"<>") if doc_id == 4 else (doc_id, 0, doc_text.encode())
        for doc_id, doc_text in rows
    ]
    assert_rows_equal(run_dedup(spark, rows), expected)


def test_finds_all_duplicates_when_shards_are_split(spark):
    rows = generate_repetitive_documents(1, "ab") + [
        (2000 + i, f"{i} the same old line {i % 7}") for i in range(200)
    ]
    assert_rows_equal(
        run_dedup(spark, rows, min_length=19, shard_bytes=1500),
        brute_force_dedup(rows, 19),
    )


def test_empty_input(spark):
    assert_rows_equal(run_dedup(spark, []), [])


def test_rejects_invalid_min_length(spark):
    with pytest.raises(ValueError, match="min_length"):
        run_dedup(spark, [], min_length=0)


def test_query_matches_reference(spark, data_dir):
    rows = read_input_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            span_count,
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, span_count, retained_bytes) in zip(
            rows, brute_force_dedup(rows, 100)
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, data_dir), expected)
