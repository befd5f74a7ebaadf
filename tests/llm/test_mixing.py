"""Test source mixing against a slot-by-slot simulation of earliest-deadline-first (EDF) scheduling."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    edge_case_documents,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, max_task_row_share
from tillhouse.llm import queries
from tillhouse.llm.mixing import mix_sources, compute_temperature_shares

SCHEMA = "doc_id long, text string, source string"


def create_documents_by_source(spark, **doc_counts):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return table(
        spark,
        SCHEMA,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
    )


def simulate_schedule(shares: dict, num_slots: int) -> list[tuple]:
    """Return the (source, block index, release time, deadline) scheduled in each slot."""
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(num_slots):
        windows = [
            (
                math.ceil((block_counts[source] + 1) / weight),
                source,
                math.floor(block_counts[source] / weight),
            )
            for source, weight in weights.items()
        ]
        deadline, source, release = min(
            window for window in windows if window[2] <= slot
        )
        schedule.append((source, block_counts[source], release, deadline))
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
    return schedule


def test_blocks_follow_edf_schedule_over_multiple_periods(spark):
    # Without release times, scheduling by deadline alone would put the highest-weight source several blocks ahead.
    shares = {"a": 23, "b": 1, "c": 1, "d": 1, "e": 1, "f": 4}
    docs_df = create_documents_by_source(
        spark, a=500, b=2, c=9, d=50, e=1, f=30, unweighted=5
    )
    mixed_rows = sorted(
        mix_sources(docs_df, shares, block_size=3, slots=100).collect(),
        key=lambda row: row.position,
    )

    assert [row.position for row in mixed_rows] == list(range(300))
    expected = [block for block in simulate_schedule(shares, 100) for _ in range(3)]
    assert [
        (row.source, row.block, row.release, row.deadline) for row in mixed_rows
    ] == expected
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == 300
    assert [row.epoch for row in mixed_rows if row.source == "b"] == [
        i // 2 for i in range(9)
    ]


def test_includes_all_edge_case_rows_by_default(spark):
    rows = [
        (doc_id, text, [None, "", "web", "web"][len(text or "") % 4])
        for doc_id, text in edge_case_documents()
    ]
    docs_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    mixed_df = mix_sources(docs_df, compute_temperature_shares(docs_df))
    assert_rows_equal(
        mixed_df.where("epoch = 0").select("doc_id", "text", "source"), rows
    )
    assert_rows_equal(mixed_df.select("position"), list(zip(range(mixed_df.count()))))


def test_skewed_source_is_distributed_across_tasks(spark, as_if_large):
    assert (
        max_task_row_share(
            mix_sources(
                create_documents_by_source(spark, hot=20_000, cold=200),
                {"hot": 100, "cold": 1},
            )
        )
        < 0.3
    )


def test_temperature_sampling_rebalances_sources(spark):
    assert compute_temperature_shares(
        create_documents_by_source(spark, a=900, b=100), exponent=0.5, resolution=100
    ) == {"a": 75, "b": 25}


def test_rejects_share_for_source_without_documents(spark):
    with pytest.raises(ValueError, match="needs a document"):
        mix_sources(create_documents_by_source(spark, a=3), {"a": 1, "b": 1})


def test_empty_input(spark):
    assert_rows_equal(
        mix_sources(
            create_documents_by_source(spark),
            compute_temperature_shares(create_documents_by_source(spark)),
        ),
        [],
    )


def test_query_keeps_all_documents_and_matches_target_weights_in_every_prefix(
    spark, data_dir
):
    mixed_rows = queries.source_mixture(spark, data_dir).collect()
    assert {(row.doc_id,) for row in mixed_rows} == set(
        read_input_rows(data_dir, "documents", "doc_id")
    )
    weights = {row.source: row.target_weight for row in mixed_rows}
    block_counts = Counter()
    for slot, source in sorted({(row.slot, row.source) for row in mixed_rows}):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
