"""Test the generic operators against brute-force results, with hot keys split across multiple tasks."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations, groupby, islice

import pytest
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_rows_equal,
    max_task_row_share,
    to_normalized_tuples,
)
from tillhouse.operators import itemsets, joins
from tillhouse.operators.components import connected_components
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.operators.periods import collapse_into_periods
from tillhouse.operators.ranks import (
    lower_median,
    rank_descending,
    compute_value_positions,
)
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.timeline import Timeline, after, before, overall

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def events():
    """Return (key, time, unique number, value) rows with two hot keys, one of them null, and many tied times."""
    rng = random.Random(3)
    keys = ["hot"] * 12 + [None] * 8 + list("abcdefghij")
    return [
        (rng.choice(keys), rng.randrange(4), number, rng.choice([None, 1, 1, 2, 5]))
        for number in range(400)
    ]


def create_events_df(spark, events):
    return spark.createDataFrame(events, "key string, time int, number int, value int")


def sorted_events_by_key(events):
    """Return a sorted list of events for each key."""
    return [
        sorted(event for event in events if event[0] == key)
        for key in {event[0] for event in events}
    ]


def test_latest_per_key_ranks_null_lowest_and_aggregates_all_rows(spark):
    events_df = create_events_df(
        spark, [("a", None, 9, 7), ("a", 1, 1, None), ("b", None, 2, 8)]
    )
    latest_df = get_latest_per_key(
        events_df, ["key"], ["time", "number"], rows=F.count("*")
    )
    assert_rows_equal(latest_df, [("a", 1, 1, None, 2), ("b", None, 2, 8, 1)])


def test_timeline_scans_match_brute_force(spark, events):
    timeline = Timeline.of(create_events_df(spark, events), ["key"], ["time", "number"])
    value_col = F.col("value")
    assert timeline.split_key_hashes
    scans = {
        f"{frame.__name__}_{aggregate}": frame(aggregate, value_col)
        for frame in (before, after, overall)
        for aggregate in ("sum", "min", "max")
    }
    expected = []
    for group in sorted_events_by_key(events):
        for i, event in enumerate(group):
            for frame_rows in (group[:i], group[i + 1 :], group):
                values = [row[3] for row in frame_rows if row[3] is not None]
                event += (
                    sum(values),
                    min(values, default=None),
                    max(values, default=None),
                )
            expected.append(event)
    assert_rows_equal(timeline.scan(**scans).rows, expected)


def test_timeline_splits_hot_key_with_identical_timestamps(spark):
    skewed_df = spark.range(8000).select(
        F.lit("hot").alias("key"), F.lit(0).alias("time"), "id"
    )
    numbered_df = (
        Timeline.of(skewed_df, ["key"], ["time", "id"])
        .scan(position=before("sum", F.lit(1)))
        .rows
    )
    assert max_task_row_share(numbered_df.where("position = id")) < 0.2
    assert numbered_df.where("position = id").count() == 8000


def test_periods_collapse_consecutive_equal_values(spark, events):
    expected = []
    for group in sorted_events_by_key(events):
        runs = [list(run) for _, run in groupby(group, lambda event: event[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (run[0][0], i + 1, run[0][3], run[0][1], end_times[i], len(run))
            for i, run in enumerate(runs)
        ]
    assert_rows_equal(
        collapse_into_periods(
            create_events_df(spark, events), ["key"], "time", "number", ["value"]
        ).drop("successor"),
        expected,
    )


def test_tied_values_share_rank_across_slices(spark, events):
    expected = [
        (
            *event,
            1 + sum(other[1] > event[1] for other in group),
            sum(other[1] for other in group),
        )
        for group in sorted_events_by_key(events)
        for event in group
    ]
    assert_rows_equal(
        rank_descending(create_events_df(spark, events), ["key"], "time", "number"),
        expected,
    )


def test_lower_median_is_exact(spark, events):
    medians_df = (
        compute_value_positions(create_events_df(spark, events), ["key"], "number")
        .groupBy("key")
        .agg(lower_median("number"))
    )
    assert_rows_equal(
        medians_df,
        [
            (group[0][0], statistics.median_low(row[2] for row in group))
            for group in sorted_events_by_key(events)
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_balanced_join_matches_standard_join(
    spark, events, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    left_df = create_events_df(spark, events)
    right_df = create_events_df(spark, events[:60]).select(
        "key", F.col("number").alias("other")
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), (None, 3), ("unused", 4)], "key string, other int"
    )
    many_to_many_df = joins.balanced_join(
        left_df, right_df, ["key"], left_id=["number"], right_id=["other"]
    )
    assert_rows_equal(many_to_many_df, left_df.join(right_df, "key"))
    assert_rows_equal(
        joins.balanced_join(left_df, lookup_df, ["key"], "left", left_id=["number"]),
        left_df.join(lookup_df, "key", "left"),
    )


def test_balanced_join_splits_hot_key_across_tasks(spark):
    left_df = spark.range(8000).withColumn("key", F.col("id") * 0)
    right_df = spark.range(5).toDF("key")
    assert (
        max_task_row_share(
            joins.balanced_join(left_df, right_df, ["key"], left_id=["id"])
        )
        < 0.25
    )


def test_fits_broadcast_uses_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(100))
    assert not joins.fits_broadcast(
        spark.range(1).select(F.array(F.repeat(F.lit("x"), 20_000)).alias("texts"))
    )


def test_group_aggregate_matches_window_aggregate(spark, events):
    totals_df = joins.with_group_aggregate(
        create_events_df(spark, events),
        ["key"],
        "n",
        "sum",
        F.lit(1),
        row_id=["number"],
    )
    assert_rows_equal(
        totals_df,
        [
            (*event, len(group))
            for group in sorted_events_by_key(events)
            for event in group
            if event[0]
        ],
    )


def test_repeat_rows_distributes_copies_across_tasks(spark):
    repeated_df = joins.repeat_rows(
        spark.createDataFrame([("hot", 1003), (None, 1)], "key string, copies long"),
        "copies",
    )
    assert Counter(to_normalized_tuples(repeated_df)) == {("hot",): 1003, (None,): 1}
    assert max_task_row_share(repeated_df) < 0.25


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    cycle = nodes[600:698]
    pair = nodes[698:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [tuple(pair), tuple(reversed(pair)), (-1, -1)]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle, pair)
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


def test_connected_components_matches_brute_force_on_sparse_random_graph(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(600), rng.randrange(600)) for _ in range(330)]
    component_by_node = {node: {node} for node in range(600)}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


@pytest.mark.parametrize("giant_size", [0, 4, 200])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, giant_size):
    monkeypatch.setattr(itemsets, "GIANT_SIZE", giant_size)
    rng = random.Random(9)
    baskets = [
        (basket_id, rng.sample("abcdefghijk", rng.randint(1, 7)), rng.randint(1, 3))
        for basket_id in range(60)
    ]
    baskets += [
        (basket_id, rng.sample("jkstuvwxyz", 6), 1) for basket_id in range(60, 120)
    ]
    baskets_df = spark.createDataFrame(
        baskets, "basket_id long, items array<string>, weight long"
    )
    for size, itemsets_df in enumerate(
        islice(itemsets.mine_frequent_itemsets(baskets_df, 7), 4), 1
    ):
        support_counts = Counter(
            subset
            for _, items, weight in baskets
            for subset in list(combinations(sorted(items), size)) * weight
        )
        expected = [
            (subset, support)
            for subset, support in support_counts.items()
            if support >= 7
        ]
        assert expected
        assert_rows_equal(itemsets_df, expected)


def test_oversized_basket_is_counted_without_enumerating_pairs(spark):
    small_df = spark.range(0, 100_000, 2).select(
        "id", F.array("id", F.col("id") + 1), F.lit(1)
    )
    oversized_df = spark.range(-1, 0).select(
        "id", F.sequence(F.col("id") + 1, F.lit(99_999)), F.lit(1)
    )
    _, pairs_df = islice(
        itemsets.mine_frequent_itemsets(
            small_df.union(oversized_df).toDF("basket_id", "items", "weight"), 2
        ),
        2,
    )
    assert_rows_equal(pairs_df.groupBy("support").count(), [(2, 50_000)])


def test_many_weighted_oversized_baskets_are_counted_without_enumerating_pairs(spark):
    first_item = F.col("id") * 8000
    small_df = spark.range(70).select(
        F.col("id") + 70, F.array(first_item, first_item + 1), F.lit(1)
    )
    oversized_df = spark.range(70).select(
        "id", F.sequence(first_item, first_item + 7999), F.lit(2)
    )
    baskets_df = (
        small_df.union(oversized_df).toDF("basket_id", "items", "weight").coalesce(1)
    )
    _, pairs_df = islice(itemsets.mine_frequent_itemsets(baskets_df, 3), 2)
    assert_rows_equal(pairs_df.groupBy("support").count(), [(3, 70)])


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark):
    df = spark.range(30_101).select(
        "id", F.when(F.col("id") >= 101, "big").when(F.col("id") == 0, "one").alias("s")
    )
    sample = to_normalized_tuples(stratified_sample(df, ["s"], "id", 100, seed=42))
    assert Counter(row[1:] for row in sample) == {
        ("big", 30_000): 300,
        (None, 100): 1,
        ("one", 1): 1,
    }
    assert abs(sum(101 <= row[0] < 15_101 for row in sample) - 150) <= 2.5 * math.sqrt(
        300
    )
    assert_rows_equal(
        stratified_sample(
            df.orderBy(F.desc("id")).repartition(3), ["s"], "id", 100, seed=42
        ),
        sample,
    )
    assert set(
        to_normalized_tuples(stratified_sample(df, ["s"], "id", 100, seed=43))
    ) != set(sample)
