"""Test that approximate aggregates and the audit sample match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest

from tests.support.compare import run_sql, to_normalized_tuples
from tests.support.rows import documents, order, unit
from tillhouse.analytics import queries
from tillhouse.analytics.estimates import (
    HEAVY_HITTER_COLUMNS,
    QUANTILES,
    estimate_amount_quantiles,
)
from tillhouse.lake.silver import to_silver
from tillhouse.plain_sql import build_statement


@pytest.fixture(params=["large", "awkward"])
def tables(request, data_root, awkward_dir):
    """Return the path to a dataset large enough to make the sketches inexact, or to a small edge-case dataset."""
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_dir


def select(data_dir, columns, relation="silver", where="true"):
    return to_normalized_tuples(
        run_sql(
            data_dir,
            f"SELECT {columns} FROM ({build_statement(relation)}) WHERE {where}",
        )
    )


def assert_close(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(3, 0.05 * count)
        for key, count in exact_counts.items()
    )


def select_dated_payers(data_dir):
    return select(
        data_dir,
        "created_at::DATE, country_code, payer_id",
        where="payer_id <> '' AND created_at NOT NULL",
    )


def test_distinct_payers(spark, tables):
    group_payer_pairs = set()
    for day, country, payer_id in select_dated_payers(tables):
        month = day.replace(day=1)
        groups = [
            ("month_country", month, country),
            ("month", month, None),
            ("all", None, None),
        ]
        group_payer_pairs |= {(group, payer_id) for group in groups}
    estimates = {
        row[:3]: row[3]
        for row in to_normalized_tuples(queries.approx_distinct_payers(spark, tables))
    }
    assert_close(estimates, Counter(group for group, _ in group_payer_pairs))


def test_rolling_payers(spark, tables):
    payers_by_day, window_sizes = {}, (1, 7, 30)
    for day, _, payer_id in select_dated_payers(tables):
        payers_by_day.setdefault(day, set()).add(payer_id)
    exact_counts = {
        (day, size): len(
            set().union(
                *[
                    ids
                    for order_day, ids in payers_by_day.items()
                    if 0 <= (day - order_day).days < size
                ]
            )
        )
        for day in payers_by_day
        for size in window_sizes
    }
    rows = to_normalized_tuples(queries.approx_rolling_payers(spark, tables))
    assert_close(
        {
            (day, size): count
            for day, *counts in rows
            for size, count in zip(window_sizes, counts)
        },
        exact_counts,
    )


def test_amount_quantiles(spark, tables):
    amounts_by_group = {}
    for *group, amount in sorted(
        select(tables, "product_category, currency, total_amount"),
        key=lambda row: row[2],
    ):
        amounts_by_group.setdefault(tuple(group), []).append(amount)
    rows = to_normalized_tuples(queries.approx_amount_quantiles(spark, tables))
    assert {row[:2]: row[2] for row in rows} == {
        group: len(values) for group, values in amounts_by_group.items()
    }
    for row in rows:
        values, tolerance = amounts_by_group[row[:2]], 0.002 * row[2] + 1
        for quantile, value in zip(QUANTILES.values(), row[3:]):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("outlier", ["1234567890123456.78", "9999999999999999.99"])
def test_quantiles_preserve_precision_of_extreme_amounts(spark, outlier):
    silver_df = to_silver(
        documents(spark, order(purchase_units=[unit("5"), unit("5"), unit(outlier)]))
    )
    assert to_normalized_tuples(
        estimate_amount_quantiles(silver_df).select("p50", "p99")
    ) == [(5, Decimal(outlier))]


def test_high_precision_quantile_below_group_max_is_an_input_value(spark):
    amounts = ["1234567890123456.78", "1234567890123456.78", "2234567890123456.79"]
    silver_df = to_silver(
        documents(spark, order(purchase_units=list(map(unit, amounts))))
    )
    assert to_normalized_tuples(
        estimate_amount_quantiles(silver_df).select("p50", "p99")
    ) == [(Decimal(amounts[0]), Decimal(amounts[2]))]


def test_heavy_hitters(spark, tables):
    rows = select(tables, ", ".join(HEAVY_HITTER_COLUMNS))
    exact_counts = Counter(
        key for row in rows for key in zip(HEAVY_HITTER_COLUMNS, row) if key[1]
    )
    estimates = {
        row[:2]: row[2]
        for row in to_normalized_tuples(queries.approx_heavy_keys(spark, tables))
    }
    assert (
        estimates.keys()
        >= {key for key, count in exact_counts.items() if count >= 0.005 * len(rows)}
        != set()
    )
    assert all(exact_counts[key] >= 0.004 * len(rows) for key in estimates)
    assert all(
        abs(count - exact_counts[key]) <= 0.001 * len(rows)
        for key, count in estimates.items()
    )


def test_audit_sample(spark, tables):
    strata = {}
    for _, order_id, *stratum in sorted(
        select(tables, "doc_no, id, status, currency", "current_orders")
    ):
        strata.setdefault(tuple(stratum), []).append(order_id)
    sample = to_normalized_tuples(queries.stratified_audit_sample(spark, tables))
    for stratum, order_ids in strata.items():
        sampled_ids = {
            row[0] for row in sample if row[1:] == (*stratum, len(order_ids))
        }
        assert sampled_ids <= set(order_ids) and len(sampled_ids) == math.ceil(
            len(order_ids) / 100
        )
        assert abs(
            len(sampled_ids & set(order_ids[: len(order_ids) // 2]))
            - len(sampled_ids) / 2
        ) <= 2.5 * math.sqrt(len(sampled_ids))
    assert len(sample) == sum(
        math.ceil(len(order_ids) / 100) for order_ids in strata.values()
    )
