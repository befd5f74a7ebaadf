"""Tests for the serving tables, reporting tables and dashboard metrics."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tests.support.rows import documents, order, payer, unit, utc
from tillhouse.lake.gold import COUNTRY_SUMMARY, rebuild_gold
from tillhouse.lake.silver import to_silver
from tillhouse.reporting import dashboard
from tillhouse.reporting.serving import TableLoadResult, refresh_serving
from tillhouse.reporting.transactions import (
    ReportingTables,
    build_daily_report,
    method_volumes,
    get_valid_transactions,
)
from tillhouse.sources.databases import create_scratch_database


def test_serving_refresh_quarantines_oversized_keys_and_preserves_tables_without_input(
    spark, tmp_path
):
    database = create_scratch_database(spark, str(tmp_path / "serving"))
    quarantine_path = str(tmp_path / "aside")
    rebuild_gold(to_silver(documents(spark, order())), str(tmp_path / "first"))
    refresh_serving(spark, str(tmp_path / "first"), database, quarantine_path)

    second_batch_df = documents(
        spark,
        *[
            order(payer=payer(country=code))
            for code in ("🎁" * 10, "US" + " " * 9, None)
        ],
    )
    rebuild_gold(
        to_silver(second_batch_df), str(tmp_path / "second"), [COUNTRY_SUMMARY]
    )
    (tmp_path / "second/daily_revenue").mkdir()
    load_results = refresh_serving(
        spark, str(tmp_path / "second"), database, quarantine_path
    )

    assert [result.replaced for result in load_results] == [False, False, False, True]
    assert load_results[-1] == TableLoadResult(
        "country_summary", True, rows_loaded=2, rows_set_aside=1
    )
    assert_rows_equal(
        database.read("country_summary").select("country_code"), [("🎁" * 10,), (None,)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{quarantine_path}/country_summary").select("country_code"),
        [("US" + " " * 9,)],
    )
    assert_rows_equal(database.read("daily_revenue").select("total_orders"), [(1,)])


def test_reporting_tables_record_load_time_and_reject_orders_without_fallback_to_older_versions(
    spark, tmp_path
):
    bronze_df = documents(
        spark, order("A"), order("B"), order("B", created="junk", purchase_units=[])
    )
    for _ in range(2):
        ReportingTables(str(tmp_path), load_time=utc(2025, 1, 1)).load_all(bronze_df)
    for table in (
        "transactions_gold",
        "transactions_rejected",
        "daily_revenue_report",
        "payment_method_summary",
    ):
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / table)).select("created_at"),
            [(utc(2025, 1, 1),)],
        )
    rejected_df = spark.read.parquet(str(tmp_path / "transactions_rejected"))
    assert_rows_equal(
        rejected_df.select("transaction_id", "violations.column_name"),
        [("B", ("transaction_date", "amount"))],
    )


@pytest.mark.parametrize(
    ("as_of", "first_day"), [(utc(2025, 1, 1), 2), (utc(2025, 1, 1, 0, 0, 1), 3)]
)
def test_revenue_trend_starts_at_first_midnight_in_window_and_has_no_upper_bound(
    spark, as_of, first_day
):
    days = [date(2031, 1, 1), date(2024, 12, 3), date(2024, 12, 2), date(2024, 12, 1)]
    report_df = build_daily_report(
        get_valid_transactions(
            documents(spark, *[order(str(day), created=str(day)) for day in days])
        )
    )
    expected = sorted(day for day in days if day >= date(2024, 12, first_day))
    assert [
        row[0]
        for row in to_normalized_tuples(dashboard.revenue_trend(report_df, as_of))
    ] == expected


def test_payment_methods_are_sorted_by_volume_then_name(spark):
    volumes = {"b": "5", "a": "5", "": "9", None: "99"}
    orders = [
        order(f"by {method}", purchase_units=[unit(amount, method=method)])
        for method, amount in volumes.items()
    ]
    ranked_df = dashboard.rank_methods_by_volume(
        method_volumes(get_valid_transactions(documents(spark, *orders)))
    )
    assert [row[0] for row in to_normalized_tuples(ranked_df)] == ["", "a", "b"]


def test_zero_revenue_yields_ranks_and_top_category_with_null_shares(spark):
    units = [unit(category=category) for category in ("b", "a", None)]
    silver_df = to_silver(
        documents(spark, order(status="CREATED", purchase_units=units))
    )
    assert to_normalized_tuples(dashboard.headline_kpis(silver_df)) == [
        (0, 3, Decimal(10), "a", None)
    ]
    assert_rows_equal(
        dashboard.category_share(silver_df),
        [(category, 0, None, 1) for category in ("b", "a", None)],
    )


def test_top_countries_breaks_ties_by_code_with_nulls_first(spark):
    silver_df = to_silver(
        documents(
            spark, *[order(payer=payer(country=code)) for code in ("US", "DE", None)]
        )
    )
    assert [
        row[:2] for row in to_normalized_tuples(dashboard.top_countries(silver_df, 2))
    ] == [(1, None), (2, "DE")]
