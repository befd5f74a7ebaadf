"""Edge-case tests for queries, using small inputs and hand-calculated results. Malformed input is synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tests.support.rows import (
    order,
    payer,
    with_ingestion_metadata,
    unit,
    utc,
    write_tables,
)
from tillhouse.analytics import queries as analytics
from tillhouse.lake import queries as lake
from tillhouse.quality import queries as quality
from tillhouse.reporting import queries as reporting
from tillhouse.service import queries as service
from tillhouse.streaming import queries as streaming

MARCH, APRIL, MAY = (date(2024, month, 1) for month in (3, 4, 5))


@pytest.fixture
def given(spark, tmp_path):
    """Write orders and any other input tables, and return a function that runs a query on them."""

    def write_inputs(*orders, **tables):
        data_dir = write_tables(
            tmp_path, bronze_orders=with_ingestion_metadata(orders), **tables
        )
        return lambda query: query(spark, data_dir)

    return write_inputs


def make_order(order_id, created, *units, status="COMPLETED", who="P1", **fields):
    return order(
        order_id,
        status,
        created,
        purchase_units=list(units or [unit()]),
        payer=payer(who),
        **fields,
    )


def make_api_response(
    number, order_id, fetched_at=utc(2024, 3, 2), http_status=200, **body
):
    metadata = {
        "response_no": number,
        "order_id": order_id,
        "fetched_at": fetched_at,
        "http_status": http_status,
    }
    return metadata | {"body": json.dumps(order(order_id, **body))}


def test_raw_json_parsing_and_quality_checks(given):
    contents = [
        (
            "a.json",
            '[{"id": "lost"}, {"id": "lost"}, {"id": "moved"}, {"id": 7}, {"id": ""}]',
        ),
        (
            "a.json",
            '[{"id": 5, "status": null, "purchase_units": []}, 3, {"id": "x", "payer": "guest"}]',
        ),
        ("b.json", '{"id": "moved"}'),
        ("c.json", "[]"),
        ("d.json", ""),
        ("e.json", " "),
        ("f.json", '"é"'),
        ("g.JSON", "[{}]"),
    ]
    uploads = [
        {"path": path, "content": text, "uploaded_at": utc(2024, 3, 1)}
        for path, text in contents
    ]
    run = given(
        bronze_files=[
            upload | {"upload_no": number} for number, upload in enumerate(uploads)
        ]
    )
    assert_rows_equal(
        run(lake.bronze_json_scan).select(
            "path", "record_index", "is_usable", "id", "unit_count"
        ),
        [
            ("a.json", 0, True, "5", 0),
            ("a.json", 1, False, None, None),
            ("a.json", 2, False, None, None),
            ("b.json", 0, True, "moved", None),
        ],
    )
    assert_rows_equal(
        run(quality.dq_json_shape),
        [
            ("a.json", len(contents[1][1]), "array", 3, "PASS"),
            ("b.json", 15, "object", None, "FAIL"),
            ("c.json", 2, "array", 0, "PASS"),
            ("d.json", 0, "empty", None, "FAIL"),
            ("e.json", 1, "invalid", None, "FAIL"),
            ("f.json", 4, "scalar", None, "FAIL"),
        ],
    )
    missing_fields = [
        "payer",
        "id,status,purchase_units,payer",
        "status,purchase_units",
    ]
    assert_rows_equal(
        run(quality.dq_required_fields),
        [("a.json", *record) for record in enumerate(missing_fields)],
    )
    assert_rows_equal(run(quality.bronze_overwrite_losses), [("lost", 2, 0, "a.json")])


def test_layer_manifest_and_file_quality_checks(given):
    entries = [
        (1, "bronze", "t/a.json", False, 0, 1),
        (1, "bronze", "t/b.json", False, 7, 2),
        (1, "bronze", "t/c.parquet", False, 9, 3),
        (1, "silver", "s.parquet", False, 5, 4),
        (1, "gold", "payment_summary/p.parquet", False, 3, 5),
        (2, "bronze", "folder.json", True, 0, 6),
    ]
    columns = (
        "listing_id",
        "layer",
        "path",
        "is_directory",
        "content_length",
        "modified_at",
    )
    run = given(
        lake_listings=[
            dict(zip(columns, (*entry, utc(2024, 3, day)))) for *entry, day in entries
        ]
    )
    assert_rows_equal(
        run(quality.layer_manifest),
        [
            (1, "bronze", "t", 2, 7, 1, utc(2024, 3, 2)),
            (1, "silver", "", 1, 5, 0, utc(2024, 3, 4)),
            (1, "gold", "payment_summary", 1, 3, 0, utc(2024, 3, 5)),
        ],
    )
    assert_rows_equal(
        run(quality.dq_files),
        [
            (1, 2, 1, 1, 1, "daily_revenue,category_summary,country_summary", 4, True),
            (
                2,
                0,
                0,
                0,
                0,
                "daily_revenue,category_summary,payment_summary,country_summary",
                7,
                False,
            ),
        ],
    )


def test_reports_account_for_every_document_and_purchase_unit(given):
    run = given(
        order(
            "A",
            "CREATED",
            updated="2024-02-29",
            purchase_units=[unit("1"), unit("2", "EUR")],
        ),
        order("A"),
        order("A", created="2024-03-01T13:00:00+01:00"),
        order("B", purchase_units=[unit("-0.005", "usd"), unit("x"), None]),
        order("B", "gone", "2024-04-01", updated="2024-03-03", purchase_units=[]),
        order("", updated="junk", purchase_units=[unit("4")]),
        order(None),
    )
    cent = Decimal("0.01")
    assert_rows_equal(run(quality.layer_row_counts), [("run-1", 7, 1, 9, 1, 2, 6)])
    assert_rows_equal(run(quality.dq_duplicates), [("A", 4, 3, 3, 2)])
    assert_rows_equal(
        run(quality.order_id_collisions),
        [("B", 2, 2, utc(2024, 3, 1, 12), utc(2024, 4, 1))],
    )
    assert_rows_equal(
        run(quality.revenue_overcount), [(MARCH, 24 - cent, 10, 10 - cent, 4)]
    )
    assert_rows_equal(
        run(streaming.stream_quality_monitor), [(date(2024, 3, 2), 7, 2, 1, 6, 1, 1)]
    )
    assert_rows_equal(
        run(quality.late_arrival_profile),
        [
            (MARCH, -1, 1, 1667 * cent),
            (MARCH, 1, 4, 8333 * cent),
            (MARCH, 2, 1, 100),
            (MARCH, None, 1, None),
        ],
    )
    assert_rows_equal(
        run(lake.daily_revenue_by_currency),
        [
            (MARCH, 4, 25, 24, 625 * cent, 0, "USD"),
            (MARCH, 1, 2, 0, 2, 0, "EUR"),
            (MARCH, 1, *[-cent] * 3, 0, "usd"),
        ],
    )
    profile = to_normalized_tuples(run(quality.silver_column_profile))
    assert len(profile) == 19 and set(profile) >= {
        ("order_id", 6, 0, 3, 1, 1),
        ("created_at", 6, 0, 1, None, None),
        ("updated_at", 6, 1, 2, None, None),
        ("revenue", 6, 0, 4, None, None),
    }


def test_transactions_table_rejects_constraint_violations(given):
    run = given(
        order("🎁" * 50, ""),
        order("x" * 51),
        order("A", None, purchase_units=[unit("-3", "c" * 10), unit("1", "c" * 11)]),
        order(
            "B",
            "s" * 51,
            "junk",
            purchase_units=[unit(None, "c" * 11, method="m" * 51)],
        ),
        order("C", payer=payer(email="e" * 256)),
        order("D", "CREATED"),
        order("D", "", payer=payer(email="e" * 255)),
    )
    assert_rows_equal(run(reporting.status_breakdown), [("", 2, 20), (None, 1, -2)])
    assert_rows_equal(
        run(reporting.transactions_rejects),
        [
            ("x" * 51, "transaction_id", "too_long"),
            ("C", "payer_email", "too_long"),
            *(("B", column, "missing") for column in ("transaction_date", "amount")),
            *(
                ("B", column, "too_long")
                for column in ("transaction_status", "currency_code", "payment_method")
            ),
        ],
    )


def test_status_history_balances_and_even_count_median(given):
    def make_update(order_id, status, day, seconds=0.0):
        return order(
            order_id,
            status,
            updated=(utc(2024, 3, day) + timedelta(seconds=seconds)).isoformat(),
        )

    run = given(
        make_update("A", "PAID", 1, 10.9),
        make_update("A", "NEW", 1),
        make_update("A", "NEW", 1, 5),
        make_update("A", "NEW", 1, 10.9),
        make_update("B", "NEW", 1),
        make_update("B", "PAID", 2),
        order("B", "LOST", updated="junk"),
    )
    start = utc(2024, 3, 1)
    paid_at = utc(2024, 3, 1, 0, 0, 10, 900_000)
    next_day = utc(2024, 3, 2)
    assert_rows_equal(
        run(lake.order_status_history),
        [
            ("A", 1, "NEW", start, paid_at, 2),
            ("A", 2, "PAID", paid_at, paid_at, 1),
            ("A", 3, "NEW", paid_at, None, 1),
            ("B", 1, "NEW", start, next_day, 1),
            ("B", 2, "PAID", next_day, None, 1),
        ],
    )
    assert_rows_equal(
        run(analytics.status_transitions),
        [("NEW", "PAID", 2, 10, 86_400), ("PAID", "NEW", 1, 0, 0)],
    )
    assert_rows_equal(
        run(analytics.daily_status_balances),
        [
            ("NEW", MARCH, 3, 1, 2),
            ("PAID", MARCH, 1, 1, 0),
            ("NEW", next_day.date(), 0, 1, 1),
            ("PAID", next_day.date(), 1, 0, 1),
        ],
    )


def test_payer_history_and_identity_clusters(given):
    logins = [
        ("P1", "a@x"),
        ("P1", " A@X "),
        ("P1", "b@x"),
        ("P1", "a@x"),
        ("P2", "B@x"),
        ("P2", "É@x"),
        ("P0", "É@X"),
    ]
    logins += [("P3", "é@x"), ("P4", " "), ("P5", " ")]
    run = given(
        *(
            order(str(day), created=f"2024-03-{day:02}", payer=payer(*login))
            for day, login in enumerate(logins, 1)
        )
    )
    assert_rows_equal(
        run(lake.payer_history).where("payer_id IN ('P1', 'P4')"),
        [
            ("P1", 1, "a@x", "US", utc(2024, 3, 1), utc(2024, 3, 3), 2),
            ("P1", 2, "b@x", "US", utc(2024, 3, 3), utc(2024, 3, 4), 1),
            ("P1", 3, "a@x", "US", utc(2024, 3, 4), None, 1),
        ],
    )
    singletons = [(payer_id, payer_id, 1) for payer_id in ("P3", "P4", "P5")]
    assert_rows_equal(
        run(analytics.payer_identity_clusters),
        [("P0", "P0", 3), ("P1", "P0", 3), ("P2", "P0", 3), *singletons],
    )


def test_order_service_reconciliation(given):
    saved_amounts = {
        "same": "$10.004 USD",
        "status": "$10 usd",
        "amount": "$10.005 USD",
        "absent": "$10  USD",
    }
    run = given(
        order("same", purchase_units=[unit("1e1"), unit("99")]),
        order("status", None),
        order("amount", None, purchase_units=[unit(currency=None)]),
        saved_orders=[
            {"order_id": order_id, "amount": text}
            for order_id, text in saved_amounts.items()
        ]
        * 2,
        api_responses=[
            make_api_response(number, order_id)
            for number, order_id in enumerate(saved_amounts)
        ],
    )
    assert_rows_equal(
        run(service.api_bronze_reconciliation).select(
            "order_id", "outcome", "lake_amount"
        ),
        [
            ("same", "match", 10),
            ("status", "status_differs", 10),
            ("amount", "amount_differs", 10),
            ("absent", "not_in_lake", None),
        ],
    )
    assert_rows_equal(
        run(service.saved_amount_reconciliation).select(
            "order_id", "problem", "saved_amount"
        ),
        [
            ("status", "currency_differs", 10),
            ("amount", "amount_differs", Decimal("10.01")),
            ("absent", "unreadable", None),
        ],
    )


def test_fetch_reliability_counts_retries_across_midnight(given):
    attempts = [(1, "A", 1, 429)] * 2 + [
        (2, "A", 1, None),
        (3, "A", 2, 299),
        (4, "A", 2, 300),
        (5, "B", 2, 200),
    ]
    run = given(
        api_responses=[
            make_api_response(number, order_id, utc(2024, 3, day), code)
            for number, order_id, day, code in attempts
        ]
    )
    assert_rows_equal(
        run(service.fetch_reliability),
        [(MARCH, 2, 0, 1, 1, 1, 0), (date(2024, 3, 2), 3, 2, 0, 0, 1, 1)],
    )


def test_double_charge_velocity_and_recovery_window_boundaries(given):
    def make_order_at(order_id, seconds, status="COMPLETED", who="P1"):
        return make_order(
            order_id,
            (utc(2024, 3, 9) + timedelta(seconds=seconds)).isoformat(),
            status=status,
            who=who,
        )

    week_seconds = 168 * 3600
    run = given(
        *map(make_order_at, "ABCDE", [0, 600, 1200.000001, 3600, 86_400]),
        make_order_at("too early", -0.000001, "CREATED", "P2"),
        make_order_at("in time", 0, "CANCELLED", "P2"),
        make_order_at("same instant", week_seconds, "CREATED", "P2"),
        make_order_at("paid", week_seconds, who="P2"),
    )
    assert_rows_equal(
        run(analytics.double_charge_candidates), [("B", "A", "P1", "USD", 10, 600)]
    )
    assert_rows_equal(
        run(analytics.payer_velocity).select("order_id", "orders_1h", "orders_24h"),
        [("A", 1, 1), ("B", 2, 2), ("C", 3, 3), ("D", 3, 4), ("E", 1, 4)]
        + [
            ("too early", 1, 1),
            ("in time", 2, 2),
            ("same instant", 2, 2),
            ("paid", 2, 2),
        ],
    )
    assert_rows_equal(
        run(analytics.checkout_recovery).select(
            "order_id", "recovered_by", "wait_seconds"
        ),
        [
            ("too early", None, None),
            ("in time", "paid", week_seconds),
            ("same instant", None, None),
        ],
    )


def test_anomaly_detection_requires_14_baseline_days_in_28_day_window(given):
    def make_series(category, baseline_days, spike_day):
        amounts = {day: 9 + day % 2 * 2 for day in range(baseline_days)} | {
            spike_day: 20
        }
        return [
            make_order(
                "A",
                str(MARCH + timedelta(day)),
                unit(str(amounts[day]), category=category),
            )
            for day in amounts
        ]

    run = given(
        *make_series("enough", 14, 28),
        *make_series("too few", 13, 28),
        *make_series("too old", 14, 29),
    )
    z_score = round(10 / (14 / 13) ** 0.5, 8)
    assert_rows_equal(
        run(analytics.daily_revenue_anomalies),
        [("enough", date(2024, 3, 29), 20, 14, 10, z_score)],
    )


def test_revenue_trends_handle_month_boundaries_and_missing_months(given):
    run = given(
        make_order("A", "2024-03-31", unit("30")),
        make_order("B", "2024-04-06", unit("40")),
        make_order("C", "2024-04-30", unit("40", "EUR", category=None)),
        make_order("D", "2024-06-01", status="REFUNDED"),
    )
    assert_rows_equal(
        run(analytics.monthly_category_growth),
        [
            ("Home", MARCH, 30, None, None, 1),
            ("Home", APRIL, 40, 30, Decimal("33.33"), 1),
            (None, APRIL, 40, None, None, 1),
            ("Home", date(2024, 6, 1), 0, None, None, 1),
        ],
    )
    usd_trend = {
        day: metrics
        for _, day, *metrics in to_normalized_tuples(
            run(analytics.revenue_rolling_trend).where("currency = 'USD'")
        )
    }
    assert len(usd_trend) == 31 + 30 + 30 and MAY not in usd_trend
    assert [usd_trend[date(2024, 4, day)] for day in (1, 6, 7)] == [
        [0, 0, 30, 0],
        [1, 40, 70, 40],
        [0, 0, 40, 40],
    ]


def test_weekly_window_is_start_inclusive_and_end_exclusive(given):
    run = given(
        order(updated="2024-03-07T23:59:59.999Z"),
        order(status="REFUNDED", updated="2024-03-08"),
    )
    shared_windows = [(date(2024, 3, day), "Home", 2, 1, 50) for day in range(2, 8)]
    expected = [
        (MARCH, "Home", 1, 0, 0),
        *shared_windows,
        (date(2024, 3, 8), "Home", 1, 1, 100),
    ]
    assert_rows_equal(run(streaming.stream_refund_rate), expected)


def test_revenue_cube_distinguishes_null_values_from_subtotals(given):
    run = given(
        make_order("A", "2024-03-01", unit("1"), unit("2", category=None)),
        make_order("A", None, status="REFUNDED"),
    )
    assert_rows_equal(
        run(analytics.revenue_cube)
        .where("rolled_up % 4 = 3")
        .drop("currency", "payment_method", "country_code"),
        [
            (3, MARCH, "Home", 1, 1, 1, 0),
            (3, MARCH, None, 1, 1, 2, 0),
            (3, None, "Home", 1, 1, 0, 10),
            (7, MARCH, None, 2, 1, 3, 0),
            (7, None, None, 1, 1, 0, 10),
            (11, None, "Home", 2, 1, 1, 10),
            (11, None, None, 1, 1, 2, 0),
            (15, None, None, 3, 1, 3, 10),
        ],
    )


def test_payer_lifetime_value_rfm_scores_and_cohort_retention(given):
    run = given(
        make_order("A", "2024-03-01", unit("5", method="Wire")),
        make_order("B", "2024-12-31T23:59:59Z", unit("6")),
        make_order("C", "2025-01-01", unit("7", method=None)),
        make_order("D", "2024-03-31", who="P2"),
        make_order("E", "2024-03-31", who="P3"),
        make_order("F", "junk", who="P3"),
        make_order("F", "junk", unit("3"), who="P3", status="REFUNDED"),
    )
    month_end = utc(2024, 3, 31)
    retention_pct = Decimal("33.33")
    assert_rows_equal(
        run(analytics.payer_lifetime_value),
        [
            ("P1", "USD", 3, 18, 0, utc(2024, 3, 1), utc(2025, 1, 1), "Card"),
            ("P2", "USD", 1, 10, 0, month_end, month_end, "Card"),
            ("P3", "USD", 2, 10, 3, month_end, month_end, "Card"),
        ],
    )
    expected_scores = [
        ("P1", 1, 2, 11, 4, 4, 4),
        ("P2", 276, 1, 10, 1, 1, 1),
        ("P3", 276, 1, 10, 1, 1, 1),
    ]
    assert_rows_equal(run(analytics.payer_rfm_scores), expected_scores)
    expected_retention = [
        (MARCH, 0, 3, 3, 100),
        (MARCH, 9, 1, 3, retention_pct),
        (MARCH, 10, 1, 3, retention_pct),
    ]
    assert_rows_equal(run(analytics.payer_cohort_retention), expected_retention)


def test_product_pairs_frequent_itemsets_and_top_products(given):
    baskets = ["aabc", "cba", "abc", "ad", "da", "ef", ""]
    run = given(
        *(
            order(f"#{names}", purchase_units=[unit(product=name) for name in names])
            for names in baskets
        )
    )
    pairs = [
        ("a", "b", 3, 5, 3, 1.2),
        ("a", "c", 3, 5, 3, 1.2),
        ("b", "c", 3, 3, 3, 2.0),
        ("a", "d", 2, 5, 2, 1.2),
    ]
    assert_rows_equal(run(analytics.product_pairs), pairs)
    frequent_itemsets = [
        (tuple(names), len(names), 3) for names in ("ab", "ac", "bc", "abc")
    ]
    assert_rows_equal(run(analytics.frequent_product_sets), frequent_itemsets)
    top_products = [
        ("US", rank, name, 10 * units, units)
        for rank, name, units in zip(range(1, 6), "abcde", [6, 3, 3, 2, 1])
    ]
    assert_rows_equal(run(analytics.top_products_per_country), top_products)


def test_currency_conversion_uses_latest_valid_rate_and_rounds_once(given):
    rates = [(1, 2, "9"), (2, 2, "0.5"), (3, 2, "0"), (4, 5, "0.499999")]
    run = given(
        make_order("early", "2024-03-01", unit(currency="EUR")),
        make_order(
            "quoted", "2024-03-04", *[unit("0.01", "EUR")] * 3, unit(currency="eur")
        ),
        make_order("just under", "2024-03-05", unit("0.01", "EUR")),
        make_order("undated", None, unit(), unit(currency="EUR"), status="CREATED"),
        exchange_rates=[
            {
                "rate_no": number,
                "rate_date": date(2024, 3, day),
                "currency": "EUR",
                "usd_rate": Decimal(rate),
            }
            for number, day, rate in rates
        ],
    )
    assert_rows_equal(
        run(analytics.revenue_in_reporting_currency),
        [
            (MARCH, 1, 1, 0, 0),
            (date(2024, 3, 4), 4, 1, Decimal("0.02"), Decimal("0.02")),
            (date(2024, 3, 5), 1, 0, 0, 0),
            (None, 2, 1, 10, 0),
        ],
    )


def test_backfill_includes_only_missing_or_strictly_newer_orders(given):
    later_date = "2024-03-05"
    run = given(
        *(
            order(order_id, "CREATED")
            for order_id in ("older", "equal", "undated fetch")
        ),
        order("undated", updated=None),
        api_responses=[
            make_api_response(
                1,
                "older",
                updated=later_date,
                purchase_units=[unit("1.005"), unit("x"), unit("2")],
            ),
            make_api_response(2, "older", updated=later_date, payer="mistyped"),
            make_api_response(3, "older", http_status=500),
            make_api_response(4, "equal"),
            make_api_response(5, "undated fetch", updated="junk"),
            make_api_response(6, "undated"),
            make_api_response(7, "absent", updated=None, purchase_units=None),
            make_api_response(8, "other id", id="absent"),
        ],
    )
    assert_rows_equal(
        run(service.api_backfill),
        [
            (
                "older",
                1,
                "outdated",
                "CREATED",
                "COMPLETED",
                utc(2024, 3, 5),
                2,
                Decimal("3.01"),
            ),
            (
                "undated",
                6,
                "outdated",
                "COMPLETED",
                "COMPLETED",
                utc(2024, 3, 1, 12),
                1,
                10,
            ),
            ("absent", 7, "missing", None, "COMPLETED", None, 0, None),
        ],
    )
