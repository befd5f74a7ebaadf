"""Tests for intermediate sums that are far larger than the final result."""

import pytest

from tests.support.compare import to_normalized_tuples
from tests.support.rows import order, with_ingestion_metadata, unit, write_tables
from tillhouse.catalog import get_all_queries

QUERIES = """category_summary payment_summary country_summary top_countries headline_kpis transactions_gold
transactions_rejects daily_revenue_report revenue_trend_30d top_payment_methods status_breakdown current_orders_upsert
payer_lifetime_value payer_rfm_scores payer_segments double_charge_candidates order_anomaly_scores refund_risk_model
completion_model stream_status_totals""".split()


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    """Write an order whose superseded first version has a total that overflows the amount type."""
    superseded = order(
        status="CREATED", updated="2024-02-01", purchase_units=[unit("9e15")] * 2
    )
    return write_tables(
        tmp_path_factory.mktemp("extreme"),
        bronze_orders=with_ingestion_metadata([superseded, order()]),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_amount_overflow_in_superseded_version(spark, extreme_dir, name):
    result_df = get_all_queries()[name](spark, extreme_dir)
    assert len(to_normalized_tuples(result_df)) <= 1
    assert {dtype for _, dtype in result_df.dtypes if dtype.startswith("decimal")} <= {
        "decimal(18,2)"
    }
