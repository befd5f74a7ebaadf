"""Test that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from tests.support.compare import assert_matches_sql
from tillhouse.analytics import queries as analytics
from tillhouse.lake import queries as lake
from tillhouse.plain_sql import build_statement
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reporting import queries as reporting
from tillhouse.service import queries as service
from tillhouse.streaming import queries as streaming

REFERENCE_SQL = {
    lake.bronze_landing: build_statement("landing_inventory"),
    lake.bronze_to_silver: build_statement("silver"),
    lake.bronze_files_to_silver: build_statement("silver", bronze_orders="raw_orders"),
    lake.bronze_json_scan: build_statement("record_scan"),
    lake.order_sample: build_statement("order_sample"),
    lake.silver_to_gold: build_statement("stacked_gold"),
    lake.daily_revenue: build_statement("daily_revenue"),
    lake.daily_revenue_by_currency: build_statement("daily_revenue_by_currency"),
    lake.category_summary: build_statement("category_summary"),
    lake.payment_summary: build_statement("payment_summary"),
    lake.country_summary: build_statement("country_summary"),
    lake.current_orders_upsert: build_statement("stored_orders"),
    lake.gold_incremental_refresh: build_statement("refreshed_daily_revenue"),
    lake.order_status_history: build_statement("order_status_history"),
    lake.payer_history: build_statement("payer_history"),
    lake.payer_data_erasure: build_statement("erased_layers"),
    plans.daily_refresh: build_statement("daily_run_summary"),
    reporting.serving_refresh: build_statement("twice_loaded_serving"),
    reporting.transactions_gold: build_statement("transactions"),
    reporting.transactions_rejects: build_statement("constraint_violations"),
    reporting.daily_revenue_report: build_statement("daily_revenue_report"),
    reporting.revenue_trend_30d: build_statement("revenue_trend"),
    reporting.top_payment_methods: build_statement("method_volumes"),
    reporting.status_breakdown: build_statement("status_breakdown"),
    reporting.headline_kpis: build_statement("headline_kpis"),
    reporting.category_share: build_statement("category_share"),
    reporting.top_countries: build_statement("top_countries"),
    reporting.reporting_publish: build_statement("dashboard_panels"),
    reporting.monthly_revenue_close: build_statement("monthly_closes"),
    service.order_payloads: build_statement("order_payloads"),
    service.order_receipts: build_statement("order_receipts"),
    service.order_lookup: build_statement("order_lookup"),
    service.order_lookup_misses: build_statement("lookup_misses"),
    service.api_bronze_reconciliation: build_statement("lake_reconciliation"),
    service.saved_amount_reconciliation: build_statement("receipt_reconciliation"),
    service.fetch_reliability: build_statement("fetch_reliability"),
    service.saved_list_import: build_statement("fetched_entries"),
    quality.dq_json_shape: build_statement("json_shapes"),
    quality.dq_required_fields: build_statement("records_missing_keys"),
    quality.bronze_overwrite_losses: build_statement("overwrite_losses"),
    quality.bronze_schema_drift: build_statement("schema_drift"),
    quality.layer_manifest: build_statement("layer_manifest"),
    quality.dq_files: build_statement("listing_checks"),
    quality.stale_layer_files: build_statement("stale_files"),
    quality.silver_quarantine: build_statement("quarantined_units"),
    quality.batch_quality_gate: build_statement("batch_audit"),
    quality.layer_row_counts: build_statement("layer_row_counts"),
    quality.dq_duplicates: build_statement("repeated_order_ids"),
    quality.order_id_collisions: build_statement("order_id_collisions"),
    quality.revenue_overcount: build_statement("revenue_overcount"),
    quality.late_arrival_profile: build_statement("late_arrival_profile"),
    quality.silver_column_profile: build_statement("silver_column_profile"),
    quality.unit_price_audit: build_statement("unit_price_audit"),
    analytics.daily_revenue_anomalies: build_statement("revenue_anomalies"),
    analytics.revenue_rolling_trend: build_statement("rolling_trend"),
    analytics.monthly_category_growth: build_statement("monthly_category_growth"),
    analytics.revenue_cube: build_statement("revenue_cube"),
    analytics.revenue_in_reporting_currency: build_statement("converted_daily_revenue"),
    analytics.payer_lifetime_value: build_statement("payer_lifetime_value"),
    analytics.payer_rfm_scores: build_statement("payer_rfm_scores"),
    analytics.payer_cohort_retention: build_statement("cohort_retention"),
    analytics.payer_identity_clusters: build_statement("identity_clusters"),
    analytics.double_charge_candidates: build_statement("double_charge_candidates"),
    analytics.payer_velocity: build_statement("payer_velocity"),
    analytics.checkout_recovery: build_statement("checkout_recovery"),
    analytics.status_transitions: build_statement("status_transitions"),
    analytics.daily_status_balances: build_statement("daily_status_balances"),
    analytics.top_products_per_country: build_statement("top_products_per_country"),
    analytics.product_pairs: build_statement("product_pairs"),
    analytics.frequent_product_sets: build_statement("frequent_product_sets"),
    streaming.stream_bronze_to_silver: build_statement("silver"),
    streaming.stream_daily_revenue: build_statement("daily_revenue"),
    streaming.stream_quality_monitor: build_statement("violations_per_upload_day"),
    streaming.stream_refund_rate: build_statement("weekly_refund_rates"),
    streaming.stream_status_totals: build_statement("status_totals"),
    streaming.stream_payer_sessions: build_statement("payer_sessions"),
    streaming.stream_fetch_match: build_statement("fetch_matches"),
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_reference_sql_on_input_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_reference_sql_on_edge_cases_with_hot_keys_split(
    spark, awkward_dir, query
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])
