"""Analytics queries that run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    currencies,
    estimates,
    payers,
    payments,
    products,
    revenue,
)
from tillhouse.lake.silver import to_silver
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import overwrite, read_documents, read_table

RFM_AS_OF = date(2025, 1, 1)


def daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a category's completed revenue is an outlier against its trailing baseline."""
    return revenue.revenue_anomalies(_load_silver(spark, data_dir))


def revenue_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series per currency, with trailing 7-day and month-to-date totals."""
    return revenue.rolling_trend(_load_silver(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month growth and rank of each category's completed revenue."""
    return revenue.monthly_category_growth(_load_silver(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per currency for every combination of dashboard filters."""
    return revenue.revenue_cube(_load_silver(spark, data_dir))


def revenue_in_reporting_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily revenue to USD at each day's exchange rate, counting sales without a rate separately."""
    return currencies.converted_daily_revenue(
        _load_silver(spark, data_dir), read_table(spark, data_dir, "exchange_rates")
    )


def payer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime orders, spend and refunds per payer and currency."""
    return payers.compute_lifetime_value(read_documents(spark, data_dir))


def payer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = RFM_AS_OF
) -> DataFrame:
    """Score each paying customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return payers.compute_rfm_scores(read_documents(spark, data_dir), as_of)


def payer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly cohort of new paying customers who buy again in later months."""
    return payers.cohort_retention(read_documents(spark, data_dir))


def payer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster payer accounts linked by shared email addresses."""
    return payers.identity_clusters(read_documents(spark, data_dir))


def double_charge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed orders that duplicate a charge to the same payer within ten minutes."""
    return payments.double_charge_candidates(read_documents(spark, data_dir))


def payer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer's trailing 1-hour and 24-hour order counts as of each order."""
    return payments.payer_velocity(read_documents(spark, data_dir))


def checkout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each unpaid or cancelled order to the payer's next completed order within a week, if any."""
    return payments.checkout_recovery(read_documents(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and duration of order status transitions."""
    return payments.status_transitions(read_documents(spark, data_dir))


def daily_status_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day order counts per status, such as the backlog of unpaid orders."""
    return payments.daily_status_balances(read_documents(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% audit sample of orders that covers every status and currency."""
    return payments.sample_orders_for_audit(read_documents(spark, data_dir))


def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each payer country."""
    return products.top_products_per_country(_load_silver(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought together, with their lift."""
    return products.product_pairs(read_documents(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of up to four products as bundle candidates."""
    return products.frequent_product_sets(read_documents(spark, data_dir))


def approx_distinct_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers per month and country, with totals."""
    return estimates.estimate_distinct_payers(_load_silver(spark, data_dir))


def approx_rolling_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily payer sketches, then estimate daily, weekly and 30-day distinct payers from the sketches alone."""
    sketches = estimates.build_daily_payer_sketches(_load_silver(spark, data_dir))
    return estimates.estimate_rolling_payers(
        overwrite(sketches, new_scratch_path(spark, "payer-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate purchase amount quantiles per category and currency."""
    return estimates.estimate_amount_quantiles(_load_silver(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: payers, email addresses and products with a large share of all purchase units."""
    return estimates.find_heavy_hitters(_load_silver(spark, data_dir))


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver(read_documents(spark, data_dir))
