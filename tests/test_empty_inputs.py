"""Test that every query handles empty input tables."""

import pytest

from tillhouse.catalog import get_all_queries
from tillhouse.plans.daily import MissingDataError

QUERIES = get_all_queries()
DAILY_REFRESH_QUERIES = ("daily_refresh", "raw_folder_refresh")
FIXED_ROW_COUNTS = {
    "approx_distinct_payers": 1,
    "headline_kpis": 1,
    "quality_report": 20,
    "revenue_forecast": 28,
    "silver_column_profile": 19,
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in DAILY_REFRESH_QUERIES]
)
def test_query_returns_expected_row_count(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


@pytest.mark.parametrize("name", DAILY_REFRESH_QUERIES)
def test_daily_run_raises_missing_data_error(spark, empty_dir, name):
    with pytest.raises(MissingDataError, match="bronze, silver, gold"):
        QUERIES[name](spark, empty_dir)
