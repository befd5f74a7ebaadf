"""Test daily run restarts, reruns and pre-publish validation."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tests.support.rows import documents, order, unit
from tillhouse.plans import daily
from tillhouse.plans.daily import STEPS, DailyRun, Lake, MissingDataError
from tillhouse.sources.databases import create_scratch_database


@pytest.fixture
def run(spark, tmp_path):
    serving_db = create_scratch_database(spark, str(tmp_path / "serving"))
    return DailyRun(
        spark,
        Lake.under(str(tmp_path)),
        serving_db,
        "scheduled/2025-01-31T06:00",
        date(2025, 1, 31),
    )


def test_restart_resumes_unfinished_steps_and_rerun_is_idempotent(
    spark, run, monkeypatch
):
    orders_df = documents(spark, order("A"), order("B", "CREATED"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(daily, "rebuild_gold", lambda *_: 1 / 0)
        run.execute(orders_df)
    assert run.execute(orders_df) == ["gold", "serving"]
    assert run.execute(orders_df) == ["serving"]

    summary = to_normalized_tuples(
        run.summary().select("dataset", "row_count", "completed_revenue")
    )
    assert summary[:3] == [
        ("bronze", 2, None),
        ("silver", 2, 10),
        ("gold.daily_revenue", 1, 10),
    ]
    rerun = replace(run, run_id="again")
    assert rerun.execute(orders_df) == list(STEPS)
    assert_rows_equal(
        rerun.summary().select("dataset", "row_count", "completed_revenue"), summary
    )


def test_subsequent_run_appends_its_batch(spark, run):
    run.execute(documents(spark, order("A")))
    replace(run, run_id="next").execute(documents(spark, order("B", batch_id="run-2")))
    assert_rows_equal(run.serving.read("daily_revenue").select("total_orders"), [(2,)])


def test_failed_validation_preserves_serving_tables_and_allows_retry(spark, run):
    run.execute(documents(spark, order()))
    failed_run = replace(run, run_id="spoiled")
    with pytest.raises(MissingDataError, match="no data in: silver, gold"):
        failed_run.execute(documents(spark, order(purchase_units=[])))
    assert_rows_equal(run.serving.read("daily_revenue").select("net_revenue"), [(10,)])

    assert failed_run.execute(
        documents(spark, order(purchase_units=[unit("25")]))
    ) == list(STEPS)
    assert_rows_equal(run.serving.read("daily_revenue").select("net_revenue"), [(25,)])
