"""Tests for the data quality report and quality gates. The malformed files and rows are synthetic."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_normalized_tuples,
)
from tests.support.rows import documents, create_input_df, order, unit, utc
from tillhouse.lake.gold import DAILY_REVENUE, rebuild_gold
from tillhouse.lake.silver import read_silver, rebuild_silver, to_silver
from tillhouse.plain_sql import build_statement
from tillhouse.quality import gates, queries
from tillhouse.quality.drift import schema_drift
from tillhouse.quality.listings import stale_files
from tillhouse.quality.report import (
    ReportSummary,
    check_silver,
    quality_report,
    summarize_report,
)
from tillhouse.sources.folders import list_lake


def create_raw_files_df(spark, *contents):
    rows = [
        {"path": f"{i}.json", "uploaded_at": utc(2024, 3, 1), "content": text}
        for i, text in enumerate(contents)
    ]
    return create_input_df(spark, "bronze_files", rows)


def violations(report_df):
    return dict(to_normalized_tuples(report_df.select("check_name", "violations")))


def test_quality_report_matches_reference_sql(spark, data_dir, awkward_dir):
    for input_dir in (data_dir, awkward_dir):
        report_df = queries.quality_report(spark, input_dir).drop("details")
        assert_matches_sql(
            report_df,
            input_dir,
            build_statement("check_results", bronze_orders="raw_orders"),
        )


def test_valid_lake_passes_all_checks(spark, tmp_path):
    orders = [order("A"), order("B")]
    silver_path = str(tmp_path / "silver")
    gold_path = str(tmp_path / "gold")
    rebuild_silver(documents(spark, *orders), silver_path)
    rebuild_gold(read_silver(spark, silver_path), gold_path)
    summary = summarize_report(
        quality_report(
            create_raw_files_df(spark, json.dumps(orders), "[]"), silver_path, gold_path
        )
    )
    assert (
        summary == ReportSummary(total=20, passed=20, skipped=0, failed_checks=())
        and summary.ok
    )


def test_missing_lake_fails_existence_checks_and_skips_remaining_checks(
    spark, tmp_path
):
    report_df = quality_report(
        create_raw_files_df(spark), str(tmp_path / "silver"), str(tmp_path / "gold")
    )
    assert_rows_equal(
        report_df.groupBy("status", "violations").count(),
        [("FAIL", 1, 8), ("SKIP", None, 12)],
    )


def test_content_checks_detect_violations(spark, tmp_path):
    records = [
        order(),
        order("", None),
        {"id": None, "status": "CREATED", "purchase_units": None, "payer": 1},
        7,
    ]
    files_df = create_raw_files_df(spark, json.dumps(records), "", "{}", "[{")

    silver_df = to_silver(
        documents(spark, order(purchase_units=[unit("-1", None), unit(), unit()]))
    )
    invalid_df = silver_df.withColumn("order_id", F.lit(None).cast("string")).drop(
        "payer_email", "product_name"
    )
    invalid_df.write.partitionBy("order_status").parquet(str(tmp_path / "silver"))
    daily_revenue_df = spark.createDataFrame(
        [(None, 0, None, Decimal(-1), None, 0)], DAILY_REVENUE.schema
    )
    daily_revenue_df.write.parquet(str(tmp_path / "gold/daily_revenue"))

    actual = violations(
        quality_report(files_df, str(tmp_path / "silver"), str(tmp_path / "gold"))
    )
    bronze_counts = {
        "files": 0,
        "empty": 1,
        "array": 3,
        "fields": 1,
        "ids": 3,
        "status": 2,
    }
    silver_counts = {
        "files": 0,
        "rows": 0,
        "columns": 2,
        "ids": 3,
        "negative": 1,
        "duplicates": 2,
        "currency": 1,
    }
    gold_counts = {"files": 0, "daily_revenue": 0, "negative": 1, "orders": 1}
    gold_counts |= dict.fromkeys(
        ["category_summary", "payment_summary", "country_summary"], 1
    )
    expected = {"bronze": bronze_counts, "silver": silver_counts, "gold": gold_counts}
    assert actual == {
        f"{layer}_{name}": count
        for layer, checks in expected.items()
        for name, count in checks.items()
    }


def test_silver_columns_check_allows_nulls_but_fails_if_any_file_lacks_required_columns(
    spark, tmp_path
):
    rebuild_silver(
        documents(spark, order(payer=None), order(status="VOIDED")), str(tmp_path)
    )
    assert violations(check_silver(spark, str(tmp_path)))["silver_columns"] == 0
    missing_columns_df = to_silver(documents(spark, order())).drop(
        "order_status", "payer_email", "total_amount"
    )
    missing_columns_df.write.parquet(str(tmp_path / "order_status=REFUNDED"))
    assert violations(check_silver(spark, str(tmp_path)))["silver_columns"] == 2


def test_valid_units_are_loaded_and_invalid_units_are_quarantined_with_raw_values(
    spark, tmp_path
):
    bronze_df = documents(
        spark,
        order("A", purchase_units=[unit(), unit("1,5", "usd")]),
        order("", purchase_units=[]),
    )
    for _ in range(2):
        quarantined_df = gates.quarantine_units(
            bronze_df, str(tmp_path / "silver"), str(tmp_path / "quarantine")
        )
    assert_rows_equal(
        read_silver(spark, str(tmp_path / "silver")), to_silver(bronze_df)
    )
    assert_rows_equal(
        quarantined_df.select("id", "unit_index", "unit.amount.value", "reasons"),
        [
            ("A", 1, "1,5", "bad_amount,bad_currency"),
            ("", None, None, "missing_id,no_units"),
        ],
    )


def test_batch_is_published_at_threshold_and_quarantined_unchanged_above_it(
    spark, tmp_path
):
    at_threshold = [order(batch_id="at")] * 19 + [order("", "unknown", batch_id="at")]
    above_threshold = [order(batch_id="beyond")] * 18 + [order(None, batch_id="beyond")]
    bronze_df = documents(spark, *at_threshold, *above_threshold)
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "held")

    lenient_audit_df = gates.publish_batches(
        bronze_df, silver_path, quarantine_path, max_bad_percent=5.3
    )
    assert_rows_equal(
        lenient_audit_df.select("published", "silver_rows"), [(True, 20), (True, 18)]
    )
    audit_df = gates.publish_batches(bronze_df, silver_path, quarantine_path)
    assert_rows_equal(
        audit_df, [("at", 20, 1, 1, 1, True, 20), ("beyond", 19, 1, 0, 1, False, 0)]
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path), bronze_df.where("batch_id = 'beyond'")
    )


def test_silver_partition_from_earlier_write_is_stale(spark, tmp_path):
    for status in ("REFUNDED", "COMPLETED"):
        silver_df = to_silver(documents(spark, order(status=status)))
        silver_df.write.mode("append").partitionBy("order_status").parquet(
            str(tmp_path)
        )
    stale_df = stale_files(list_lake(spark, {"silver": str(tmp_path)}))
    assert_rows_equal(
        stale_df.select(F.substring_index("path", "/", 2)),
        [("silver/order_status=REFUNDED",)],
    )


def test_schema_drift_handles_deep_nesting_and_skips_invalid_json(spark):
    files_df = create_raw_files_df(
        spark, '{"a":' + "[" * 60 + "true" + "]" * 60 + "}", '{"b":NaN}', '[[{"c":1}]]'
    )
    field_types = dict(
        to_normalized_tuples(schema_drift(files_df).select("field_path", "json_type"))
    )
    assert field_types == {"a" + "[]" * depth: "array" for depth in range(60)} | {
        "a" + "[]" * 60: "boolean"
    }
