"""Tests for the Bronze, Silver, Gold and incremental tables: exact values and storage state after reruns."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tests.support.rows import documents, create_input_df, order, payer, unit, utc
from tillhouse.commands import check_storage
from tillhouse.lake import bronze, gold, raw_files
from tillhouse.lake.incremental import (
    CurrentOrdersTable,
    IncrementalSummary,
    UploadConflictError,
    refresh_gold,
)
from tillhouse.lake.silver import (
    SilverLoadStats,
    read_silver,
    rebuild_silver,
    to_silver,
)
from tillhouse.schemas import DOCUMENT
from tillhouse.sources.folders import read_json_files
from tillhouse.sources.tables import read_documents


@pytest.fixture
def edge_orders(spark):
    """Return eight edge-case orders that produce six purchase unit rows in Silver."""
    book_fields = {"category": "Books", "method": "Credit"}
    late_evening = "2024-03-01T23:30:00-05:00"
    return documents(
        spark,
        order("A1", purchase_units=[unit("20.0", **book_fields)]),
        order(
            "A2",
            "REFUNDED",
            purchase_units=[unit("10.01", "EUR", category="Books")],
            payer=payer(country="DE"),
        ),
        order(
            "A3",
            created=late_evening,
            purchase_units=[unit("100", method="Credit"), unit("5", **book_fields)],
        ),
        order("A4", "CREATED", purchase_units=[]),
        order(None),
        order("A6", "CANCELLED", purchase_units=[unit("abc")]),
        order(
            "",
            "APPROVED",
            "2024-03-02",
            purchase_units=[unit("-3", category="Food", method=None)],
            payer=None,
        ),
        order(
            "A8",
            None,
            "junk",
            purchase_units=[unit("4", category="Food", method=None)],
            payer=None,
        ),
    )


def figures(*rows):
    """Build expected rows, converting each float literal to the equivalent Decimal."""
    return [
        tuple(
            Decimal(str(value)) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def get_file_mtimes(directory, pattern):
    return {path: path.stat().st_mtime_ns for path in directory.rglob(pattern)}


def test_bronze_round_trip_preserves_documents(spark, awkward_dir, tmp_path):
    source_df = read_documents(spark, awkward_dir)
    assert bronze.land_documents(source_df, str(tmp_path)) == source_df.count()
    assert_rows_equal(
        bronze.read_landed(spark, str(tmp_path)).select(*DOCUMENT.fieldNames()),
        source_df,
    )


def test_landing_limits_documents_per_file_and_rerun_overwrites_only_its_batch(
    spark, tmp_path
):
    metadata = {"ingested_at": utc(2024, 4, 1, 0, 30)}
    batch_one = [order(batch_id="one", **metadata)] * 5
    batch_two = [order(batch_id="two", **metadata)] * 3
    bronze.land_documents(
        documents(spark, *batch_one, *batch_two).coalesce(1),
        str(tmp_path),
        documents_per_file=2,
    )
    partition_dir = tmp_path / "transactions/year=2024/month=04"
    initial_mtimes = get_file_mtimes(partition_dir / "batch=one", "*.json")
    assert sorted(len(path.read_text().splitlines()) for path in initial_mtimes) == [
        1,
        2,
        2,
    ]

    bronze.land_documents(documents(spark, batch_two[0]), str(tmp_path))
    assert get_file_mtimes(partition_dir / "batch=one", "*.json") == initial_mtimes
    assert_rows_equal(
        bronze.read_landed(spark, str(tmp_path)).groupBy("batch_id").count(),
        [("one", 5), ("two", 1)],
    )


def test_large_batch_is_compressed_and_readable_by_all_readers(spark, tmp_path):
    bronze_path, silver_path, findings_path = (
        str(tmp_path / name) for name in ("bronze", "silver", "findings")
    )
    large_df = documents(spark, *[order(f"é\n{i}") for i in range(10_001)])
    small_df = documents(spark, order(batch_id="run-2"))
    assert [
        bronze.land_documents(df, bronze_path) for df in (large_df, small_df, large_df)
    ] == [10_001, 1, 10_001]
    assert (
        sum(path.stat().st_size for path in get_file_mtimes(tmp_path, "part-*"))
        < 500_000
    )

    assert_rows_equal(
        bronze.read_landed(spark, bronze_path).select(*DOCUMENT.fieldNames()),
        large_df.union(small_df),
    )
    assert_rows_equal(
        bronze.read_landed_files(spark, bronze_path).agg(
            F.sum(F.json_array_length("content"))
        ),
        [(10_002,)],
    )
    rebuild_silver(small_df, silver_path)
    assert check_storage(spark, bronze_path, silver_path, silver_path, findings_path)
    assert (
        spark.read.parquet(f"{findings_path}/manifest")
        .where("layer = 'bronze'")
        .count()
        == 2
    )


def test_landing_writes_one_file_per_batch_from_many_partitions(spark, tmp_path):
    source_df = documents(spark, *[order(batch_id=f"run-{i % 5}") for i in range(200)])
    bronze.land_documents(source_df.repartition(16), str(tmp_path))
    assert len(get_file_mtimes(tmp_path, "*.json")) == 5


def test_landing_rejects_existing_batch_in_different_month(spark, tmp_path):
    bronze.land_documents(documents(spark, order()), str(tmp_path))
    with pytest.raises(ValueError, match="landed before"):
        bronze.land_documents(
            documents(spark, order(ingested_at=utc(2024, 4, 1))), str(tmp_path)
        )
    assert bronze.read_landed(spark, str(tmp_path)).count() == 1


def test_silver_round_trips_any_status_and_survives_failed_rebuild(spark, tmp_path):
    statuses = [
        "x" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "__OTHER__",
        "é\n\0",
        "a/b=%41 ",
        "7",
        "COMPLETED",
        None,
    ]
    rebuild_silver(
        documents(spark, *[order(status=status) for status in statuses]), str(tmp_path)
    )
    with pytest.raises(Exception, match="broken on purpose"):
        failing_df = documents(spark, order()).where(
            "assert_true(id = '', 'broken on purpose') IS NULL"
        )
        rebuild_silver(failing_df, str(tmp_path))
    assert_rows_equal(
        read_silver(spark, str(tmp_path)).select("order_status"), list(zip(statuses))
    )


def test_export_sample_writes_complete_documents_to_single_file(
    spark, edge_orders, tmp_path
):
    bronze.export_sample(edge_orders, str(tmp_path), size=5)
    sample_df = bronze.export_sample(edge_orders.repartition(4), str(tmp_path), size=3)
    assert_rows_equal(sample_df, edge_orders.where("doc_no <= 3"))
    assert len(get_file_mtimes(tmp_path, "*.json")) == 1


def test_rebuild_silver_removes_stale_rows_and_partitions(spark, edge_orders, tmp_path):
    rebuild_silver(documents(spark, order(status="VOIDED")), str(tmp_path))
    assert rebuild_silver(edge_orders, str(tmp_path)) == SilverLoadStats(
        documents_read=8, rows_kept=6
    )
    assert_rows_equal(read_silver(spark, str(tmp_path)), to_silver(edge_orders))
    assert (tmp_path / "order_status=COMPLETED").is_dir() and not (
        tmp_path / "order_status=VOIDED"
    ).exists()


def test_gold_aggregates_and_sort_order(edge_orders):
    by_day, by_category, by_method, by_country = (
        to_normalized_tuples(
            gold.summarize(to_silver(edge_orders), table).orderBy(table.reading_order())
        )
        for table in gold.GOLD_TABLES
    )
    assert by_day == figures(
        (None, 1, 4.0, 0.0, 4.0, 0),
        (date(2024, 3, 1), 2, 30.01, 20.0, 15.01, 1),
        (date(2024, 3, 2), 3, 102.0, 105.0, 34.0, 0),
    )
    assert by_category == figures(
        ("Home", 1, 100.0, 100.0, 0.0),
        ("Books", 3, 25.0, 11.67, 33.33),
        ("Food", 2, 0, 0.5, 0),
    )
    assert by_method == figures(
        ("Credit", 3, 125.0, 41.67), (None, 2, 0.0, 0.5), ("Card", 1, 0.0, 10.01)
    )
    assert by_country == figures(
        ("US", 3, 125.0, 41.67), (None, 2, 0.0, 0.5), ("DE", 1, 0.0, 10.01)
    )


def test_legacy_refund_mode_counts_every_row(edge_orders):
    summary_df = gold.summarize(
        to_silver(edge_orders), gold.CATEGORY_SUMMARY, refunds="every_row"
    )
    assert_rows_equal(summary_df.select("refund_rate_pct").distinct(), [(100,)])


def test_rebuild_gold_removes_stale_files(spark, edge_orders, tmp_path):
    gold.rebuild_gold(to_silver(documents(spark, order())), str(tmp_path))
    initial_mtimes = get_file_mtimes(tmp_path, "*.parquet")
    gold.rebuild_gold(to_silver(edge_orders), str(tmp_path))
    assert not any(path.exists() for path in initial_mtimes)
    for table in gold.GOLD_TABLES:
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / table.name)),
            gold.summarize(to_silver(edge_orders), table),
        )


def test_raw_file_load_writes_silver_and_quarantines_invalid_input(spark, tmp_path):
    # The malformed files and records are synthetic.
    contents = {
        "a/b/mixed.json": json.dumps(
            [order("A"), order("B", payer="guest"), 3, {"id": "C"}], indent=2
        ),
        "lone.json": '{"id": 1.10, "purchase_units": [{"amount": {"value": 12.505}}]}',
        "nothing.json": "[]",
        "cut.json": json.dumps([order("D"), order("E")])[:-40],
        "empty.json": "",
        "deep.json": '[{"id": "[G", "extra": ' + "[" * 1100 + "]" * 1100 + "}]",
        "ignored.json.tmp": json.dumps([order("F")]),
    }
    for name, content in contents.items():
        (tmp_path / "bronze" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "bronze" / name).write_text(content)
    silver_path = str(tmp_path / "silver")
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        stats = raw_files.rebuild_silver_from_files(
            read_json_files(spark, str(tmp_path / "bronze")),
            silver_path,
            quarantine_path,
        )

    assert stats == raw_files.FileLoadStats(
        files_read=6, files_unreadable=3, records_read=5, records_skipped=2, rows_kept=2
    )
    assert_rows_equal(
        read_silver(spark, silver_path).select("order_id", "total_amount"),
        figures(("A", 10.0), ("1.10", 12.51)),
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select(
            "path", "record_index", "reason", F.col("raw").contains("guest")
        ),
        [
            ("a/b/mixed.json", 1, "mistyped_record", True),
            ("a/b/mixed.json", 2, "not_an_object", False),
            ("cut.json", None, "invalid_file", None),
            ("deep.json", None, "too_deep_file", None),
            ("empty.json", None, "empty_file", None),
        ],
    )


def test_get_current_files_keeps_latest_upload_and_breaks_ties_by_highest_upload_no(
    spark,
):
    uploads = [
        {
            "upload_no": upload_no,
            "path": "a.json",
            "uploaded_at": utc(2024, 3, day),
            "content": str(upload_no),
        }
        for upload_no, day in [(1, 2), (2, 2), (3, 1)]
    ]
    assert_rows_equal(
        raw_files.get_current_files(
            create_input_df(spark, "bronze_files", uploads)
        ).select("content"),
        [("2",)],
    )


def test_merge_is_independent_of_load_order_and_replay_writes_no_rows(
    spark, awkward_dir, tmp_path
):
    source_df = read_documents(spark, awkward_dir)
    full_table = CurrentOrdersTable(spark, str(tmp_path / "once"))
    incremental_table = CurrentOrdersTable(spark, str(tmp_path / "parts"))
    full_table.merge(source_df)
    for load_filter in (
        "doc_no >= 6000",
        "doc_no < 3000",
        "doc_no >= 2000",
        "doc_no < 3000",
    ):
        incremental_table.merge(source_df.where(load_filter))
    assert_rows_equal(incremental_table.read(), full_table.read())
    assert spark.read.parquet(str(max((tmp_path / "parts").iterdir()))).isEmpty()


def test_daily_summary_writes_only_affected_days_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    old_orders = [order(created="2024-03-01"), order(created="2024-03-02")]
    new_orders = [
        order(created=day, batch_id="run-2") for day in ("2024-03-02", "2024-03-03")
    ]
    summary = IncrementalSummary(spark, str(tmp_path))
    totals_dir = tmp_path / "daily_revenue/totals"
    assert summary.apply(documents(spark, *old_orders)) == 1
    initial_mtimes = get_file_mtimes(totals_dir, "*.parquet")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(summary.totals, "merge", lambda *_: 1 / 0)
        summary.apply(documents(spark, *old_orders, *new_orders))
    assert [
        summary.apply(documents(spark, *old_orders, *new_orders)) for _ in range(2)
    ] == [1, 0]

    changes_df = summary.read(changes_since=1).select(
        F.day("order_date"), "total_orders", "change"
    )
    assert_rows_equal(
        changes_df, [(1, 1, "unchanged"), (2, 2, "restated"), (3, 1, "new")]
    )
    assert initial_mtimes.items() <= get_file_mtimes(totals_dir, "*.parquet").items()
    assert spark.read.parquet(str(max(totals_dir.iterdir()))).count() == 2


@pytest.mark.parametrize("second_load", ["doc_no <= 10", "doc_no > 6"])
def test_upload_split_across_loads_raises_conflict(spark, tmp_path, second_load):
    upload_df = documents(spark, *[order()] * 10)
    summary = IncrementalSummary(spark, str(tmp_path))
    summary.apply(upload_df.where("doc_no <= 4"))
    with pytest.raises(UploadConflictError, match="applied with 4 documents"):
        summary.apply(upload_df.where(second_load))


def test_incremental_gold_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    source_df = read_documents(spark, awkward_dir)
    gold_path = str(tmp_path / "gold")
    for batch_filter in ("batch_id >= 'run-2'", "batch_id < 'run-3'"):
        refresh_gold(source_df.where(batch_filter), str(tmp_path / "totals"), gold_path)
    for table in gold.GOLD_TABLES:
        assert_rows_equal(
            gold.read_gold(spark, gold_path, table),
            gold.summarize(to_silver(source_df), table),
        )
