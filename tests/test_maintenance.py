"""Tests for lake maintenance and publishing jobs: stored state after failures, reruns and invalid input."""

import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_bytes_read,
    run_sql,
    measure_shuffle_bytes,
    to_normalized_tuples,
)
from tests.support.rows import documents, create_input_df, order, payer, unit, utc
from tillhouse.lake import erasure
from tillhouse.lake.bronze import land_documents, read_landed
from tillhouse.lake.silver import read_silver, rebuild_silver, to_silver
from tillhouse.operators import joins
from tillhouse.plain_sql import build_statement
from tillhouse.plans.queries import raw_folder_refresh
from tillhouse.reporting.closes import MonthlyCloseStore
from tillhouse.reporting.publishing import publish_reports
from tillhouse.reporting.queries import sales_star_schema
from tillhouse.reporting.star_schema import IntegrityError, SalesStar
from tillhouse.service import backfill
from tillhouse.service.saved_lists import read_saved_list, write_saved_list
from tillhouse.sources.databases import create_scratch_database


@pytest.fixture
def layers(spark, tmp_path):
    """Write Bronze and Silver with an inactive payer, an active payer and a guest, and return both paths."""
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    orders = [
        order("A", payer=payer("gone", "gone@example.test", given_name="gone")),
        order("B", payer=payer("", "gone@example.test", surname="gone")),
        order("C"),
        order(None, batch_id="run-2", ingested_at=utc(2024, 7, 1)),
    ]
    land_documents(documents(spark, *orders), bronze_path)
    rebuild_silver(read_landed(spark, bronze_path), silver_path)
    return bronze_path, silver_path


def test_interrupted_erasure_completes_on_rerun_and_leaves_no_erased_pii(
    spark, layers, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(erasure, "rebuild_silver", lambda *_: 1 / 0)
        erasure.erase_inactive_payers(spark, *layers, utc(2024, 7, 1))
    assert erasure.erase_inactive_payers(
        spark, *layers, utc(2024, 7, 1)
    ) == erasure.ErasureStats(0, 0)

    silver_df = read_silver(spark, layers[1])
    expected = [("A", None, ""), ("B", None, ""), ("C", "P1", "Ada Moss")]
    assert_rows_equal(silver_df.select("order_id", "payer_id", "payer_name"), expected)
    assert_rows_equal(silver_df, to_silver(read_landed(spark, layers[0])))
    assert [
        file
        for file in tmp_path.rglob("*")
        if file.is_file() and b"gone" in file.read_bytes()
    ] == []


def test_erasure_with_many_payers_shuffles_only_expired_document_payloads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    original_overwrite = erasure.overwrite
    shuffle_bytes = []

    def overwrite_spy(rows, location):
        shuffle_bytes.append(measure_shuffle_bytes(rows))
        return original_overwrite(rows, location)

    monkeypatch.setattr(erasure, "overwrite", overwrite_spy)
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    units = [unit(product="x" * 10_000)]
    old_orders = [
        order(f"early {i}", payer=payer(f"P{i}"), purchase_units=units, doc_no=i // 2)
        for i in range(200)
    ]
    recent_orders = [
        order(
            "late", payer=payer(f"P{i}"), batch_id="run-2", ingested_at=utc(2024, 8, 1)
        )
        for i in range(1, 200)
    ]
    land_documents(documents(spark, *old_orders, *recent_orders), bronze_path)
    rebuild_silver(read_landed(spark, bronze_path), silver_path)

    assert erasure.erase_inactive_payers(
        spark, bronze_path, silver_path, utc(2024, 7, 1)
    ) == erasure.ErasureStats(1, 1)
    retained_rows = [
        (document["id"], document["payer"]["payer_id"])
        for document in old_orders[1:] + recent_orders
    ]
    assert_rows_equal(
        read_silver(spark, silver_path).select("order_id", "payer_id"),
        [("early 0", None), *retained_rows],
    )
    assert 10_000 < sum(shuffle_bytes) < 200_000


@pytest.mark.parametrize(
    "uploaded, passes", [(utc(2024, 8, 1), 2), (utc(2024, 3, 9), 3)]
)
def test_erasure_limits_scans_of_batch_without_expired_documents(
    spark, tmp_path, uploaded, passes
):
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    payload_bytes = 3_000_000
    large_order = order(
        "B",
        batch_id="run-2",
        ingested_at=uploaded,
        purchase_units=[unit(product="x" * payload_bytes)],
    )
    recent_order = order("C", batch_id="run-3", ingested_at=utc(2024, 9, 1))
    land_documents(
        documents(spark, order("A", payer=payer("gone")), large_order, recent_order),
        bronze_path,
    )
    rebuild_silver(read_landed(spark, bronze_path), silver_path)

    bytes_before = get_bytes_read(spark)
    assert erasure.erase_inactive_payers(
        spark, bronze_path, silver_path, utc(2024, 7, 1)
    ) == erasure.ErasureStats(1, 1)
    assert (get_bytes_read(spark) - bytes_before) // payload_bytes == passes


@pytest.mark.parametrize("is_large", [False, True])
def test_mid_month_erasure_handles_duplicates_nulls_and_multi_month_batch(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    bronze_path = str(tmp_path / "bronze")
    silver_path = str(tmp_path / "silver")
    cutoff = utc(2024, 3, 15)
    expired_orders = [
        *[
            order(
                "twice",
                payer=payer("gone"),
                purchase_units=[unit(), unit("n/a"), unit()],
                doc_no=1,
            )
        ]
        * 2,
        order(None, payer=payer(None), batch_id=""),
        order("no units", payer=payer(""), purchase_units=None, batch_id="007"),
    ]
    retained_orders = [
        order("early", doc_no=1),
        order("no payer", payer=None),
        order(None, purchase_units=[], ingested_at=cutoff),
        order("late guest", payer=payer(""), ingested_at=utc(2025, 1, 1)),
    ]
    land_documents(documents(spark, *expired_orders, *retained_orders), bronze_path)
    rebuild_silver(read_landed(spark, bronze_path), silver_path)

    assert erasure.erase_inactive_payers(
        spark, bronze_path, silver_path, utc(2020, 1, 1)
    ) == erasure.ErasureStats(0, 0)
    assert erasure.erase_inactive_payers(
        spark, bronze_path, silver_path, cutoff
    ) == erasure.ErasureStats(4, 4)
    erased_fields = {"payer": payer(None, None, given_name=None, surname=None)}
    expected_df = documents(
        spark,
        *(document | erased_fields for document in expired_orders),
        *retained_orders,
    )
    assert_rows_equal(
        read_landed(spark, bronze_path).select(*expected_df.columns), expected_df
    )
    assert_rows_equal(read_silver(spark, silver_path), to_silver(expected_df))


def test_erasure_rejects_silver_not_derived_from_bronze(spark, layers):
    rebuild_silver(documents(spark, *[order()] * 9), layers[1])
    with pytest.raises(ValueError, match="rebuilding it would change them"):
        erasure.erase_inactive_payers(spark, *layers, utc(2024, 7, 1))


def test_backfill_recovers_from_failure_and_is_idempotent(spark, layers, monkeypatch):
    metadata = {
        "response_no": 1,
        "order_id": "N",
        "fetched_at": utc(2024, 8, 1),
        "http_status": 200,
    }
    responses_df = create_input_df(
        spark, "api_responses", [metadata | {"body": json.dumps(order("N"))}] * 2
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(backfill, "append_silver", lambda *_: 1 / 0)
        backfill.backfill(responses_df, *layers)
    assert [backfill.backfill(responses_df, *layers).count() for _ in range(2)] == [
        0,
        0,
    ]
    assert_rows_equal(
        read_landed(spark, layers[0]).agg(F.count("*"), F.count_distinct("doc_no")),
        [(5, 5)],
    )
    assert_rows_equal(
        read_silver(spark, layers[1]).select("order_id"), list(zip("ABCN"))
    )


def test_refund_restates_original_month_and_stored_close_is_immutable(spark, tmp_path):
    march, may = date(2024, 3, 1), date(2024, 5, 1)
    refund = order(status="REFUNDED", updated="2024-05-01", ingested_at=utc(2024, 5, 2))
    store = MonthlyCloseStore(spark, str(tmp_path))
    store.close(documents(spark, order(), refund), through=march)
    assert store.read().count() == 1
    for _ in range(2):
        store.close(
            documents(
                spark,
                order(),
                refund,
                order("backdated", purchase_units=[unit(currency="EUR")]),
            )
        )
    assert_rows_equal(
        store.read(),
        [(march, march, "USD", 1, 10, 1, 10), (may, march, "USD", 0, 0, -1, -10)],
    )


def test_dashboard_sql_runs_on_published_tables(spark, tmp_path):
    database = create_scratch_database(spark, str(tmp_path / "published"))
    staging_path = str(tmp_path / "staged")
    publish_reports(documents(spark, order("A"), order("B")), database, staging_path)
    row_counts = publish_reports(
        documents(spark, order("A"), order("B", created=None)),
        database,
        staging_path,
        utc(2024, 3, 9),
    )
    assert row_counts == {
        "transactions_gold": 1,
        "daily_revenue": 1,
        "payment_method_summary": 1,
    }

    expected_by_query = {
        "SELECT net_revenue FROM {}.daily_revenue WHERE report_date >= created_at - INTERVAL 30 DAYS": (
            10,
        ),
        "SELECT payment_method, transaction_count, total_amount FROM {}.payment_method_summary": (
            "Card",
            1,
            10,
        ),
        "SELECT transaction_status, count(*), sum(amount) FROM {}.transactions_gold GROUP BY 1": (
            "COMPLETED",
            1,
            10,
        ),
    }
    for sql, row in expected_by_query.items():
        assert_rows_equal(spark.sql(sql.format(database.name)), [row])


def test_sales_join_to_dimensions_with_one_surrogate_key_per_member(
    spark, awkward_dir, as_if_large
):
    sales_df = sales_star_schema(spark, awkward_dir)
    assert_matches_sql(
        sales_df.drop("product_key", "payer_key"),
        awkward_dir,
        build_statement("attributed_sales"),
    )
    for columns in (
        ["product_key", "product_name"],
        ["payer_key", "payer_id", "version_no"],
    ):
        dimension_rows = set(to_normalized_tuples(sales_df.select(columns)))
        keys = {row[0] for row in dimension_rows} - {None}
        attributes = {row[1:] for row in dimension_rows}
        assert len(keys) == len(attributes) == len(dimension_rows)


@pytest.mark.parametrize(
    ("keys", "complaint"), [([1, 1], "not unique"), ([2], "without a member")]
)
def test_star_schema_with_duplicate_or_orphaned_keys_is_not_published(
    spark, tmp_path, keys, complaint
):
    sales_df = spark.sql("SELECT 1 AS product_key, 1 AS payer_key")
    with pytest.raises(IntegrityError, match=complaint):
        SalesStar(
            sales_df,
            sales_df,
            spark.range(1).select(F.explode(F.lit(keys)).alias("payer_key")),
        ).publish(str(tmp_path))
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("texts", [[], ['é "\\\n', None]])
def test_saved_list_round_trips_as_single_indented_json_array(spark, tmp_path, texts):
    entries = [
        dict.fromkeys(["order_id", "description", "amount", "status"], text)
        for text in texts
    ]
    write_saved_list(create_input_df(spark, "saved_orders", entries), str(tmp_path))
    (text,) = map(Path.read_text, tmp_path.glob("part-*"))
    assert text in [
        json.dumps(ordering, indent=2, ensure_ascii=False) + "\n"
        for ordering in (entries, entries[::-1])
    ]
    assert_rows_equal(
        read_saved_list(spark, str(tmp_path)), [(text,) * 4 for text in texts]
    )


def test_read_saved_list_splits_indented_json_across_partitions(spark, tmp_path):
    entries = [
        {"order_id": str(i), "description": ",\n  {]", "tags": [{}]} for i in range(300)
    ]
    path = tmp_path / "list.json"
    path.write_text(json.dumps(entries, indent=2))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        saved_df = read_saved_list(spark, str(path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows_equal(
        saved_df,
        [(entry["order_id"], entry["description"], None, None) for entry in entries],
    )
    assert (
        saved_df.select(F.spark_partition_id()).distinct().count()
        >= path.stat().st_size // 1000
    )


# These synthetic lists are malformed at the boundaries between entries.
@pytest.mark.parametrize(
    "text",
    ["[{},\n  {}", "[{}],\n  {}]", "[{},\n  {[{}]", "[{},\n  {}],\n  {", "[,\n  {}]"],
)
def test_read_saved_list_raises_when_entries_do_not_form_valid_array(
    spark, tmp_path, text
):
    (tmp_path / "list.json").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match="no JSON array"):
        read_saved_list(spark, str(tmp_path / "list.json"))


# These malformed lists are synthetic.
@pytest.mark.parametrize(
    "text", [None, "", '[{"order_id": "A"}', '[{"order_id": "A"}] x', "[1]", "<html>"]
)
def test_read_saved_list_raises_for_missing_or_malformed_file(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "list.json").write_text(text)
    with pytest.raises((ValueError, PySparkException, Py4JJavaError)):
        read_saved_list(spark, str(tmp_path / "list.json"))


def test_raw_folder_refresh_reconciles_file_and_record_counts(spark, awkward_dir):
    def count_rows(relation: str, condition: str = "true") -> int:
        return to_normalized_tuples(
            run_sql(
                awkward_dir,
                f"SELECT count(*) FROM ({build_statement(relation)}) WHERE {condition}",
            )
        )[0][0]

    summary_df = raw_folder_refresh(spark, awkward_dir)
    bronze_counts = {
        "files": count_rows("json_shapes"),
        "unreadable_files": count_rows(
            "json_shapes", "shape NOT IN ('array', 'object')"
        ),
        "records": count_rows("record_scan"),
        "skipped_records": count_rows("record_scan", "NOT is_usable"),
    }
    sql_summary = run_sql(
        awkward_dir, build_statement("daily_run_summary", bronze_orders="raw_orders")
    ).select(summary_df.columns)
    expected = [(name, row_count, None) for name, row_count in bronze_counts.items()]
    assert_rows_equal(
        summary_df,
        expected
        + [row for row in to_normalized_tuples(sql_summary) if row[0] != "bronze"],
    )
