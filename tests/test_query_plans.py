"""Tests for the physical plan properties that keep jobs efficient at scale."""

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, max_task_row_share
from tests.support.rows import documents, order, unit
from tillhouse.analytics import queries as analytics
from tillhouse.lake import queries as lake
from tillhouse.lake import raw_files
from tillhouse.lake.orders import current_orders
from tillhouse.lake.silver import read_silver, rebuild_silver, to_silver
from tillhouse.models.categories import impute_categories
from tillhouse.models.queries import TRAINING_CUTOFF
from tillhouse.operators.joins import repeat_rows
from tillhouse.operators.periods import collapse_into_periods
from tillhouse.operators.timeline import Timeline, before
from tillhouse.schemas import DATE, LONG, record
from tillhouse.service.lookup import look_up_orders
from tillhouse.sources import versioned
from tillhouse.sources.tables import read_documents, read_table
from tillhouse.sources.versioned import AppendLog, KeyedTable


@pytest.fixture
def plan(spark, capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan_text):
    return len(re.findall(r"- Exchange ", plan_text))


def test_silver_has_no_shuffles_or_python_udfs(spark, data_dir, plan):
    plan_text = plan(to_silver(read_documents(spark, data_dir)))
    assert count_shuffles(plan_text) == 0 and "Python" not in plan_text


def test_category_summary_prunes_nested_columns_and_parses_amounts_once(
    spark, data_dir, plan
):
    summary_df = lake.category_summary(spark, data_dir)
    units_type = "array<struct<category:string,amount:struct<value:string>>>"
    assert (
        f"ReadSchema: struct<id:string,status:string,purchase_units:{units_type}>"
        in plan(summary_df, "formatted")
    )
    assert "PushedFilters: [IsNotNull(id)]" in plan(summary_df, "formatted")
    assert re.findall(r"- Exchange (\w+)", plan(summary_df)) == [
        "rangepartitioning",
        "hashpartitioning",
    ]
    assert plan(summary_df).count("try_cast(amount_text") == 1


def test_status_filter_prunes_silver_partitions(spark, tmp_path, plan):
    rebuild_silver(documents(spark, order()), str(tmp_path))
    refunds_df = read_silver(spark, str(tmp_path)).where("order_status = 'REFUNDED'")
    assert re.search(r"PartitionFilters: \[.*REFUNDED", plan(refunds_df, "formatted"))


def test_current_orders_uses_partial_aggregation_and_one_shuffle(spark, data_dir, plan):
    orders_df = current_orders(read_documents(spark, data_dir), "payer_id")
    assert (
        count_shuffles(plan(orders_df)) == 1
        and "partial_max" in plan(orders_df)
        and "Window" not in plan(orders_df)
    )
    assert "update_time:string,payer:struct<payer_id:string>>" in plan(
        orders_df, "formatted"
    )


def test_raw_files_are_parsed_once_before_shuffle(spark, data_dir, plan):
    after_shuffle, before_shuffle = plan(lake.bronze_json_scan(spark, data_dir)).split(
        "- Exchange "
    )
    assert before_shuffle.count("from_json") == 1 and "from_json" not in after_shuffle
    assert "Python" not in after_shuffle + before_shuffle


def test_large_file_records_are_distributed_across_tasks(spark):
    files_df = spark.createDataFrame(
        [("large.json", json.dumps([order()] * 2000))], "path string, content string"
    )
    assert max_task_row_share(raw_files.parse_typed_records(files_df)) < 0.2


def test_top_products_uses_partial_window_group_limit(spark, data_dir, plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan(analytics.top_products_per_country(spark, data_dir)),
    )


def test_product_name_is_not_duplicated_when_exploding_tokens(spark, plan):
    product_name = " ".join(f"word{i}" for i in range(2000))
    silver_df = to_silver(
        documents(spark, order(purchase_units=[unit(product=product_name)]))
    )
    predictions_df = impute_categories(silver_df, TRAINING_CUTOFF)
    passthrough_columns = re.findall(
        r"Generate .*, \[(.*?)\], false, \[clue", plan(predictions_df)
    )
    assert passthrough_columns and not any(
        "product_name" in columns for columns in passthrough_columns
    )
    assert_rows_equal(predictions_df, [(product_name, 0, "Home")])


def test_chained_timeline_scans_share_one_shuffle(spark, plan):
    df = spark.range(10).select(
        F.col("id").alias("key"),
        F.lit(0).alias("time"),
        "id",
        F.lit("a").alias("value"),
    )
    assert (
        count_shuffles(
            plan(collapse_into_periods(df, ["key"], "time", "id", ["value"]))
        )
        == 1
    )


def test_aqe_does_not_coalesce_hot_key_partitions(spark):
    skewed_df = spark.range(8000).select(F.lit("hot").alias("key"), "id")
    numbered_df = (
        Timeline.of(skewed_df, ["key"], ["id"])
        .scan(position=before("sum", F.lit(1)))
        .rows
    )
    assert max_task_row_share(numbered_df.where("position = id")) < 0.2
    assert (
        max_task_row_share(
            repeat_rows(spark.range(1).withColumn("copies", F.lit(3_000_000)), "copies")
        )
        < 0.2
    )


def test_fetched_orders_are_not_broadcast_despite_small_compressed_size(
    spark, data_dir, plan
):
    orders_df = look_up_orders(
        *(
            read_table(spark, data_dir, table)
            for table in ("saved_orders", "api_responses")
        )
    )
    assert orders_df.collect()
    assert "Broadcast" not in plan(orders_df)


def test_append_log_lookup_pushes_down_date_filter(spark, tmp_path, plan):
    log = AppendLog(spark, str(tmp_path), record(day=DATE), locator="day")
    days_df = log.write(
        0,
        spark.range(100).select(
            F.date_from_unix_date(F.col("id").cast("int")).alias("day")
        ),
    )
    result_df = log.read_days(days_df.where("day < '1970-01-03'"))
    assert (
        result_df.count() == 2
        and "PushedFilters: [In(day, [1970-01-01,1970-01-02])]"
        in plan(result_df, "formatted")
    )


def test_small_update_does_not_shuffle_keyed_table(spark, tmp_path, plan):
    table = KeyedTable(spark, str(tmp_path), record(id=LONG), ["id"])
    table.merge(spark.range(1000))
    plan_text = plan(table.read_for_update(spark.range(3)))
    assert count_shuffles(plan_text) == 0 and "BroadcastHashJoin" in plan_text


def test_merge_below_partitioning_threshold_is_written_by_multiple_tasks(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), record(id=LONG), ["id"])
    table.merge(spark.range(600_000).select(F.xxhash64("id").alias("id")))
    row_counts = [
        pq.ParquetFile(file).metadata.num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert (
        sum(row_counts) == table.read().distinct().count() == 600_000
        and max(row_counts) < 400_000
    )


def test_single_row_update_reads_one_partition_of_large_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_PART", 100)
    table = KeyedTable(spark, str(tmp_path), record(id=LONG), ["id"])
    table.merge(spark.range(3000))
    assert_rows_equal(table.read(), spark.range(3000))
    other_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if 7 not in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert len(other_files) == 31
    # Corrupt the files without the target key so that reading any of them would fail.
    for file in other_files:
        file.write_text("no Parquet")
    assert_rows_equal(table.read_for_update(spark.range(7, 8)), [(7,)])
