"""Tests for folder readers, scratch space, versioned tables, serving databases and synthetic documents."""

import uuid
from collections import Counter
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import VarcharType

from tests.support.compare import assert_rows_equal, to_normalized_tuples
from tests.support.rows import create_input_df, utc
from tillhouse.lake.silver import to_silver
from tillhouse.quality.profiles import unit_price_audit
from tillhouse.schemas import DOCUMENT, LONG, MONEY, STRING, record
from tillhouse.sources import storage, synthetic
from tillhouse.sources.databases import JdbcDatabase, create_scratch_database
from tillhouse.sources.folders import list_lake, read_json_files
from tillhouse.sources.partitioned import append_once
from tillhouse.sources.scratch import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    temporary_folder,
)
from tillhouse.sources.versioned import DELETED, AppendLog, KeyedTable

KEY_VALUE_SCHEMA = record(key=STRING, value=LONG)
SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, KEY_VALUE_SCHEMA)


def inject_failure(df):
    """Add a filter that raises an error when the DataFrame is evaluated."""
    return df.where(F.assert_true(F.col("key") == "never").isNull())


def make_stub_session(master, shared_folder):
    """Create a stub SparkSession with the given master URL and shared folder."""
    spark = Mock()
    spark.conf = {SHARED_FOLDER_SETTING: shared_folder}
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_session_requires_shared_folder_setting():
    assert (
        get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn", None))


def test_local_session_creates_default_shared_folder():
    assert Path(get_shared_folder(make_stub_session("local[2]", None))).is_dir()


def test_checkpoint_dir_is_reset_to_configured_shared_folder(spark):
    folder = get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir(f"{folder}-old")
    assert get_shared_folder(spark) == folder
    assert f"{folder}/" in spark.sparkContext.getCheckpointDir()


def test_temporary_folder_is_deleted_without_affecting_siblings(spark):
    with temporary_folder(spark, "outer") as outer:
        with temporary_folder(spark, "inner") as inner:
            spark.range(1).write.parquet(f"{outer}/rows")
            spark.range(1).write.parquet(f"{inner}/rows")
        assert (
            read_json_files(spark, inner).isEmpty()
            and list_lake(spark, {"inner": inner}).isEmpty()
        )
        assert spark.read.parquet(f"{outer}/rows").count() == 1


def test_folders_are_read_recursively_including_empty_and_hidden_files(spark, tmp_path):
    folder = tmp_path / "a lake"
    json_files = {
        "top.json": "[]",
        "a b/c%20d+é/deep.json": '["é"]',
        "a b/empty +%.json": "",
    }
    json_files |= {"_b.json": "[1]", "_late/c.json": "[2]", ".d.json": "[3]"}
    all_files = json_files | {"x.JSON": "[]", "x.tmp": ""}
    for name, content in all_files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    assert_rows_equal(
        read_json_files(spark, str(folder)).select("path", "content"),
        list(json_files.items()),
    )

    listing_df = list_lake(
        spark, {"bronze": str(folder), "gold": str(tmp_path / "absent")}
    )
    expected = [
        ("bronze", name, len(content.encode())) for name, content in all_files.items()
    ]
    assert_rows_equal(
        listing_df.where("modified_at IS NOT NULL").select(
            "layer", "path", "content_length"
        ),
        expected,
    )


def test_append_log_write_unseen_deduplicates_and_is_idempotent(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    log.write_unseen(0, create_key_value_df(spark, ("a", 1), ("a", 1), (None, 2)))
    for _ in range(2):
        assert_rows_equal(
            log.write_unseen(
                1, create_key_value_df(spark, ("a", 1), (None, 2), ("b", 3))
            ),
            [("b", 3)],
        )
    assert_rows_equal(log.read(), [("a", 1), (None, 2), ("b", 3)])
    assert_rows_equal(log.read(before=1), [("a", 1), (None, 2)])


def test_keyed_table_matches_reference_dict_across_merges_and_compactions(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    snapshots = [{}]
    change_batches = [
        {"a": 1, None: 2, "x": None},
        {None: 3, "b": 4},
        {"a": None},
        {"c": 5},
        {"a": 6, None: None},
        {"b": 7},
    ]
    for changes in change_batches:
        table.merge(
            create_key_value_df(spark, *changes.items()).withColumn(
                DELETED, F.col("value").isNull()
            )
        )
        snapshots.append(
            {
                key: value
                for key, value in (snapshots[-1] | changes).items()
                if value is not None
            }
        )
    for version, snapshot in enumerate(snapshots):
        assert_rows_equal(table.read(before=version), list(snapshot.items()))
    assert table.obsolete_folders() == sorted(map(str, tmp_path.iterdir()))[:4]
    assert_rows_equal(
        table.read_for_update(
            create_key_value_df(spark, ("b", 0), (None, 0)).select("key")
        ),
        [("b", 7)],
    )


@pytest.mark.parametrize(("untouched_rows", "scans"), [(1, 1), (20, 3)])
def test_keyed_table_uses_single_scan_unless_oldest_version_is_much_larger(
    spark, tmp_path, untouched_rows, scans
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    unchanged = {str(n): n for n in range(untouched_rows)}
    for changes in (
        unchanged | {None: 1, "": 2, "a": 3},
        {None: 4, "": None},
        {"": 5, "a": None},
    ):
        table.merge(
            create_key_value_df(spark, *changes.items()).withColumn(
                DELETED, F.col("value").isNull()
            )
        )
    df = table.read()
    assert df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == scans
    assert_rows_equal(df, [*unchanged.items(), (None, 4), ("", 5)])


def test_append_log_compacts_small_files_without_rewriting_large_files(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path), record(id=LONG))
    large_files = set(log.write(0, spark.range(-1000, 1, numPartitions=1)).inputFiles())
    for version in range(1, 25):
        assert_rows_equal(
            log.write(version, spark.range(version, version + 1, numPartitions=1)),
            [(version,)],
        )
    active_files = set(log.read().inputFiles())
    assert large_files <= active_files and len(active_files) <= 8
    assert_rows_equal(log.read(), spark.range(-1000, 25))


def test_append_once_recovers_from_interrupted_move_without_duplicates(
    spark, tmp_path, monkeypatch
):
    df = create_key_value_df(spark, ("a", 1), ("b", 2), (None, 3))
    original_move = storage.move
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "move", lambda *args: (original_move(*args), 1 / 0))
        append_once(df, str(tmp_path), "first", "key")
    for _ in range(2):
        append_once(df, str(tmp_path), "first", "key")
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("key", "value"), df)


def test_keyed_table_merge_is_atomic_and_idempotent(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge(create_key_value_df(spark, ("a", 1)), version=0)
    with pytest.raises(SPARK_EXCEPTIONS):
        table.merge(inject_failure(create_key_value_df(spark, ("a", 2))), version=1)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.merge(create_key_value_df(spark, ("a", 3)), version=1)
    assert not table.merge(create_key_value_df(spark, ("a", 4)), version=1)
    with pytest.raises(ValueError, match="past version 0"):
        table.merge(create_key_value_df(spark, ("a", 5)), version=0)
    assert_rows_equal(table.read(), [("a", 3)])


@pytest.fixture(params=["catalog", "jdbc"])
def database(request, spark, tmp_path):
    """Return a catalog database or a JDBC database backed by Spark's bundled Derby, embedded in the driver JVM."""
    if request.param == "catalog":
        return create_scratch_database(spark, str(tmp_path / "it's here"))
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", {"batchsize": "2"}
    )


def test_replace_rows_is_atomic_and_matches_columns_by_name(spark, database):
    schema = record(key=VarcharType(3), amount=MONEY)
    database.create_if_absent("figures", schema)
    assert database.read("figures").isEmpty()

    def create_batch_df(*keys):
        return spark.createDataFrame(
            [(Decimal("1.50"), key) for key in keys], record(amount=MONEY, key=STRING)
        )

    database.replace_rows("figures", create_batch_df("old"))
    database.replace_rows("figures", create_batch_df("é ", None))
    database.create_if_absent("figures", schema)
    with pytest.raises(SPARK_EXCEPTIONS):
        database.replace_rows("figures", inject_failure(create_batch_df("new")))
    assert_rows_equal(
        database.read("figures"), [("é ", Decimal("1.50")), (None, Decimal("1.50"))]
    )


def test_synthetic_documents_are_valid_deterministic_and_match_configured_weights(
    spark,
):
    products = [
        {"product_name": name, "category": "Home", "min_price": 4, "max_price": 9}
        for name in "abc"
    ]
    catalog_df = create_input_df(spark, "product_catalog", products)
    documents_df = synthetic.generate_documents(
        catalog_df, 20_000, "run-1", utc(2025, 1, 1)
    )
    assert documents_df.schema.simpleString() == DOCUMENT.simpleString()
    assert_rows_equal(
        synthetic.generate_documents(
            catalog_df.repartition(3), 20_000, "run-1", utc(2025, 1, 1)
        ),
        documents_df,
    )

    silver_df = to_silver(documents_df).where(F.col("created_at") < F.col("updated_at"))
    audit_rows = to_normalized_tuples(
        unit_price_audit(
            silver_df.where(F.col("updated_at") <= utc(2025, 1, 1)), catalog_df
        )
    )
    assert sum(row[1] for row in audit_rows) == 20_000 and {
        row[2:] for row in audit_rows
    } == {(0, 0, 0, 0, 0)}
    for column, weights in [
        ("order_status", synthetic.STATUS_WEIGHTS),
        ("currency", synthetic.CURRENCY_WEIGHTS),
    ]:
        counts = Counter(
            value for (value,) in to_normalized_tuples(silver_df.select(column))
        )
        assert {value: count / 200 for value, count in counts.items()} == pytest.approx(
            weights, abs=1.5
        )
