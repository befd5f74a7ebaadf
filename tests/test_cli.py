"""End-to-end tests that invoke the CLI commands as a scheduler would."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.rows import order, with_ingestion_metadata, utc, write_tables
from tillhouse.cli import main
from tillhouse.lake.incremental import CurrentOrdersTable
from tillhouse.lake.silver import read_silver
from tillhouse.plain_sql import build_statement
from tillhouse.reporting.closes import MonthlyCloseStore
from tillhouse.sources.tables import TABLE_SCHEMAS, read_table
from tillhouse.streaming.fetch_match import FetchMatches


@pytest.fixture
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def run(spark, tables, tmp_path):
    """Run a command and return its exit code. `{out}` expands to a temp directory, `{<table>}` to an input path."""
    paths = {table: f"{tables}/{table}.parquet" for table in TABLE_SCHEMAS} | {
        "out": tmp_path,
        "data": tables,
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_builds_layers_step_by_step(spark, run, tables, tmp_path, capsys):
    check_command = "check-storage --bronze {out}/bronze --silver {out}/silver --gold {out}/gold --findings {out}/found"
    assert run("land --documents {bronze_orders} --bronze {out}/bronze") == 0
    assert run("build-silver --bronze {out}/bronze --silver {out}/silver") == 0
    assert run(check_command) == 1
    assert run("build-gold --silver {out}/silver --gold {out}/gold") == 0
    assert run(check_command) == 0
    assert spark.read.parquet(f"{tmp_path}/found/manifest").count() > 20
    assert (
        run("serve --gold {out}/gold --serving {out}/serving --database step_by_step")
        == 0
    )
    assert run("build-reports --bronze {out}/bronze --reports {out}/reports") == 0
    assert_matches_sql(
        spark.table("step_by_step.daily_revenue"),
        tables,
        build_statement("daily_revenue"),
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/daily_revenue_report").drop(
        "created_at"
    )
    assert_matches_sql(report_df, tables, build_statement("daily_revenue_report"))

    capsys.readouterr()
    assert run("show-dashboard --reports {out}/reports --as-of 2025-01-01") == 0
    stdout = capsys.readouterr().out
    assert "2024-12-" in stdout and "2024-11-" not in stdout and "REFUNDED" in stdout


def test_daily_run_on_synthetic_orders(spark, run, empty_dir):
    daily_command = "daily --lake {out}/lake --gold {out}/apart --run-id a --run-date 2025-01-31 --database new --documents "
    assert run(daily_command + f"{empty_dir}/bronze_orders.parquet") == 1
    assert (
        run(
            "generate --catalog {product_catalog} --output {out}/new --day 2025-01-31 --count 500"
        )
        == 0
    )
    assert run(daily_command + "{out}/new --stop-after silver") == 0
    assert run(daily_command + "{out}/new") == 0
    assert_rows_equal(
        spark.sql("SELECT sum(total_orders) FROM new.payment_summary"), [(500,)]
    )
    assert (
        run(
            "check --layout landed --files {out}/lake/bronze --silver {out}/lake/silver --gold {out}/apart"
        )
        == 0
    )


def test_check_exits_non_zero_on_corrupt_file(run, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/good.json").write_text(json.dumps([order()]))
    run(
        "import-files --files {out}/raw --silver {out}/silver --quarantine {out}/quarantine"
    )
    run("build-gold --silver {out}/silver --gold {out}/gold")
    check_command = "check --silver {out}/silver --gold {out}/gold --files "
    assert run(check_command + "{out}/raw") == 0
    # Simulate a truncated file.
    (tmp_path / "raw/cut.json").write_text('[{"id":')
    assert run(check_command + "{out}/raw") == 1
    assert (
        "20 checks: 19 passed, 1 failed, 0 skipped (failed: bronze_array)"
        in capsys.readouterr().out
    )
    assert run(check_command + "{bronze_files} --layout table") == 1


def test_daily_run_and_lookup_read_multiline_json_arrays(spark, run, tables, tmp_path):
    (tmp_path / "raw/_late").mkdir(parents=True)
    (tmp_path / "raw/_late/orders.json").write_text(
        json.dumps([order("A"), order("B"), 3], indent=2)
    )
    daily_command = "daily --layout folder --documents {out}/raw --lake {out}/lake --run-id a --run-date 2025-01-31"
    assert run(f"{daily_command} --database raw") == 0
    assert_rows_equal(spark.sql("SELECT total_orders FROM raw.daily_revenue"), [(2,)])

    receipts = read_table(spark, tables, "saved_orders").toArrow().to_pylist()
    (tmp_path / "ids.json").write_text(json.dumps(receipts, indent=4))
    assert (
        run(
            "look-up --receipts {out}/ids.json --responses {api_responses} --output {out}/orders"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/orders"),
        tables,
        build_statement("order_lookup"),
    )


def test_maintenance_and_reporting_commands_on_existing_lake(spark, run, tmp_path):
    response = {
        "response_no": 1,
        "order_id": "B",
        "fetched_at": utc(2024, 3, 3),
        "http_status": 200,
    }
    late_order_json = json.dumps(order("B", payer=None))
    write_tables(
        tmp_path,
        bronze_orders=with_ingestion_metadata([order("A")]),
        api_responses=[response | {"body": late_order_json}],
    )
    document_args = "--documents {out}/bronze_orders.parquet"
    layer_args = "--bronze {out}/bronze --silver {out}/silver"
    commands = [
        f"land {document_args} --bronze {{out}}/bronze",
        f"build-silver {layer_args}",
        f"backfill-orders {layer_args} --responses {{out}}/api_responses.parquet",
        f"erase-payers {layer_args} --cutoff 2024-07-01",
        f"publish-reports {document_args} --reports {{out}}/reports --database published",
        f"close-months {document_args} --books {{out}}/books --through 2024-03-31",
        f"build-sales {document_args} --catalog {{product_catalog}} --sales {{out}}/star",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    assert_rows_equal(
        read_silver(spark, f"{tmp_path}/silver").select("order_id", "payer_id"),
        [("A", None), ("B", None)],
    )
    assert_rows_equal(
        spark.sql("SELECT transaction_status, amount FROM published.transactions_gold"),
        [("COMPLETED", 10)],
    )
    assert_rows_equal(
        MonthlyCloseStore(spark, f"{tmp_path}/books").read().select("revenue"), [(10,)]
    )
    assert spark.read.parquet(f"{tmp_path}/star/sales").count() == 1


def test_invalid_paths_do_not_overwrite_existing_data(run, tmp_path, capsys):
    existing_file = tmp_path / "lake/bronze/kept.json"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("[]")
    daily_command = (
        "daily --lake {out}/lake --run-id a --run-date 2025-01-31 --documents "
    )
    overlapping_path_commands = [
        "build-silver --bronze {out}/lake/bronze --silver file:{out}/lake/",
        "query --name daily_revenue --data {out}/lake --output {out}/lake/bronze",
        daily_command + "{out}/lake/silver/inbox",
        daily_command + "{bronze_orders} --silver {out}/lake/bronze",
    ]
    for command in overlapping_path_commands:
        with pytest.raises(SystemExit):
            run(command)
        assert "would overwrite" in capsys.readouterr().err
    with pytest.raises(FileNotFoundError):
        run(
            "import-files --files {out}/absent --silver {out}/lake --quarantine {out}/quarantine"
        )
    with pytest.raises(ValueError, match="lacks doc_no"):
        run("sample --documents {saved_orders} --output {out}/lake")
    assert existing_file.exists()


@pytest.mark.parametrize(
    "job",
    [
        "gate-batches --silver {out}/a --held {out}/b --audit {out}/c",
        "refresh-gold --totals {out}/a --gold {out}/b",
    ],
)
def test_job_fails_on_null_batch_id(run, tmp_path, job):
    write_tables(
        tmp_path, bronze_orders=with_ingestion_metadata([order(), order(batch_id=None)])
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="lacks doc_no, batch_id or ingested_at"
    ):
        run(job + " --documents {out}/bronze_orders.parquet")


def test_incremental_and_history_tables_match_reference_sql(
    spark, run, tables, tmp_path
):
    run("merge-orders --documents {bronze_orders} --table {out}/orders")
    run(
        "refresh-gold --documents {bronze_orders} --totals {out}/totals --gold {out}/gold"
    )
    run("build-history --of payers --documents {bronze_orders} --table {out}/payers")
    assert_matches_sql(
        CurrentOrdersTable(spark, f"{tmp_path}/orders").read(),
        tables,
        build_statement("stored_orders"),
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/gold/daily_revenue"),
        tables,
        build_statement("daily_revenue"),
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/payers"),
        tables,
        build_statement("payer_history"),
    )


def test_streams_process_available_data_and_stop(spark, run, tables, tmp_path):
    for table in ("bronze_orders", "api_responses"):
        read_table(spark, tables, table).repartition(2).write.parquet(
            f"{tmp_path}/{table}"
        )
    run(
        "stream --job silver --inbox {out}/bronze_orders --table {out}/silver --checkpoint {out}/a --files-per-batch 1"
    )
    inbox_args = "--inbox {out}/bronze_orders --responses-inbox {out}/api_responses"
    run(f"stream-matches {inbox_args} --table {{out}}/matches --checkpoint {{out}}/b")
    assert_matches_sql(
        read_silver(spark, f"{tmp_path}/silver"), tables, build_statement("silver")
    )
    assert_matches_sql(
        FetchMatches(spark, f"{tmp_path}/matches").matches.read(),
        tables,
        build_statement("fetch_matches"),
    )


def test_saved_model_reproduces_evaluation_scores(spark, run, tmp_path):
    run(
        "train --outcome refund --documents {bronze_orders} --model {out}/model --cutoff 2024-10-01"
    )
    run("score --documents {bronze_orders} --model {out}/model --output {out}/scores")
    evaluation_df = spark.read.parquet(f"{tmp_path}/model/scores").select(
        "order_id", "score"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/scores").join(
            evaluation_df, "order_id", "left_semi"
        ),
        evaluation_df,
    )


@pytest.mark.parametrize(
    "lines",
    [
        ["sample --documents {bronze_orders} --output {out}/result"],
        [
            "quarantine-units --documents {bronze_orders} --silver {out}/silver --quarantine {out}/result"
        ],
        [
            "gate-batches --documents {bronze_orders} --silver {out}/silver --held {out}/result --audit {out}/audit "
            "--max-bad-percent 2.5"
        ],
        [
            "query --name top_countries --data {data}",
            "query --name top_countries --data {data} --output {out}/result",
        ],
        [
            "save-receipts --requests {order_requests} --receipts {out}/receipts",
            "look-up --receipts {out}/receipts --responses {api_responses} --output {out}/result",
        ],
    ],
    ids=lambda commands: commands[-1].split()[0],
)
def test_other_commands_write_their_output(run, tmp_path, lines):
    assert [run(command) for command in lines] == [0] * len(lines)
    assert (tmp_path / "result/_SUCCESS").exists()
