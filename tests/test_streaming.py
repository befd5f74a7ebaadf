"""Tests for streaming jobs, covering late data, restarts and mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support.compare import (
    assert_rows_equal,
    max_task_row_share,
    run_sql,
    measure_shuffle_bytes,
    to_normalized_tuples,
)
from tests.support.rows import (
    create_arrow_table,
    documents,
    order,
    payer,
    with_ingestion_metadata,
    unit,
    utc,
)
from tillhouse.lake.silver import rebuild_silver
from tillhouse.operators import sieve
from tillhouse.sources.tables import TABLE_SCHEMAS, read_documents
from tillhouse.sources.versioned import KeyedTable
from tillhouse.streaming import fetch_match, ingest, sessions, status_totals, summaries
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runtime import StreamRun, read_inbox


class StreamInputDirectory:
    """A streaming source directory that tests write to one file at a time."""

    def __init__(self, spark, folder: Path, table: str = "bronze_orders") -> None:
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.rows_sent = 0
        self.stream = read_inbox(
            spark, str(folder), TABLE_SCHEMAS[table], files_per_batch=1
        )

    def send(self, *rows) -> None:
        file_path = self.folder / f"{self.rows_sent}.parquet"
        pq.write_table(
            create_arrow_table(
                self.table, with_ingestion_metadata(rows, self.rows_sent + 1)
            ),
            file_path,
        )
        self.rows_sent += len(rows)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path / "inbox")


@pytest.fixture
def drain(spark, inbox, tmp_path):
    """Start a job from its checkpoint, process all available input, and return its output table."""
    run_config = StreamRun(spark, str(tmp_path / "checkpoint"))
    return lambda job, *extra_streams: job(
        inbox.stream, *extra_streams, str(tmp_path / "table"), run_config
    )


@pytest.fixture
def crash(drain, monkeypatch):
    """Run a job and inject a failure after its first merge, before the batch is committed to the checkpoint."""
    original_merge = KeyedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise ConnectionAbortedError

    def run_with_failure(job):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "merge", merge_then_fail)
            drain(job)

    return run_with_failure


def test_silver_keeps_source_duplicates_and_restarts_are_idempotent(inbox, drain):
    inbox.send(order("A"), order("A"))
    drain(ingest.append_to_silver)
    inbox.send(order("B", ""))
    drain(ingest.append_to_silver)
    silver_df = drain(ingest.append_to_silver).select("order_id", "order_status")
    assert_rows_equal(silver_df, [("A", "COMPLETED"), ("A", "COMPLETED"), ("B", None)])


def test_deduplication_keeps_one_complete_document_per_state(spark, awkward_dir):
    input_df = read_documents(spark, awkward_dir)
    output_df = replay(ingest.append_distinct_states, input_df)
    expected = run_sql(
        awkward_dir,
        "SELECT DISTINCT id, status, update_time FROM bronze_orders WHERE id <> ''",
    )
    assert_rows_equal(output_df.select(*ingest.STATE_KEY), expected)
    assert output_df.exceptAll(input_df).isEmpty()


def test_replay_delivers_rows_exactly_once_across_batches_and_runs(spark, awkward_dir):
    batches_per_run = []

    def job(stream, location, config):
        batches_per_run.append([])
        config.execute(
            stream.writeStream.foreachBatch(
                lambda df, _: batches_per_run[-1].append(to_normalized_tuples(df))
            ),
            location,
        )

    replay(job, read_documents(spark, awkward_dir))
    assert [len(batches) for batches in batches_per_run] == [2, 1]
    delivered_rows = [
        row for batches in batches_per_run for batch in batches for row in batch
    ]
    assert_rows_equal(read_documents(spark, awkward_dir), delivered_rows)


@pytest.mark.parametrize(
    ("table", "checkpoint"), [("table", "another"), ("another", "checkpoint")]
)
def test_stream_rejects_mismatched_table_and_checkpoint(
    spark, inbox, drain, tmp_path, table, checkpoint
):
    inbox.send(order())
    drain(ingest.append_to_silver)
    inbox.send(order())
    with pytest.raises(ValueError, match="was not written from"):
        ingest.append_to_silver(
            inbox.stream,
            str(tmp_path / table),
            StreamRun(spark, str(tmp_path / checkpoint)),
        )
    assert drain(ingest.append_to_silver).count() == 2


def test_stream_appends_to_silver_built_by_batch_job(spark, inbox, drain, tmp_path):
    rebuild_silver(documents(spark, *[order()] * 100), str(tmp_path / "table"))
    inbox.send(order())
    assert (
        drain(ingest.append_to_silver).count()
        == spark.read.parquet(str(tmp_path / "table")).count()
        == 101
    )


@pytest.mark.parametrize(
    "job", [ingest.append_to_silver, ingest.append_distinct_states]
)
def test_stream_rejects_output_directory_with_unmanaged_files(
    spark, drain, tmp_path, job
):
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="cannot add to"):
        drain(job)


def test_deduplication_stores_keys_once_and_preserves_session_config(
    spark, inbox, drain, tmp_path
):
    original_conf = spark.conf.getAll
    inbox.send(order("A"), order("A"))
    inbox.send(order("A"), order("B", None))
    assert_rows_equal(
        drain(ingest.append_distinct_states).select("id", "doc_no"),
        [("A", 1), ("B", 4)],
    )
    assert (
        spark.conf.getAll == original_conf
        and not (tmp_path / "checkpoint/state").exists()
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "table/_seen").rglob("*.parquet")
        )
        == 2
    )


def test_deduplication_does_not_shuffle_unique_documents(inbox, drain, monkeypatch):
    original_append = ingest.append_once
    shuffle_bytes = []

    def append_spy(df, *args):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        original_append(df, *args)

    monkeypatch.setattr(ingest, "append_once", append_spy)
    orders = [
        order(str(number), purchase_units=[unit(product="x" * 10_000)])
        for number in range(1, 201)
    ]
    inbox.send(*orders, orders[0])
    assert_rows_equal(
        drain(ingest.append_distinct_states).select("id", "doc_no"),
        [(str(n), n) for n in range(1, 201)],
    )
    assert 10_000 < sum(shuffle_bytes) < 200_000


def test_deduplication_keeps_distinct_states_on_hash_or_doc_no_collision(
    inbox, drain, monkeypatch
):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    # Spark's hash skips nulls, so each pair of these states produces a hash collision.
    first, second = (
        [(str(number), *state) for number in range(40)]
        for state in [("x", None), (None, "x")]
    )
    for states in (first + first[:10], second + first[20:] + second[:5]):
        inbox.send(
            *(
                order(order_id, status, updated=time, doc_no=1)
                for order_id, status, time in states
            )
        )
    assert_rows_equal(
        drain(ingest.append_distinct_states).select(*ingest.STATE_KEY), first + second
    )


def test_fetch_matching_spreads_skewed_join_key_across_tasks(spark, tmp_path):
    literal_cols = {
        "order_id": F.lit("hot"),
        "lake_status": F.lit("A"),
        "api_status": F.lit("A"),
    }
    literal_cols |= dict.fromkeys(["updated_at", "fetched_at"], F.lit(utc(2024, 3, 1)))
    literal_cols |= dict.fromkeys(
        ["update_date", "fetch_date"], F.lit(utc(2024, 3, 1).date())
    )
    batch_df = spark.range(12_500, numPartitions=1).selectExpr(
        "if(id < 12000, id, NULL) AS doc_no", "if(id < 12000, NULL, id) AS response_no"
    )
    tables = fetch_match.FetchMatches(spark, str(tmp_path))
    written_dfs = []
    tables.matches.write = lambda batch_id, matches_df: written_dfs.append(matches_df)
    tables.update(batch_df.withColumns(literal_cols), 0)
    assert (
        written_dfs[0].count() == 6_000_000
        and max_task_row_share(written_dfs[0]) < 1 / 3
    )


def test_daily_revenue_counts_late_order_exactly_once_after_crash(inbox, drain, crash):
    inbox.send(order(created="2024-03-01"), order(created="2024-09-01"))
    drain(summaries.maintain_daily_revenue)
    inbox.send(order(created="2024-03-01"))
    crash(summaries.maintain_daily_revenue)
    inbox.send(order(created="2024-03-01"))
    summary_df = drain(summaries.maintain_daily_revenue)
    assert_rows_equal(
        summary_df.selectExpr("month(order_date)", "total_orders"), [(3, 3), (9, 1)]
    )


def test_status_totals_apply_transitions_once_and_ignore_stale_updates(
    inbox, drain, crash
):
    inbox.send(
        order("A", "CREATED", updated="2024-03-01"),
        order("B", None, purchase_units=None),
    )
    assert_rows_equal(
        drain(status_totals.maintain_status_totals),
        [("CREATED", "USD", 1, 10), (None, None, 1, 0)],
    )
    inbox.send(
        order("A", "COMPLETED", updated="2024-03-03", purchase_units=[unit("12")])
    )
    crash(status_totals.maintain_status_totals)
    inbox.send(
        order("A", "CANCELLED", updated="2024-03-02"),
        order("A", "CANCELLED", updated=None),
    )
    assert_rows_equal(
        drain(status_totals.maintain_status_totals),
        [("COMPLETED", "USD", 1, 12), (None, None, 1, 0)],
    )


def test_late_order_merges_two_sessions(inbox, drain, crash):
    def make_order_at(time):
        return order(time, created=f"2024-03-01T{time}Z")

    inbox.send(
        make_order_at("10:00:00"),
        make_order_at("11:00:00"),
        make_order_at("11:30:00.000001"),
    )
    assert drain(sessions.maintain_payer_sessions).count() == 3
    inbox.send(make_order_at("10:30:00"), make_order_at("10:00:00"))
    crash(sessions.maintain_payer_sessions)
    inbox.send(make_order_at("09:45:00"))
    last_ts = utc(2024, 3, 1, 11, 30, 0, 1)
    expected = [
        ("P1", utc(2024, 3, 1, 9, 45), utc(2024, 3, 1, 11), 4),
        ("P1", last_ts, last_ts, 1),
    ]
    assert_rows_equal(drain(sessions.maintain_payer_sessions), expected)


def test_session_update_scans_new_events_once_and_skips_duplicates_and_blanks(
    inbox, drain, monkeypatch
):
    original_merge, scan_counts = KeyedTable.merge, []

    def merge_spy(table, changes_df, batch_id):
        leaves = changes_df._jdf.queryExecution().optimizedPlan().collectLeaves()
        scan_counts.append(
            sum(
                "order_date" in leaves.apply(n).schema().simpleString()
                for n in range(leaves.size())
            )
        )
        return original_merge(table, changes_df, batch_id)

    monkeypatch.setattr(KeyedTable, "merge", merge_spy)
    guest_orders = [order("G", payer=guest) for guest in (None, payer(None), payer(""))]
    inbox.send(
        order("A"),
        order("A"),
        order(None),
        order(""),
        order("X", created=None),
        *guest_orders,
    )
    inbox.send(order("A", "REFUNDED"), order("B", created="2024-03-01T11:30:00Z"))
    inbox.send(order("A"), *guest_orders)
    assert_rows_equal(
        drain(sessions.maintain_payer_sessions),
        [("P1", utc(2024, 3, 1, 11, 30), utc(2024, 3, 1, 12), 2)],
    )
    assert scan_counts == [1, 1, 1]


def test_fetch_matching_emits_each_pair_once_regardless_of_arrival_order(
    spark, inbox, drain, tmp_path
):
    responses = StreamInputDirectory(spark, tmp_path / "responses", "api_responses")

    def make_response(response_no, *time_parts):
        return {
            "response_no": response_no,
            "order_id": "A",
            "fetched_at": utc(2024, *time_parts),
            "http_status": 200,
        }

    responses.send(make_response(1, 3, 1, 12), make_response(2, 3, 1, 11, 59, 59))
    assert drain(fetch_match.append_fetch_matches, responses.stream).isEmpty()
    inbox.send(order("A"))
    drain(fetch_match.append_fetch_matches, responses.stream)
    responses.send(
        make_response(1, 3, 1, 12),
        make_response(3, 3, 2, 12),
        make_response(4, 3, 2, 12, 0, 0, 1),
    )
    matches_df = drain(fetch_match.append_fetch_matches, responses.stream)
    assert_rows_equal(
        matches_df.select("doc_no", "response_no", "delay_seconds"),
        [(1, 1, 0), (1, 3, 86_400)],
    )
