"""CLI commands for scheduled and ad hoc jobs.

A command that returns False makes the process exit with a non-zero status.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, date, datetime
from pathlib import Path
from typing import Literal, NewType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.catalog import get_all_queries
from tillhouse.functions.times import utc_midnight
from tillhouse.lake import incremental
from tillhouse.lake.bronze import (
    SAMPLE_SIZE,
    export_sample,
    land_documents,
    read_landed_files,
    read_landed,
)
from tillhouse.lake.erasure import erase_inactive_payers
from tillhouse.lake.gold import RefundRule, rebuild_gold
from tillhouse.lake.history import order_status_history, payer_history
from tillhouse.lake.raw_files import get_current_files, rebuild_silver_from_files
from tillhouse.lake.silver import read_silver, rebuild_silver
from tillhouse.models import outcomes
from tillhouse.plans.daily import STEPS, DailyRun, Lake, MissingDataError
from tillhouse.quality import gates, listings, report
from tillhouse.reporting import dashboard, publishing
from tillhouse.reporting.closes import MonthlyCloseStore
from tillhouse.reporting.serving import refresh_serving
from tillhouse.reporting.star_schema import build_sales_star
from tillhouse.reporting.transactions import (
    DAILY_REPORT,
    METHOD_VOLUMES,
    TRANSACTIONS,
    ReportingTables,
)
from tillhouse.schemas import API_RESPONSE, DOCUMENT
from tillhouse.service import creation
from tillhouse.service.backfill import backfill
from tillhouse.service.lookup import store_lookup
from tillhouse.service.saved_lists import read_saved_list
from tillhouse.sources import storage
from tillhouse.sources.databases import CatalogDatabase, Database, JdbcDatabase
from tillhouse.sources.folders import list_lake, read_json_files
from tillhouse.sources.scratch import cached
from tillhouse.sources.synthetic import generate_documents
from tillhouse.sources.tables import overwrite, read_validated_parquet
from tillhouse.streaming import fetch_match, ingest, sessions, status_totals, summaries
from tillhouse.streaming.runtime import StreamRun, read_inbox

log = logging.getLogger(__name__)

# Any path or URI accessible to Spark. A command owns its `Output` paths and may overwrite their contents.
Location = NewType("Location", str)
Output = NewType("Output", str)
Layout = Literal["folder", "table", "landed"]

COMMANDS: dict[str, Callable[..., bool | None]] = {}

_MAX_FILES_PER_TRIGGER = 1000
_STREAMING_JOBS = {
    "silver": ingest.append_to_silver,
    "distinct-states": ingest.append_distinct_states,
    "daily-revenue": summaries.maintain_daily_revenue,
    "quality-counts": summaries.maintain_quality_counts,
    "refund-rates": summaries.maintain_refund_rates,
    "status-totals": status_totals.maintain_status_totals,
    "sessions": sessions.maintain_payer_sessions,
}
_OUTCOMES = {"refund": outcomes.REFUND, "payment": outcomes.PAYMENT}
_HISTORY_BUILDERS = {"statuses": order_status_history, "payers": payer_history}


def command(function: Callable) -> Callable:
    """Register a function as a CLI subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def daily(
    spark: SparkSession,
    documents: Location,
    lake: Location,
    run_id: str,
    run_date: date,
    bronze: Location | None = None,
    silver: Location | None = None,
    gold: Location | None = None,
    database: str = "serving",
    jdbc: Path | None = None,
    stop_after: Literal[*STEPS] = "serving",
    layout: Literal["documents", "folder", "table"] = "documents",
) -> bool:
    """Run the daily pipeline (ingest, rebuild, validate, publish); rerun with the same run id to resume.

    Each layer defaults to a path under the lake root unless overridden. With --layout folder or table, the
    documents are raw JSON files, which are read in place instead of being ingested into Bronze.
    """
    defaults = Lake.under(lake)
    layers = Lake(
        bronze or defaults.bronze,
        silver or defaults.silver,
        gold or defaults.gold,
        defaults.runs,
    )
    serving = f"{lake}/serving"
    storage.require_no_overlap(
        spark, asdict(layers) | {"serving": serving}, {"documents": documents}
    )
    run = DailyRun(
        spark, layers, _open_database(spark, database, serving, jdbc), run_id, run_date
    )
    try:
        if layout == "documents":
            run.execute(_read_validated_documents(spark, documents), stop_after)
        else:
            run.execute_on_files(
                _read_raw_files(
                    spark, _require_existing_path(spark, documents), layout
                ),
                stop_after,
            )
    except MissingDataError as error:
        log.error("%s", error)
        return False
    if stop_after == "serving":
        run.summary().show(truncate=False)
    return True


@command
def land(spark: SparkSession, documents: Location, bronze: Output) -> None:
    """Ingest a Parquet table of order documents into Bronze, overwriting only the batches in the input."""
    land_documents(_read_validated_documents(spark, documents), bronze)


@command
def build_silver(spark: SparkSession, bronze: Location, silver: Output) -> None:
    """Rebuild Silver from the documents in Bronze."""
    rebuild_silver(read_landed(spark, bronze), silver)


@command
def build_gold(
    spark: SparkSession,
    silver: Location,
    gold: Output,
    refunds: RefundRule = "refunded",
) -> None:
    """Rebuild the four Gold aggregate tables from Silver."""
    rebuild_gold(read_silver(spark, silver), gold, refunds=refunds)


@command
def serve(
    spark: SparkSession,
    gold: Location,
    serving: Output,
    database: str = "serving",
    jdbc: Path | None = None,
) -> None:
    """Load Gold into the serving tables.

    The default target is a catalog database stored under the serving path. To use a SQL database instead, pass
    --jdbc with a JSON file containing the `url` and other JDBC options.
    """
    refresh_serving(
        spark,
        gold,
        _open_database(spark, database, serving, jdbc),
        f"{serving}/set-aside",
    )


@command
def import_files(
    spark: SparkSession,
    files: Location,
    silver: Output,
    quarantine: Output,
    layout: Layout = "folder",
) -> None:
    """Rebuild Silver from the valid records in raw JSON files.

    The input is a directory searched recursively for .json files, a Parquet table of uploads, or the Bronze
    output of `land`.
    """
    rebuild_silver_from_files(
        _read_raw_files(spark, _require_existing_path(spark, files), layout),
        silver,
        quarantine,
    )


@command
def quarantine_units(
    spark: SparkSession, documents: Location, silver: Output, quarantine: Output
) -> None:
    """Overwrite Silver with the purchase units that pass every quality rule, and quarantine the rest."""
    gates.quarantine_units(
        _read_validated_documents(spark, documents), silver, quarantine
    )


@command
def gate_batches(
    spark: SparkSession,
    documents: Location,
    silver: Output,
    held: Output,
    audit: Output,
    max_bad_percent: float = gates.MAX_BAD_PERCENT,
) -> None:
    """Overwrite Silver with the upload batches that pass the audit, quarantine the rest, and write the results."""
    audit_results = overwrite(
        gates.publish_batches(
            _read_validated_documents(spark, documents), silver, held, max_bad_percent
        ),
        audit,
    )
    log.info(
        "Held back %d batches; the audit is at %s",
        audit_results.where("NOT published").count(),
        audit,
    )


@command
def build_reports(spark: SparkSession, bronze: Location, reports: Output) -> None:
    """Rebuild the transactions table and the reports by date and payment method."""
    ReportingTables(reports).load_all(read_landed(spark, bronze))


@command
def show_dashboard(
    spark: SparkSession, reports: Location, as_of: date | None = None
) -> None:
    """Show the revenue trend, payment method ranking and status breakdown from the stored reporting tables."""
    tables = ReportingTables(reports)
    now = utc_midnight(as_of) if as_of else datetime.now(UTC)
    _show_all(dashboard.revenue_trend(tables.read(spark, DAILY_REPORT), now))
    _show_all(dashboard.rank_methods_by_volume(tables.read(spark, METHOD_VOLUMES)))
    _show_all(dashboard.status_breakdown(tables.read(spark, TRANSACTIONS)))


@command
def publish_reports(
    spark: SparkSession,
    documents: Location,
    reports: Output,
    database: str = "reporting",
    jdbc: Path | None = None,
) -> None:
    """Replace the rows of the three reporting tables in a catalog database or, with --jdbc, a SQL database."""
    target = _open_database(spark, database, f"{reports}/published", jdbc)
    publishing.publish_reports(
        _read_validated_documents(spark, documents), target, reports
    )


@command
def close_months(
    spark: SparkSession, documents: Location, books: Output, through: date
) -> None:
    """Close all open months through the month of the given date, using all documents to date."""
    MonthlyCloseStore(spark, books).close(
        _read_validated_documents(spark, documents), through
    )


@command
def build_sales(
    spark: SparkSession, documents: Location, catalog: Location, sales: Output
) -> None:
    """Rebuild the sales fact table and its product and payer dimensions."""
    build_sales_star(
        _read_validated_documents(spark, documents),
        read_validated_parquet(spark, catalog, "product_catalog"),
    ).publish(sales)


@command
def erase_payers(
    spark: SparkSession, bronze: Output, silver: Output, cutoff: date
) -> None:
    """Erase PII (names, emails and ids) from Bronze and Silver for payers with no upload since the cutoff."""
    erase_inactive_payers(spark, bronze, silver, utc_midnight(cutoff))


@command
def build_history(
    spark: SparkSession,
    of: Literal[*_HISTORY_BUILDERS],
    documents: Location,
    table: Output,
) -> None:
    """Rebuild the history table for order statuses or payer details."""
    overwrite(_HISTORY_BUILDERS[of](_read_validated_documents(spark, documents)), table)


@command
def merge_orders(spark: SparkSession, documents: Location, table: Output) -> None:
    """Upsert a batch of documents into the table holding each order's latest state."""
    incremental.CurrentOrdersTable(spark, table).merge(
        _read_validated_documents(spark, documents)
    )


@command
def refresh_gold(
    spark: SparkSession, documents: Location, totals: Output, gold: Output
) -> None:
    """Incrementally refresh Gold from stored running totals and unprocessed uploads."""
    incremental.refresh_gold(_read_validated_documents(spark, documents), totals, gold)


@command
def stream(
    spark: SparkSession,
    job: Literal[*_STREAMING_JOBS],
    inbox: Location,
    table: Output,
    checkpoint: Output,
    files_per_batch: int = _MAX_FILES_PER_TRIGGER,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Run a streaming job that updates a table from the Parquet document files in an inbox directory.

    The job stops after processing the available files, unless given a trigger interval such as "1 minute". The
    number of state partitions is fixed on the first run, so set it explicitly when using dynamic allocation.
    """
    run_config = StreamRun(spark, checkpoint, interval, state_partitions)
    _STREAMING_JOBS[job](
        read_inbox(spark, inbox, DOCUMENT, files_per_batch), table, run_config
    )


@command
def stream_matches(
    spark: SparkSession,
    inbox: Location,
    responses_inbox: Location,
    table: Output,
    checkpoint: Output,
    files_per_batch: int = _MAX_FILES_PER_TRIGGER,
    interval: str | None = None,
) -> None:
    """Match documents with API responses, streaming each from its own inbox directory."""
    documents = read_inbox(spark, inbox, DOCUMENT, files_per_batch)
    responses = read_inbox(spark, responses_inbox, API_RESPONSE, files_per_batch)
    fetch_match.append_fetch_matches(
        documents, responses, table, StreamRun(spark, checkpoint, interval)
    )


@command
def check(
    spark: SparkSession,
    files: Location,
    silver: Location,
    gold: Location,
    layout: Layout = "folder",
) -> bool:
    """Run the twenty data quality checks on Bronze files, Silver and Gold; fail if any check fails.

    The input is a directory searched recursively for .json files, a Parquet table of uploads, or the Bronze
    output of `land`.
    """
    with cached(
        report.quality_report(_read_raw_files(spark, files, layout), silver, gold)
    ) as results:
        summary = report.summarize_report(results)
        results.show(summary.total, truncate=False)
    print(summary)
    return summary.ok


@command
def check_storage(
    spark: SparkSession,
    bronze: Location,
    silver: Location,
    gold: Location,
    findings: Output,
) -> bool:
    """Write a lake's file manifest and report stale or missing files; fail if a layer has no data file."""
    listing = list_lake(spark, {"bronze": bronze, "silver": silver, "gold": gold})
    overwrite(listings.layer_manifest(listing, or_gzipped=True), f"{findings}/manifest")
    stale_files = overwrite(listings.stale_files(listing), f"{findings}/stale")
    check_result = overwrite(
        listings.check_listings(listing, or_gzipped=True), f"{findings}/verdict"
    )
    _show_all(check_result.drop("listing_id"))
    log.info(
        "Found %d stale files; all findings are at %s", stale_files.count(), findings
    )
    return not check_result.where("may_proceed").isEmpty()


@command
def save_receipts(spark: SparkSession, requests: Location, receipts: Output) -> None:
    """Overwrite the list of created orders with the receipts for a Parquet table of order requests."""
    creation.save_receipts(
        read_validated_parquet(spark, requests, "order_requests"), receipts
    )


@command
def look_up(
    spark: SparkSession, receipts: Location, responses: Location, output: Output
) -> None:
    """Write the fetched details of every order in a saved list (receipts or a single JSON array of entries)."""
    store_lookup(
        read_saved_list(spark, receipts),
        read_validated_parquet(spark, responses, "api_responses"),
        output,
    )


@command
def backfill_orders(
    spark: SparkSession, responses: Location, bronze: Output, silver: Output
) -> None:
    """Backfill missing or outdated orders in Bronze and Silver from API responses."""
    backfill(read_validated_parquet(spark, responses, "api_responses"), bronze, silver)


@command
def train(
    spark: SparkSession,
    outcome: Literal[*_OUTCOMES],
    documents: Location,
    model: Output,
    cutoff: date,
) -> None:
    """Train a model on orders before the cutoff, save it, and evaluate it on later orders."""
    outcomes.backtest(
        _read_validated_documents(spark, documents), _OUTCOMES[outcome], cutoff, model
    )


@command
def score(
    spark: SparkSession, documents: Location, model: Location, output: Output
) -> None:
    """Score each current order with a saved model and write the scores."""
    orders = outcomes.get_checkout_orders(_read_validated_documents(spark, documents))
    overwrite(
        outcomes.OutcomeModel.load(spark, model)
        .score(orders)
        .select("order_id", "score"),
        output,
    )


@command
def generate(
    spark: SparkSession,
    catalog: Location,
    output: Output,
    day: date,
    count: int = 100_000,
    first_doc_no: int = 1,
) -> None:
    """Generate one daily batch of synthetic order documents from a product catalog."""
    products = read_validated_parquet(spark, catalog, "product_catalog")
    overwrite(
        generate_documents(
            products, count, f"run-{day}", utc_midnight(day), first_doc_no
        ),
        output,
    )


@command
def sample(
    spark: SparkSession, documents: Location, output: Output, size: int = SAMPLE_SIZE
) -> None:
    """Export the first --size documents as a single JSON file."""
    export_sample(_read_validated_documents(spark, documents), output, size)


@command
def query(
    spark: SparkSession,
    name: Literal[*get_all_queries()],
    data: Location,
    output: Output | None = None,
) -> None:
    """Run a built-in query on a directory of input tables, and write the result or show its first rows."""
    result = get_all_queries()[name](spark, data)
    if output is None:
        result.show()
    else:
        overwrite(result, output)


def _read_validated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read documents, failing the job on missing ingestion metadata so that joins do not silently drop rows."""
    has_metadata = (
        F.col("doc_no").isNotNull()
        & F.col("batch_id").isNotNull()
        & F.col("ingested_at").isNotNull()
    )
    error_message = f"a document in {location} lacks doc_no, batch_id or ingested_at"
    return read_validated_parquet(spark, location, "bronze_orders").where(
        F.assert_true(has_metadata, error_message).isNull()
    )


def _require_existing_path(spark: SparkSession, location: str) -> str:
    """Return the path, or raise if it is missing: a mistyped path would read as empty input and wipe Silver."""
    if not storage.exists(spark, location):
        raise FileNotFoundError(location)
    return location


def _show_all(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _read_raw_files(spark: SparkSession, location: str, layout: Layout) -> DataFrame:
    if layout == "folder":
        return read_json_files(spark, location)
    if layout == "landed":
        return read_landed_files(spark, location)
    return get_current_files(read_validated_parquet(spark, location, "bronze_files"))


def _open_database(
    spark: SparkSession, name: str, location: str, jdbc_file: Path | None
) -> Database:
    if jdbc_file is None:
        return CatalogDatabase(spark, name, location)
    options = {
        key: str(value) for key, value in json.loads(jdbc_file.read_text()).items()
    }
    return JdbcDatabase(spark, options.pop("url"), options)
