"""Builders for small test inputs. All orders, payers and addresses in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.tables import TABLE_SCHEMAS

NOON = "2024-03-01T12:00:00Z"


def utc(*fields: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*fields, tzinfo=UTC)


def unit(
    value="10.00",
    currency="USD",
    product="Kettle",
    category="Home",
    method="Card",
    quantity=1,
    price=None,
):
    """Build a purchase unit record."""
    breakdown = {
        "item_total": {
            "currency_code": currency,
            "value": value if price is None else price,
        }
    }
    return {
        "description": product,
        "category": category,
        "amount": {"currency_code": currency, "value": value, "breakdown": breakdown},
        "quantity": quantity,
        "payment_method": method,
    }


def payer(
    payer_id="P1",
    email="p1@example.test",
    country="US",
    given_name="Ada",
    surname="Moss",
):
    """Build a payer record."""
    return {
        "name": {"given_name": given_name, "surname": surname},
        "email_address": email,
        "payer_id": payer_id,
        "address": {"country_code": country},
    }


def order(order_id="A", status="COMPLETED", created=NOON, updated=NOON, **fields):
    """Build an order record with one purchase unit and a payer; `fields` overrides the defaults."""
    return {
        "id": order_id,
        "status": status,
        "intent": "CAPTURE",
        "create_time": created,
        "update_time": updated,
        "purchase_units": [unit()],
        "payer": payer(),
    } | fields


def with_ingestion_metadata(
    orders: Iterable[Mapping], first_doc_no: int = 1
) -> list[dict]:
    """Add a sequential `doc_no` and shared batch metadata to each order, preserving any values already set."""
    batch_metadata = {"batch_id": "run-1", "ingested_at": utc(2024, 3, 2, 6)}
    return [
        {"doc_no": doc_no, **batch_metadata, **fields}
        for doc_no, fields in enumerate(orders, first_doc_no)
    ]


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def documents(spark: SparkSession, *orders: Mapping) -> DataFrame:
    """Create a `bronze_orders` DataFrame from the orders, adding ingestion metadata."""
    return create_input_df(spark, "bronze_orders", with_ingestion_metadata(orders))


def write_tables(output_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every input table to `output_dir` as Parquet; omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, ())),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)
