"""Read and write plain Parquet tables. Input tables are files or folders named `<table>.parquet` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tillhouse.schemas import (
    API_RESPONSE,
    DATE,
    DOCUMENT,
    BOOLEAN,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    record,
)

TABLE_SCHEMAS = {
    "bronze_orders": DOCUMENT,
    "bronze_files": record(
        upload_no=LONG, path=STRING, uploaded_at=TIMESTAMP, content=STRING
    ),
    "saved_orders": record(
        order_id=STRING, description=STRING, amount=STRING, status=STRING
    ),
    "api_responses": API_RESPONSE,
    "order_requests": record(
        request_no=LONG,
        amount=STRING,
        currency=STRING,
        description=STRING,
        http_status=INT,
        reply=STRING,
    ),
    "lake_listings": record(
        listing_id=LONG,
        layer=STRING,
        path=STRING,
        is_directory=BOOLEAN,
        content_length=LONG,
        modified_at=TIMESTAMP,
    ),
    "product_catalog": record(
        product_name=STRING, category=STRING, min_price=INT, max_price=INT
    ),
    "exchange_rates": record(
        rate_no=LONG, rate_date=DATE, currency=STRING, usd_rate=DecimalType(18, 6)
    ),
}


def read_validated_parquet(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read Parquet with an input table's schema. Raise on missing columns, which would otherwise be read as nulls."""
    schema = TABLE_SCHEMAS[table]
    actual_columns = spark.read.parquet(location).columns
    if missing := [name for name in schema.fieldNames() if name not in actual_columns]:
        raise ValueError(
            f"{location} is no {table} table: it lacks {', '.join(missing)}"
        )
    return spark.read.schema(schema).parquet(location)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table from the data folder."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw order documents."""
    return read_table(spark, data_dir, "bronze_orders")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON file uploads."""
    return read_table(spark, data_dir, "bronze_files")


def overwrite(rows: DataFrame, location: str) -> DataFrame:
    """Overwrite a Parquet table with `rows` and read it back."""
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)
