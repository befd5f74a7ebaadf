"""Explicit schemas and allowed values for the order data, so that no job has to infer them."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
# Extra precision for intermediate sums, which may be far larger than the final result.
WIDE_MONEY = DecimalType(28, 2)

# Valid order statuses and accepted currencies.
CREATED, COMPLETED, CANCELLED, REFUNDED = STATUSES = (
    "CREATED",
    "COMPLETED",
    "CANCELLED",
    "REFUNDED",
)
CURRENCIES = ("USD", "EUR", "GBP", "CAD", "AUD")


def record(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PURCHASE_UNIT = record(
    description=STRING,
    category=STRING,
    amount=record(
        currency_code=STRING,
        value=STRING,
        breakdown=record(item_total=record(currency_code=STRING, value=STRING)),
    ),
    quantity=LONG,
    payment_method=STRING,
)

PAYER = record(
    name=record(given_name=STRING, surname=STRING),
    email_address=STRING,
    payer_id=STRING,
    address=record(country_code=STRING),
)

# An order as written by the source system.
ORDER = record(
    id=STRING,
    status=STRING,
    intent=STRING,
    create_time=STRING,
    update_time=STRING,
    purchase_units=ArrayType(PURCHASE_UNIT),
    payer=PAYER,
)

# An order plus its ingestion metadata. One order usually has several documents.
DOCUMENT = StructType(
    record(doc_no=LONG, batch_id=STRING, ingested_at=TIMESTAMP).fields + ORDER.fields
)

SILVER = record(
    order_id=STRING,
    order_status=STRING,
    intent=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    product_name=STRING,
    product_category=STRING,
    quantity=LONG,
    payment_method=STRING,
    currency=STRING,
    total_amount=MONEY,
    unit_price=MONEY,
    payer_name=STRING,
    payer_email=STRING,
    payer_id=STRING,
    country_code=STRING,
    is_completed=BOOLEAN,
    is_refunded=BOOLEAN,
    revenue=MONEY,
)

API_RESPONSE = record(
    response_no=LONG,
    order_id=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)
