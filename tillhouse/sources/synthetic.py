"""Synthetic order documents for demos and load tests."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import SECONDS_PER_DAY
from tillhouse.operators.joins import balanced_join
from tillhouse.operators.timeline import Timeline, before
from tillhouse.schemas import DOCUMENT, MONEY
from tillhouse.sources.scratch import checkpoint_to_scratch

# The percentage of orders with each status, currency, payment method and payer country.
STATUS_WEIGHTS = {"CREATED": 50, "COMPLETED": 35, "CANCELLED": 10, "REFUNDED": 5}
CURRENCY_WEIGHTS = {"USD": 70, "EUR": 15, "GBP": 8, "CAD": 4, "AUD": 3}
PAYMENT_METHOD_WEIGHTS = {
    "Wallet Balance": 25,
    "Credit Card": 25,
    "Debit Card": 25,
    "Bank Transfer": 25,
}
COUNTRY_WEIGHTS = {"US": 50, "DE": 15, "GB": 15, "FR": 10, "CA": 5, "AU": 5}

ORDERS_PER_PAYER = 5
MAX_QUANTITY = 3
MAX_AGE_DAYS = 365
MAX_UPDATE_MINUTES = 60

_GIVEN_NAMES = ("Ari", "Bo", "Cleo", "Dev", "Eli", "Fen", "Gil", "Hana")
_SURNAMES = ("Ashby", "Brook", "Cole", "Dunn", "Ellis", "Frost", "Gray", "Holt")


def generate_documents(
    catalog: DataFrame,
    count: int,
    batch_id: str,
    uploaded_at: datetime,
    first_doc_no: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Generate an upload of `count` orders from the year before `uploaded_at`, each for one catalog product.

    Random values are derived from a hash of the seed and document number, so the output is deterministic across
    partitionings and task retries. For later uploads, set `first_doc_no` above the numbers already used.
    """
    ordered_catalog = Timeline.of(catalog, [], ["product_name"], likely_small=True)
    products = checkpoint_to_scratch(
        ordered_catalog.scan(product=before("sum", F.lit(1))).rows
    )
    product_count = products.count()
    if product_count == 0:
        raise ValueError("the catalog has no products")

    def random_int(
        salt: str, upper_bound: int | Column, key_col: str = "doc_no"
    ) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key_col), F.lit(upper_bound))

    def weighted_choice(
        salt: str, weights: Mapping[str, int], key_col: str = "doc_no"
    ) -> Column:
        population = [value for value, weight in weights.items() for _ in range(weight)]
        return F.get(
            F.lit(population), random_int(salt, len(population), key_col).cast("int")
        )

    doc_numbers = catalog.sparkSession.range(first_doc_no, first_doc_no + count).toDF(
        "doc_no"
    )
    order_products = balanced_join(
        doc_numbers.withColumn("product", random_int("product", product_count)),
        products,
        ["product"],
        left_id=["doc_no"],
    )
    cents_in_range = (F.col("max_price") - F.col("min_price")).cast("long") * 100 + 1
    orders = order_products.withColumns(
        {
            "price": (
                F.col("min_price")
                + random_int("price", cents_in_range).cast(MONEY) / 100
            ).cast(MONEY),
            "quantity": random_int("quantity", MAX_QUANTITY) + 1,
            "currency": weighted_choice("currency", CURRENCY_WEIGHTS),
            "payer_no": random_int("payer", count // ORDERS_PER_PAYER + 1),
            "updated": int(uploaded_at.timestamp())
            - random_int("age", MAX_AGE_DAYS * SECONDS_PER_DAY),
        }
    )

    def build_money_struct(value: Column, **extra_fields: Column) -> Column:
        return _struct(
            currency_code=F.col("currency"), value=value.cast("string"), **extra_fields
        )

    purchase_unit = _struct(
        description=F.col("product_name"),
        category=F.col("category"),
        amount=build_money_struct(
            F.col("price") * F.col("quantity"),
            breakdown=_struct(item_total=build_money_struct(F.col("price"))),
        ),
        quantity=F.col("quantity"),
        payment_method=weighted_choice("method", PAYMENT_METHOD_WEIGHTS),
    )
    payer = _struct(
        name=_struct(
            given_name=weighted_choice(
                "given name", dict.fromkeys(_GIVEN_NAMES, 1), "payer_no"
            ),
            surname=weighted_choice("surname", dict.fromkeys(_SURNAMES, 1), "payer_no"),
        ),
        email_address=F.format_string("payer%d@example.test", "payer_no"),
        payer_id=F.format_string("%013X", "payer_no"),
        address=_struct(
            country_code=weighted_choice("country", COUNTRY_WEIGHTS, "payer_no")
        ),
    )
    fields = {
        "batch_id": F.lit(batch_id),
        "ingested_at": F.lit(uploaded_at),
        "id": F.format_string("SAMPLE-%012d", "doc_no"),
        "status": weighted_choice("status", STATUS_WEIGHTS),
        "intent": F.lit("CAPTURE"),
        "create_time": _format_iso_timestamp(
            F.col("updated") - 60 * (random_int("delay", MAX_UPDATE_MINUTES) + 1)
        ),
        "update_time": _format_iso_timestamp(F.col("updated")),
        "purchase_units": F.array(purchase_unit),
        "payer": payer,
    }
    return orders.withColumns(fields).select(*DOCUMENT.fieldNames())


def _struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _format_iso_timestamp(unix_seconds: Column) -> Column:
    timestamp_ntz = F.timestamp_add(
        "SECOND", unix_seconds, F.to_timestamp_ntz(F.lit("1970-01-01"))
    )
    return F.concat(
        F.translate(timestamp_ntz.cast("string"), " ", "T"), F.lit("+00:00")
    )
