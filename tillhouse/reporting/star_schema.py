"""Sales star schema: one fact row per purchase unit, a product dimension and a point-in-time payer dimension."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.lake.history import payer_history
from tillhouse.lake.orders import current_orders
from tillhouse.lake.silver import to_silver
from tillhouse.operators.joins import balanced_join
from tillhouse.operators.timeline import Timeline, before
from tillhouse.sources.scratch import checkpoint_to_scratch
from tillhouse.sources.tables import overwrite

# Surrogate key of each dimension's unknown member, which has null attributes and is referenced by unmatched facts.
UNKNOWN_MEMBER_KEY = 0

_FACT_COLUMNS = (
    "order_id",
    "unit_index",
    "order_status",
    "created_at",
    "currency",
    "total_amount",
)


class IntegrityError(RuntimeError):
    """Raised when a dimension has a duplicate key or a fact references a missing dimension member."""


class SalesStar(NamedTuple):
    """The fact table and its two dimensions."""

    sales: DataFrame
    products: DataFrame
    payers: DataFrame

    def publish(self, location: str) -> "SalesStar":
        """Check key uniqueness and referential integrity, then overwrite the three tables and return them as stored."""
        for key, dimension in (
            ("product_key", self.products),
            ("payer_key", self.payers),
        ):
            if not dimension.groupBy(key).count().where(F.col("count") > 1).isEmpty():
                raise IntegrityError(f"{key} is not unique")
            if (
                not self.sales.select(key)
                .distinct()
                .join(dimension, key, "left_anti")
                .isEmpty()
            ):
                raise IntegrityError(f"a sale has a {key} without a member")
        return SalesStar(
            *(
                overwrite(table, f"{location}/{name}")
                for name, table in self._asdict().items()
            )
        )

    def drill_down(self) -> DataFrame:
        """Join each sale to its product attributes and its payer attributes as of the sale."""
        product_sales = balanced_join(
            self.sales, self.products, ["product_key"], left_id=["order_id"]
        )
        enriched_sales = balanced_join(
            product_sales, self.payers, ["payer_key"], left_id=["order_id"]
        )
        payer_columns = ("payer_key", "payer_id", "version_no", "country_code")
        return enriched_sales.select(
            *_FACT_COLUMNS, *self.products.columns, *payer_columns
        )


def build_sales_star(documents: DataFrame, catalog: DataFrame) -> SalesStar:
    """Build the star schema from the current orders' units, with deterministic surrogate keys in natural key order.

    Products include the catalog and any unlisted products that were sold. Payers are the versions from `payer_history`.
    """
    current_df = to_silver(documents, "doc_no", "unit_index").join(
        current_orders(documents), "doc_no", "left_semi"
    )
    payers = _build_dimension(
        payer_history(documents), "payer_key", ["payer_id", "version_no"]
    )
    units = checkpoint_to_scratch(
        _with_payer_key(
            current_df.select(*_FACT_COLUMNS, "product_name", "payer_id"), payers
        )
    )

    sold_products = (
        units.where(non_empty("product_name")).select("product_name").distinct()
    )
    catalog_products = catalog.select(
        "product_name", F.col("category").alias("catalog_category")
    )
    products = _build_dimension(
        catalog_products.join(sold_products, "product_name", "full"),
        "product_key",
        ["product_name"],
    )
    sales = balanced_join(
        units, products, ["product_name"], "left", left_id=["order_id"]
    )
    keys = ["product_key", "payer_key"]
    return SalesStar(
        sales.fillna(UNKNOWN_MEMBER_KEY, keys).select(*_FACT_COLUMNS, *keys),
        products,
        payers,
    )


def _build_dimension(
    members: DataFrame, surrogate_key: str, natural_key: list[str]
) -> DataFrame:
    numbered_df = (
        Timeline.of(members, [], natural_key, likely_small=True)
        .scan(ahead=before("sum", F.lit(1)))
        .rows
    )
    known_df = numbered_df.select(
        (UNKNOWN_MEMBER_KEY + 1 + F.col("ahead")).alias(surrogate_key), *members.columns
    )
    unknown_df = members.sparkSession.range(
        UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
    ).toDF(surrogate_key)
    return checkpoint_to_scratch(
        known_df.unionByName(unknown_df, allowMissingColumns=True)
    )


def _with_payer_key(units: DataFrame, payers: DataFrame) -> DataFrame:
    """As-of join units to payer versions by unioning them and forward-filling the latest version's key per payer."""
    versions = payers.where(F.col("payer_key") != UNKNOWN_MEMBER_KEY).select(
        "payer_id",
        F.col("valid_from").alias("created_at"),
        F.col("payer_key").alias("starts"),
    )
    # Version rows have a null order id, so they sort before units with the same timestamp.
    sort_columns = ["created_at", "order_id", "unit_index", "starts"]
    timeline = Timeline.of(
        units.unionByName(versions, allowMissingColumns=True),
        ["payer_id"],
        sort_columns,
    )
    return (
        timeline.scan(payer_key=before("max", F.col("starts")))
        .rows.where("starts IS NULL")
        .drop("starts")
    )
