"""Product sales rankings and market basket analysis."""

import math
from fractions import Fraction
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.lake.orders import current_orders
from tillhouse.operators.itemsets import mine_frequent_itemsets
from tillhouse.operators.joins import balanced_join
from tillhouse.schemas import COMPLETED
from tillhouse.sources.scratch import checkpoint_to_scratch


def top_products_per_country(silver: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` products by completed revenue in each payer country."""
    sales = (
        silver.where(F.col("is_completed") & F.col("product_name").isNotNull())
        .groupBy("country_code", "product_name")
        .agg(
            money_sum("total_amount").alias("total_revenue"),
            F.sum(F.coalesce("quantity", F.lit(0))).alias("items_sold"),
        )
    )
    # Spark also applies this limit before the shuffle, so each task sends only its local top N per country.
    position = F.row_number().over(
        Window.partitionBy("country_code").orderBy(
            F.desc("total_revenue"), "product_name"
        )
    )
    ranked = sales.select(
        "country_code",
        position.alias("position"),
        "product_name",
        "total_revenue",
        "items_sold",
    )
    return ranked.where(F.col("position") <= top_n)


def product_pairs(documents: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Return product pairs bought in the same order, with their `lift` (observed over expected co-occurrence)."""
    baskets, basket_count = _build_weighted_baskets(documents)
    products, pairs = islice(mine_frequent_itemsets(baskets, min_baskets), 2)
    items = F.col("items")
    pairs = pairs.select(items[0], items[1], "support").toDF(
        "product_a", "product_b", "baskets_both"
    )
    for side, other_side in ("ab", "ba"):
        supports = products.select(items[0], "support").toDF(
            f"product_{side}", f"baskets_{side}"
        )
        pairs = balanced_join(
            pairs, supports, [f"product_{side}"], left_id=[f"product_{other_side}"]
        )
    lift = (
        F.col("baskets_both")
        * float(basket_count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def frequent_product_sets(
    documents: DataFrame,
    max_size: int = 4,
    min_share: Fraction = Fraction(5, 10_000),
    min_baskets: int = 3,
) -> DataFrame:
    """Return itemsets of two to `max_size` products whose support meets both `min_share` and `min_baskets`."""
    baskets, basket_count = _build_weighted_baskets(documents)
    min_support = max(min_baskets, math.ceil(min_share * basket_count))
    itemsets = reduce(
        DataFrame.union,
        islice(mine_frequent_itemsets(baskets, min_support), 1, max_size),
    )
    return itemsets.select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("support").alias("baskets"),
    )


def _build_weighted_baskets(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct baskets of completed orders, weighted by frequency, and the total basket count."""
    baskets = checkpoint_to_scratch(
        current_orders(documents, "status", "products")
        .where((F.col("status") == COMPLETED) & (F.size("products") > 0))
        .groupBy(F.sort_array("products").alias("items"))
        .agg(F.min("doc_no").alias("basket_id"), F.count("*").alias("weight"))
    )
    return baskets, baskets.agg(F.sum("weight")).first()[0] or 0
