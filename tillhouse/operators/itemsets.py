"""Exact, Apriori-style mining of frequent itemsets of bounded size.

MLlib's FP-growth cannot limit itemset size, so a few large baskets with many items in common make it generate
billions of itemsets. Here only frequent itemsets are extended, one frequent item at a time.

Large baskets, however many there are, are counted with bitmaps instead of being fully expanded into itemsets. Each
item has a bitmap of the large baskets that contain it, stored as one row per 64-bit word. A candidate's support in
large baskets comes from the intersection of its items' bitmaps.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import balanced_join, salted_join
from tillhouse.sources.scratch import checkpoint_to_scratch

# Baskets with more items than this are treated as large and counted with bitmaps.
GIANT_SIZE = 200

# Weight is part of the key, so all baskets in a bitmap word have the same weight.
_BITMAP_WORD_KEY = ["word", "weight"]


def mine_frequent_itemsets(baskets: DataFrame, min_support: int) -> Iterator[DataFrame]:
    """Yield itemsets of size 1, 2, 3, ... found in at least `min_support` baskets, as sorted `items` and `support`.

    `baskets` must be materialized and have a unique `basket_id`, distinct `items` and a `weight`, the number of
    identical baskets that the row represents. Each size is computed lazily.
    """
    is_large = F.size("items") > GIANT_SIZE
    basket_items = baskets.where(~is_large).select(
        "basket_id", "weight", F.explode("items").alias("name")
    )
    has_large_baskets = not baskets.where(is_large).isEmpty()
    if has_large_baskets:
        bitmaps = checkpoint_to_scratch(_build_item_bitmaps(baskets.where(is_large)))
        basket_items = basket_items.union(
            _get_large_basket_candidates(baskets.where(is_large), bitmaps, min_support)
        )

    candidates = basket_items.select(
        "basket_id", "weight", F.array("name").alias("items")
    )
    for size in count(1):
        supports = candidates.groupBy("items").agg(F.sum("weight").alias("support"))
        if has_large_baskets:
            supports = _add_large_basket_support(
                checkpoint_to_scratch(supports), size, bitmaps
            )
        frequent_itemsets = checkpoint_to_scratch(
            supports.where(F.col("support") >= min_support)
        )
        yield frequent_itemsets
        basket_itemsets = balanced_join(
            candidates,
            frequent_itemsets.select("items"),
            ["items"],
            left_id=["basket_id"],
        )
        candidates = _generate_candidates(basket_itemsets)


def _build_item_bitmaps(large_baskets: DataFrame) -> DataFrame:
    """Build a bitmap of the large baskets containing each item, with one row of `bits` per item `name` and word."""
    indexed = checkpoint_to_scratch(
        large_baskets.sortWithinPartitions("weight").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("number") % 64).cast("int")
    )
    basket_items = indexed.withColumns(
        {"word": F.shiftright("number", 6), "name": F.explode("items")}
    )
    return basket_items.groupBy("name", *_BITMAP_WORD_KEY).agg(
        F.bit_or(bit_mask).alias("bits")
    )


def _bitmap_support() -> Column:
    return F.bit_count("bits") * F.col("weight")


def _get_large_basket_candidates(
    large_baskets: DataFrame, bitmaps: DataFrame, min_support: int
) -> DataFrame:
    """Return items that are frequent in large baskets alone, so itemsets found only there still become candidates.

    Their weight is 0 because the bitmaps already count their support.
    """
    supports = bitmaps.groupBy("name").agg(F.sum(_bitmap_support()).alias("support"))
    frequent_items = checkpoint_to_scratch(
        supports.where(F.col("support") >= min_support).select("name")
    )
    basket_items = large_baskets.select("basket_id", F.explode("items").alias("name"))
    return balanced_join(
        basket_items, frequent_items, ["name"], left_id=["basket_id"]
    ).select("basket_id", F.lit(0), "name")


def _add_large_basket_support(
    supports: DataFrame, size: int, bitmaps: DataFrame
) -> DataFrame:
    """Increase each itemset's support by the weighted count of large baskets that contain all its items."""
    first_items = supports.select("items", F.col("items")[0].alias("name"))
    intersection = salted_join(
        first_items, bitmaps, ["name"], left_id=["items"], right_id=_BITMAP_WORD_KEY
    )
    for index in range(1, size):
        next_items = intersection.withColumn(
            "name", F.col("items")[index]
        ).withColumnRenamed("bits", "so_far")
        joined = balanced_join(
            next_items, bitmaps, ["name", *_BITMAP_WORD_KEY], left_id=["items"]
        )
        intersection = joined.selectExpr(
            "items", *_BITMAP_WORD_KEY, "bits & so_far AS bits"
        ).where("bits != 0")
    combined = supports.union(intersection.select("items", _bitmap_support()))
    return combined.groupBy("items").agg(F.sum("support").alias("support"))


def _generate_candidates(basket_itemsets: DataFrame) -> DataFrame:
    """Generate (k+1)-item candidates from pairs of a basket's frequent k-itemsets that differ only in the last item."""
    prefix = F.slice("items", 1, F.size("items") - 1).alias("stem")
    # Each group's suffixes come from one basket, so the collected list is bounded by that basket's size.
    prefix_groups = basket_itemsets.groupBy("basket_id", "weight", prefix).agg(
        F.sort_array(F.collect_list(F.element_at("items", -1))).alias("endings")
    )
    extensions = (
        checkpoint_to_scratch(prefix_groups.where(F.size("endings") > 1))
        .select(
            "*",
            F.posexplode(F.slice("endings", 1, F.size("endings") - 1)).alias(
                "position", "item"
            ),
        )
        .select(
            "basket_id",
            "weight",
            F.array_append("stem", F.col("item")).alias("stem"),
            F.slice("endings", F.col("position") + 2, F.size("endings")).alias(
                "endings"
            ),
        )
    )
    # Merge identical extensions across baskets. The shuffle also distributes a large basket's extensions across tasks.
    merged = extensions.groupBy("stem", "endings").agg(
        F.min("basket_id").alias("basket_id"), F.sum("weight").alias("weight")
    )
    exploded = merged.select(
        "basket_id", "weight", "stem", F.explode("endings").alias("item")
    )
    return exploded.select(
        "basket_id", "weight", F.array_append("stem", F.col("item")).alias("items")
    )
