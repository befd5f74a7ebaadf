"""Product recommendations based on each payer's category affinity and on product popularity.

A product's score is the payer's purchase count in its category times its share of that category's buyers, plus a
prior proportional to its share of all buyers. Products therefore rank the same for every payer within a category,
and a payer's best unpurchased products must be near the top of a few popularity rankings, keyed by the `shelf`
column: one per category they have purchased from, and one global. Only those top candidates are scored, which
gives the same result as scoring every payer-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.functions.times import utc_midnight
from tillhouse.operators.joins import balanced_join
from tillhouse.operators.timeline import Timeline, before, overall
from tillhouse.sources.scratch import checkpoint_to_scratch

# Weight of the global popularity prior, as an equivalent number of the payer's own purchases.
PRIOR_PURCHASES = 4

_ALL_PRODUCTS = ""


def purchases(silver: DataFrame) -> DataFrame:
    """Return the completed Silver rows that have a payer ID, product name and creation timestamp."""
    has_required_fields = (
        non_empty("payer_id")
        & non_empty("product_name")
        & F.col("created_at").isNotNull()
    )
    return silver.where(F.col("is_completed") & has_required_fields)


def recommend(silver: DataFrame, cutoff: date, top_k: int = 5) -> DataFrame:
    """For each payer with a purchase before `cutoff`, return the `top_k` products they had not yet purchased."""
    purchased = checkpoint_to_scratch(
        purchases(silver)
        .where(F.col("created_at") < utc_midnight(cutoff))
        .groupBy("payer_id", "product_name")
        .agg(
            F.count("*").alias("purchases"),
            F.max(F.nullif("product_category", F.lit(""))).alias("category"),
        )
    )
    product_ranks = checkpoint_to_scratch(_rank_products_by_category(purchased))
    payer_categories = (
        balanced_join(
            purchased,
            product_ranks.select("product_name", "shelf"),
            ["product_name"],
            left_id=["payer_id"],
        )
        .groupBy("payer_id", "shelf")
        .agg(F.count("*").alias("owned"), F.sum("purchases").alias("purchases"))
    )
    # Take enough ranks to leave `top_k` candidates even if all the payer's purchased products rank highest.
    candidate_ranks = payer_categories.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("owned") + (top_k - 1)))
    )
    affinity = F.when(
        F.col("shelf") != _ALL_PRODUCTS, F.col("purchases") / F.col("shelf_buyers")
    ).otherwise(0)
    score = F.col("buyers") * (affinity + PRIOR_PURCHASES / max(purchased.count(), 1))
    top_products = balanced_join(
        candidate_ranks, product_ranks, ["shelf", "place"], left_id=["payer_id"]
    )
    candidates = (
        top_products.select(
            "payer_id",
            "product_name",
            score.alias("score"),
            F.lit(False).alias("is_owned"),
        )
        .union(purchased.select("payer_id", "product_name", F.lit(None), F.lit(True)))
        .groupBy("payer_id", "product_name")
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .where(~F.col("is_owned"))
    )
    position = F.row_number().over(
        Window.partitionBy("payer_id").orderBy(F.desc("score"), "product_name")
    )
    ranked = candidates.select("payer_id", position.alias("position"), "product_name")
    return ranked.where(F.col("position") <= top_k)


def count_payers_with_hits(
    recommendations: DataFrame, silver: DataFrame, cutoff: date
) -> int:
    """Count the payers who purchased one of their recommended products on or after `cutoff`."""
    holdout = purchases(silver).where(F.col("created_at") >= utc_midnight(cutoff))
    hits = (
        holdout.select("payer_id", "product_name")
        .distinct()
        .join(recommendations, ["payer_id", "product_name"])
    )
    return hits.select("payer_id").distinct().count()


def _rank_products_by_category(purchased: DataFrame) -> DataFrame:
    """Rank products by buyer count, both in their most frequent category and globally. `place` 0 is the most popular."""
    category_counts = purchased.groupBy("product_name", "category").count()
    products = category_counts.groupBy("product_name").agg(
        F.sum("count").alias("buyers"),
        F.max(F.when(F.col("category").isNotNull(), F.struct("count", "category")))[
            "category"
        ].alias("category"),
    )
    ranking_key = F.explode(F.array_compact(F.array("category", F.lit(_ALL_PRODUCTS))))
    exploded = products.select(
        ranking_key.alias("shelf"),
        "product_name",
        "buyers",
        (-F.col("buyers")).alias("rarity"),
    )
    timeline = Timeline.of(
        exploded, ["shelf"], ["rarity", "product_name"], likely_small=True
    )
    return timeline.scan(
        place=before("sum", F.lit(1)), shelf_buyers=overall("sum", F.col("buyers"))
    ).rows
