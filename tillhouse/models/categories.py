"""Predict a product's category from its name using a decision list.

Each feature of a name (every word, plus the full name) maps to the category it most often occurs with. The most
reliable feature determines the prediction, so filler words in a long description cannot outweigh an informative one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import folded, non_empty
from tillhouse.functions.times import utc_midnight
from tillhouse.operators.joins import balanced_join
from tillhouse.sources.scratch import checkpoint_to_scratch


def impute_categories(silver: DataFrame, cutoff: date) -> DataFrame:
    """Predict a category for each product name, training on rows before `cutoff`.

    `units_missing` counts the units with that name that have no category.
    """
    has_category = non_empty("product_category")
    is_training_row = has_category & (F.col("created_at") < utc_midnight(cutoff))
    sales = checkpoint_to_scratch(
        silver.where(non_empty("product_name"))
        .groupBy(
            "product_name",
            F.when(is_training_row, F.col("product_category")).alias("category"),
        )
        .agg(
            F.count("*").alias("units"),
            F.count_if(~has_category).alias("units_missing"),
        )
    )
    training = sales.where(F.col("category").isNotNull())
    fallback_category = (
        training.groupBy("category")
        .agg(F.sum("units").alias("units"))
        .agg(_best_category("units"))
        .first()[0]
    )

    names = sales.groupBy("product_name").agg(
        F.sum("units_missing").alias("units_missing")
    )
    # Use a surrogate key: repeating the name for each exploded word would take space quadratic in its length.
    names = checkpoint_to_scratch(
        names.withColumn("name_no", F.monotonically_increasing_id())
    )
    features = names.select(
        "name_no", F.explode(_hash_name_features("product_name")).alias("clue")
    )
    matched = balanced_join(
        features,
        checkpoint_to_scratch(fit_decision_list(training)),
        ["clue"],
        "left",
        left_id=["name_no"],
    )
    prediction = F.coalesce(
        _best_category("reliability"), F.lit(fallback_category).cast("string")
    )
    predictions = matched.groupBy("name_no").agg(prediction.alias("predicted_category"))
    return names.join(predictions.hint("merge"), "name_no").drop("name_no")


def fit_decision_list(training: DataFrame) -> DataFrame:
    """Learn the top `category` and `reliability` of each feature (`clue`) from names, categories and `units`.

    Votes are weighted by the square root of a name's units. A best seller's usual label therefore outweighs its label
    noise, but that product alone does not determine the category of a word that many products share.
    """
    votes = (
        training.withColumn("clue", F.explode(_hash_name_features("product_name")))
        .groupBy("clue", "category")
        .agg(F.sum(F.floor(F.sqrt("units"))).alias("votes"))
    )
    return votes.groupBy("clue").agg(
        _best_category("votes").alias("category"),
        (F.max("votes") / (F.sum("votes") + 1)).alias("reliability"),
    )


def _hash_name_features(name_column: str) -> Column:
    """Hash the full name and each distinct word in it, ignoring ASCII case and surrounding spaces."""
    words = F.array_distinct(
        F.regexp_extract_all(folded(name_column), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    return F.array_append(
        F.transform(words, lambda word: F.xxhash64(word)),
        F.xxhash64(F.lit("name"), folded(name_column)),
    )


def _best_category(score_column: str) -> Column:
    """Return an aggregate that selects the highest-scoring row's `category`, breaking ties by the greatest category."""
    return F.max(F.struct(score_column, "category"))["category"]
