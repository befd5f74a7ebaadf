"""Column profiling and value audits for Silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, TimestampType

from tillhouse.operators.joins import balanced_join


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: null and exact distinct counts, plus empty count and max length for strings.

    The columns are unpivoted into rows, so one scan and one pre-aggregated shuffle cover all of them.
    """
    fields = df.schema.fields
    unpivoted_df = df.select(
        F.posexplode(F.array(*map(_cast_to_string, fields))).alias("position", "value")
    )
    placeholders = df.sparkSession.range(len(fields), numPartitions=1).select(
        "id", F.lit(None), F.lit(0)
    )
    value_counts = unpivoted_df.groupBy("position", "value").count().union(placeholders)

    def count_rows(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    position = F.col("position").cast("int")
    is_string = F.get(
        F.lit([isinstance(field.dataType, StringType) for field in fields]), position
    )
    profile = value_counts.groupBy("position").agg(
        F.get(F.lit(df.columns), position).alias("column_name"),
        F.sum("count").alias("row_count"),
        count_rows(F.col("value").isNull()).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.when(is_string, count_rows(F.col("value") == "")).alias("empty_count"),
        F.when(is_string, F.max(F.length("value"))).alias("max_length"),
    )
    return profile.drop("position")


def _cast_to_string(field: StructField) -> Column:
    # Local time strings would merge distinct timestamps in the hour that repeats when daylight saving time ends.
    is_timestamp = isinstance(field.dataType, TimestampType)
    return (F.unix_micros(field.name) if is_timestamp else F.col(field.name)).cast(
        "string"
    )


def unit_price_audit(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the sold units with an invalid price, category or total for each catalog product.

    Products with no sales are included. Products missing from the catalog are grouped into one row with a null name.
    """
    products = catalog.withColumn("listed_name", F.col("product_name"))
    sales = balanced_join(
        silver, products, ["product_name"], "left", left_id=["order_id", "updated_at"]
    )

    price = F.col("unit_price")
    quantity = F.col("quantity")
    total = F.col("total_amount")
    # The multiplication returns null on overflow; a value that large could not equal the total anyway.
    total_matches = F.try_multiply(price, quantity.cast("decimal(19,0)")).eqNullSafe(
        total
    )
    return (
        sales.unionByName(products, allowMissingColumns=True)
        .groupBy(F.col("listed_name").alias("product_name"))
        .agg(
            F.count(total).alias("units"),
            F.count_if(total.isNotNull() & price.isNull()).alias("missing_price"),
            F.count_if(price < F.col("min_price")).alias("below_range"),
            F.count_if(price > F.col("max_price")).alias("above_range"),
            F.count_if(F.col("product_category") != F.col("category")).alias(
                "wrong_category"
            ),
            F.count_if(price.isNotNull() & quantity.isNotNull() & ~total_matches).alias(
                "total_mismatch"
            ),
        )
    )
