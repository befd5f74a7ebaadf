"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import broadcast_if_small
from tillhouse.sources.scratch import checkpoint_to_scratch

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    strata_cols: Sequence[str],
    id_col: str,
    downsample_factor: int,
    seed: int,
) -> DataFrame:
    """Sample `ceil(stratum_size / downsample_factor)` rows from each stratum and add a `stratum_size` column.

    Selects the rows with the lowest seeded hash of the unique `id_col`, so the result is independent of row order
    and partitioning. To avoid sorting a whole stratum, a histogram of the hashes' leading bits determines how many
    rows to take from each bucket, and only buckets that contribute rows are ranked.
    """
    hashed = checkpoint_to_scratch(
        df.withColumn("_stratum", F.struct(*strata_cols))
        .withColumn("_ticket", F.xxhash64(F.lit(seed), id_col))
        .withColumn("_bucket", F.shiftright("_ticket", 64 - _BUCKET_BITS))
    )
    stratum_window = Window.partitionBy("_stratum")
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = F.call_function(
        "div", stratum_size + (downsample_factor - 1), F.lit(downsample_factor)
    )
    bucket_offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    quotas = checkpoint_to_scratch(
        hashed.groupBy("_stratum", "_bucket")
        .count()
        .select(
            "_stratum",
            "_bucket",
            stratum_size.alias("stratum_size"),
            (sample_size - bucket_offset).alias("_quota"),
        )
        .where(F.col("_quota") > 0)
    )
    row_number = F.row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_ticket", id_col)
    )
    ranked = hashed.join(
        broadcast_if_small(quotas), ["_stratum", "_bucket"]
    ).withColumn("_place", row_number)
    return ranked.where(F.col("_place") <= F.col("_quota")).select(
        *df.columns, "stratum_size"
    )
