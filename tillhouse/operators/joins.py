"""Skew-aware joins that broadcast based on measured size and salt hot keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import checkpoint_to_scratch

# Maximum size of the broadcast side of a join.
BROADCAST_BYTES = 32 * 1024 * 1024
# Keys with more rows than this are split into salt buckets of about this size.
ROWS_PER_GROUP = 10_000
# Approximate maximum number of output rows per pair of salt buckets in a many-to-many join.
PAIRS_PER_GROUP = 50_000
# Maximum number of buckets per key when salting without counting the keys first.
MAX_SALT_BUCKETS = 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_MAX_HOT_KEYS = 10_000
_MAX_GROUPS_PER_TASK = 8


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether `rows` fits within `BROADCAST_BYTES`. This scans the input, so materialize or cache it first."""
    row_bytes = sum(map(_estimate_field_bytes, rows.schema), F.lit(_ROW_OVERHEAD_BYTES))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return (
            F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0))
            + _FIELD_BYTES
        )
    return F.lit(_FIELD_BYTES)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough, or a sort-merge join hint otherwise."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
) -> DataFrame:
    """Use a broadcast join if `right` is small and has one row per key, or `salted_join` otherwise.

    Many-to-many joins are never broadcast, since a hot key's output would be concentrated in the partitions
    holding its left rows. `right` is read more than once, so it should be materialized or cached.
    """
    if not right_id and fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    return salted_join(left, right, keys, how, left_id=left_id, right_id=right_id)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    *,
    left_id: Sequence[str],
    right_id: Sequence[str] = (),
) -> DataFrame:
    """Run a shuffle equi-join, salting the join keys that have many input or output rows.

    A hot key's rows are assigned to salt buckets by hashing the identifying columns `left_id` and `right_id`,
    then replicated so that each pair of left and right buckets has its own salted key. Leave `right_id` empty if
    `right` has one row per key. The keys are counted first, so `left` is read twice.
    """
    if how == "left" and right_id:
        raise ValueError("a left join needs one right row per key")
    hot_keys = F.broadcast(
        _find_hot_keys(left, right if right_id else right.limit(0), keys)
    )
    salted_keys = [*keys, "_left", "_right"]

    def add_salt(
        rows: DataFrame, row_id: Sequence[str], salt_col: str, other_salt_col: str
    ) -> DataFrame:
        joined = rows.join(hot_keys, F.xxhash64(*keys) == F.col("_key_hash"), "left")
        num_buckets, num_other_buckets = (
            F.coalesce(col_name, F.lit(1)) for col_name in (salt_col, other_salt_col)
        )
        salted = joined.withColumn(
            salt_col, F.pmod(F.xxhash64(*keys, *row_id), num_buckets)
        )
        replicated = salted.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), num_other_buckets - 1))
        ).drop("_key_hash")
        # Repartition explicitly: Spark coalesces partitions by input size, regardless of the join's output size.
        return (
            replicated.repartition(
                get_shuffle_partitions(rows.sparkSession), *salted_keys
            )
            if right_id
            else replicated
        )

    salted_left = add_salt(left, left_id, "_left", "_right")
    salted_right = add_salt(right, right_id, "_right", "_left").hint("merge")
    return salted_left.join(salted_right, salted_keys, how).drop("_left", "_right")


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each hot key's hash and the number of salt buckets it needs on each side.

    Only the hottest keys are returned, which bounds the broadcast size. A hot key that is left out accounts for
    less than 1/10,000 of the work and is joined without salting.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    tagged_keys = left.select(key_hash, F.lit(True).alias("is_left")).union(
        right.select(key_hash, F.lit(False))
    )
    max_buckets = _MAX_GROUPS_PER_TASK * get_shuffle_partitions(left.sparkSession)

    def get_bucket_count(row_count: Column, other_row_count: Column) -> Column:
        max_bucket_rows = F.greatest(
            PAIRS_PER_GROUP / F.greatest(other_row_count, F.lit(1)),
            F.sqrt(F.lit(PAIRS_PER_GROUP)),
        )
        required_buckets = F.ceil(
            row_count / F.least(max_bucket_rows, F.lit(ROWS_PER_GROUP))
        )
        return F.greatest(F.least(required_buckets, F.lit(max_buckets)), F.lit(1))

    n_left = F.col("lefts").cast("double")
    n_right = F.col("rights").cast("double")
    key_counts = tagged_keys.groupBy("_key_hash").agg(
        F.count_if("is_left").alias("lefts"),
        F.count_if(~F.col("is_left")).alias("rights"),
    )
    hot_keys = key_counts.where(
        (n_left + n_right > ROWS_PER_GROUP) | (n_left * n_right > PAIRS_PER_GROUP)
    )
    top_keys = hot_keys.orderBy(((n_left + 1) * (n_right + 1)).desc()).limit(
        _MAX_HOT_KEYS
    )
    return checkpoint_to_scratch(
        top_keys.select(
            "_key_hash",
            get_bucket_count(n_left, n_right).alias("_left"),
            get_bucket_count(n_right, n_left).alias("_right"),
        )
    )


def with_group_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    agg_func: Literal["sum", "min", "max"],
    value: Column,
    *,
    row_id: Sequence[str],
) -> DataFrame:
    """Add a per-group aggregate to every row, like a window function but salted to handle skew.

    Each group is split into at most `MAX_SALT_BUCKETS` buckets by a hash of `row_id`, so only the partial
    aggregates are combined in a single task. Rows with a null key are dropped.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*row_id), F.lit(MAX_SALT_BUCKETS))
    )
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        F.call_function(agg_func, value).alias(name)
    )
    final_aggs = partial_aggs.withColumn(
        name, F.call_function(agg_func, F.col(name)).over(Window.partitionBy(*keys))
    )
    return salted.join(final_aggs.hint("merge"), [*keys, "_salt"]).drop("_salt")


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, distributing large counts across tasks.

    Collapsing duplicates into counts before a join and expanding them afterwards keeps them out of the join's
    shuffle. Only rows with large counts are shuffled again.
    """
    count = F.col(count_col)
    is_hot = F.col(count_col) > ROWS_PER_GROUP
    hot_chunks = rows.where(is_hot).withColumn(
        "_first", F.explode(F.sequence(F.lit(1), count, F.lit(ROWS_PER_GROUP)))
    )
    # Set the partition count explicitly, since Spark would size partitions from the rows before they are exploded.
    repartitioned = hot_chunks.repartition(
        get_shuffle_partitions(rows.sparkSession), *hot_chunks.columns
    )
    chunks = rows.where(~is_hot).withColumn("_first", F.lit(1)).union(repartitioned)
    chunk_end = F.least(count, F.col("_first") + (ROWS_PER_GROUP - 1))
    return chunks.withColumn("_first", F.explode(F.sequence("_first", chunk_end))).drop(
        "_first", count_col
    )
