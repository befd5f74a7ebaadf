"""Mix sources using Pfair scheduling, so that every prefix of the output follows the target weights.

Based on Baruah, Cohen, Plaxton and Varvel, "Proportionate Progress" (1996): block j (zero-based) of a source with
weight w is released at slot floor(j / w) and due by slot ceil((j + 1) / w). Each slot is assigned to the released block
with the earliest deadline. This keeps every source less than one block ahead of or behind its target.

With weights expressed as integer shares, the schedule repeats with a period equal to their sum. Only one period is
computed slot by slot; each document's position is then derived arithmetically. Implemented entirely with built-in Spark
functions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import bind_once
from tillhouse.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    pack_rows,
    document_key,
    unpack_rows,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import stored

# Maximum sum of shares. Bounds the number of sources and the size of the broadcast schedule.
MAX_PERIOD = 20_000

PLACEMENT_COLUMNS = [
    "position",
    "slot",
    "block",
    "release",
    "deadline",
    "epoch",
    "target_weight",
]

_BUCKETS_PER_TASK = 8

Shares = Mapping[str | None, int]


def compute_temperature_shares(
    documents: DataFrame, exponent: float = 0.7, resolution: int = 1000
) -> Shares:
    """Compute shares proportional to each `source`'s document count raised to `exponent`, flattening the distribution.

    Shares sum to roughly `resolution`, and every source gets at least one. Null is treated as a separate source.
    """
    source_counts = documents.groupBy("source").count().limit(MAX_PERIOD + 1).collect()
    if len(source_counts) > MAX_PERIOD:
        raise ValueError(
            f"more than {MAX_PERIOD} sources cannot be scheduled; group them first"
        )
    total = sum(count**exponent for _, count in source_counts)
    return {
        source: max(1, round(resolution * count**exponent / total))
        for source, count in source_counts
    }


def mix_sources(
    documents: DataFrame,
    shares: Shares,
    block_size: int = 4,
    slots: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents in blocks of `block_size`, allocating blocks to each `source` according to its share.

    Each source's documents are shuffled using `seed` and repeat in a new `epoch` once exhausted. The output has `slots`
    blocks, which defaults to the minimum needed to include every document.

    Adds the row's output `position`, its block's `slot`, the `block` index within its source, the block's `release` and
    `deadline`, the `epoch`, and the source's `target_weight`. A null source maps to the key None in `shares`, and
    sources without a positive share are excluded. Every row counts as a document regardless of its text, including
    duplicates. Empty input produces empty output. See `llm.documents` for other edge cases and extra columns.
    """
    spark = documents.sparkSession
    sources = sorted(
        (name for name, share in shares.items() if share > 0),
        key=lambda name: (name is None, name or ""),
    )
    period = sum(shares[name] for name in sources)
    if period > MAX_PERIOD or block_size < 1:
        raise ValueError(
            f"blocks need a document, and shares may add up to {MAX_PERIOD} at most"
        )
    stream_lookup = spark.range(1).select(
        F.posexplode(F.lit(sources).cast("array<string>")).alias("stream", "name")
    )
    packed = pack_rows(documents, F.col("source"), *document_key())
    ranked, sizes = _rank_within_streams(
        packed.join(
            F.broadcast(stream_lookup), F.col("source").eqNullSafe(F.col("name"))
        ),
        seed,
    )
    if 0 < sizes.count() < len(sources):
        raise ValueError("every source with a share needs a document")

    schedule = F.broadcast(
        stored(
            _build_period_schedule(spark, [shares[name] for name in sources]),
            "mixing-period",
        )
    )
    share = F.get(
        F.lit([shares[name] for name in sources]).cast("array<long>"), F.col("stream")
    )

    def assign_slots(draws: DataFrame) -> DataFrame:
        """Assign each row a block and slot based on its `draw` index within its stream."""
        blocks = draws.withColumn("block", _floor_div(F.col("draw"), F.lit(block_size)))
        period_slots = blocks.withColumn("turn", F.col("block") % share).join(
            schedule, ["stream", "turn"]
        )
        return period_slots.withColumn(
            "slot", _floor_div(F.col("block"), share) * period + F.col("slot")
        )

    if slots is None:
        last_draws = assign_slots(sizes.withColumn("draw", F.col("size") - 1))
        slots = last_draws.agg(F.coalesce(F.max("slot") + 1, F.lit(0))).first()[0]
    max_draws = _ceil_div(share * slots, F.lit(period)) * block_size
    last_epoch = _floor_div(
        F.greatest(max_draws - 1 - F.col("rank"), F.lit(0)), F.col("size")
    )
    epochs = ranked.join(F.broadcast(sizes), "stream").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    scheduled = assign_slots(
        epochs.withColumn("draw", F.col("epoch") * F.col("size") + F.col("rank"))
    ).withColumns(
        {
            "position": F.col("slot") * block_size + F.col("draw") % block_size,
            "release": _release_slot(F.col("block"), share, period),
            "deadline": _deadline_slot(F.col("block"), share, period),
            "target_weight": share / period,
        }
    )
    return unpack_rows(scheduled.where(F.col("slot") < slots), PLACEMENT_COLUMNS)


def _rank_within_streams(df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their `rank` in each stream's shuffled order, and the `size` of each stream.

    Rows are split into hash-range buckets that are ranked independently, so no task has to hold an entire stream.
    """
    target_buckets = _BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    hashed = df.withColumn("ticket", F.xxhash64(F.lit(seed), *DOCUMENT_KEY_COLUMNS))
    bucketed = hashed.withColumn(
        "bucket", F.shiftright("ticket", 64 - target_buckets.bit_length())
    )
    bucket_counts = bucketed.groupBy("stream", "bucket").count()
    rows_before = F.sum("count").over(
        Window.partitionBy("stream").orderBy("bucket")
    ) - F.col("count")
    offsets = stored(
        bucket_counts.withColumn("rows_before", rows_before), "mixing-offsets"
    )

    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("stream", "bucket").orderBy(
                "ticket", *DOCUMENT_KEY_COLUMNS
            )
        )
        - 1
    )
    ranked = bucketed.withColumn("place", rank_in_bucket).join(
        broadcast_if_small(offsets), ["stream", "bucket"]
    )
    sizes = offsets.groupBy("stream").agg(F.sum("count").alias("size"))
    return (
        ranked.select(
            "_row", "stream", (F.col("rows_before") + F.col("place")).alias("rank")
        ),
        sizes,
    )


def _build_period_schedule(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Schedule one period earliest-deadline-first, mapping each `slot` to a `stream` and its block index (`turn`)."""
    period = sum(shares)
    share_by_stream = F.lit(shares).cast("array<long>")

    def next_block(block_count: Column, stream: Column) -> Column:
        return F.struct(
            _deadline_slot(block_count, share_by_stream[stream], period).alias(
                "deadline"
            ),
            stream.alias("stream"),
            block_count.alias("turn"),
            _release_slot(block_count, share_by_stream[stream], period).alias(
                "release"
            ),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def update_state(selected: Column) -> Column:
            block_counts = F.transform(
                state["served"],
                lambda count, i: count + (i == selected["stream"]).cast("int"),
            )
            assignment = F.struct(
                selected["stream"].alias("stream"), selected["turn"].alias("turn")
            )
            return F.struct(
                block_counts.alias("served"),
                F.concat(state["turns"], F.array(assignment)).alias("turns"),
            )

        released = F.filter(
            F.transform(state["served"], next_block),
            lambda block: block["release"] <= slot,
        )
        return bind_once(F.array_min(released), update_state)

    state_type = (
        "struct<served: array<int>, turns: array<struct<stream: int, turn: int>>>"
    )
    initial_state = F.struct(F.array_repeat(F.lit(0), len(shares)), F.array()).cast(
        state_type
    )
    assignments = F.aggregate(
        F.slice(F.sequence(F.lit(0), F.lit(period)), 1, period),
        initial_state,
        schedule_slot,
    )["turns"]
    return (
        spark.range(0, 1, 1, 1)
        .select(F.posexplode(assignments).alias("slot", "served"))
        .select("slot", "served.*")
    )


def _release_slot(block: Column, share: Column, period: int) -> Column:
    return _floor_div(block * period, share)


def _deadline_slot(block: Column, share: Column, period: int) -> Column:
    return _ceil_div((block + 1) * period, share)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)
