"""Deduplication that keeps the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], /, **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by `order` (nulls sort lowest), with `aggregates` computed over all its rows.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    payload_cols = [
        name for name in rows.columns if name not in (*keys, *order, *aggregates)
    ]
    latest = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *payload_cols)).alias("_latest"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    passthrough_cols = [name for name in rows.columns if name not in aggregates]
    return latest.select(*keys, "_latest.*", *aggregates).select(
        *passthrough_cols, *aggregates
    )
