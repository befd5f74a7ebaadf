"""Column expressions over arrays of spans. A span is a struct of `start` and `end`: zero-based, end exclusive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import bind_once


def span(start: Column, end: Column) -> Column:
    """Build a span struct, casting both offsets to long."""
    return F.struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order. A null array gives an empty array.

    With starts and ends sorted independently, a merged span ends exactly where the next start exceeds the current end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    sorted_bounds = (
        F.sort_array(F.coalesce(spans[field], F.array())).alias(field)
        for field in ("start", "end")
    )
    return bind_once(F.struct(*sorted_bounds), merge_sorted_bounds)


def gaps(merged_spans: Column, length: Column) -> Column:
    """Return the uncovered spans of a sequence: one before each merged span and one after the last, even if empty."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), merged_spans["end"]),
        F.concat(merged_spans["start"], F.array(length)),
        span,
    )


def total_length(merged_spans: Column) -> Column:
    """Return the total length of the merged spans."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def slice_array(array: Column, bounds: Column) -> Column:
    """Return the array elements within the span `bounds`."""
    return F.slice(
        array,
        (bounds["start"] + 1).cast("int"),
        (bounds["end"] - bounds["start"]).cast("int"),
    )


def slice_bytes(content: Column, bounds: Column) -> Column:
    """Return the bytes of a binary value within the span `bounds`."""
    return F.substring(
        content,
        (bounds["start"] + 1).cast("int"),
        (bounds["end"] - bounds["start"]).cast("int"),
    )
