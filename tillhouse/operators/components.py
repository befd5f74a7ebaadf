"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows logarithmically with path length, and the edge count never increases. Each edge is stored as a pair of
nodes, `high` and `low`.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import balanced_join, with_group_aggregate
from tillhouse.sources.scratch import checkpoint_to_scratch, temporary_folder
from tillhouse.sources.tables import overwrite


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` in the graph to its `root`, the smallest node in its component.

    Most nodes tend to be leaves whose only edge leads to a smaller node. These are pruned before iterating and
    assigned their neighbour's root at the end.
    """
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        paths = (f"{temp_dir}/{step}" for step in count())
        canonical_edges = edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        distinct_edges = _materialize_edges(canonical_edges, next(paths))
        leaves = checkpoint_to_scratch(
            _find_non_roots(distinct_edges)
            .where(F.col("links") == 1)
            .drop("links")
            .toDF("high", "parent")
        )

        with_parent = balanced_join(
            distinct_edges, leaves, ["high"], "left", left_id=["low"]
        )
        core_edges = overwrite(
            with_parent.where(F.col("parent").isNull()).drop("parent"), next(paths)
        )
        while not _find_non_roots(core_edges).where(F.col("links") > 1).isEmpty():
            core_edges = _materialize_edges(_large_star(core_edges), next(paths))
            core_edges = _materialize_edges(_small_star(core_edges), next(paths))

        leaf_roots = balanced_join(
            leaves,
            core_edges.toDF("parent", "root"),
            ["parent"],
            "left",
            left_id=["high"],
        )
        return checkpoint_to_scratch(
            core_edges.union(
                leaf_roots.select("high", F.coalesce("root", "parent"))
            ).toDF("node", "root")
        )


def _materialize_edges(edges: DataFrame, path: str) -> DataFrame:
    """Write distinct edges without self-loops. This truncates lineage and, unlike a checkpoint, resets size estimates."""
    return overwrite(edges.where(F.col("high") != F.col("low")).distinct(), path)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    low_to_high = F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour"))
    high_to_low = F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour"))
    return edges.select(F.inline(F.array(low_to_high, high_to_low)))


def _find_non_roots(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a smaller neighbour, with their minimum neighbour (`least`) and degree (`links`).

    Once all of them have degree 1, every component is a star centred on its root.
    """
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.count("*").alias("links"))
    )
    return nodes.where(F.col("least") < F.col("node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_endpoint = F.least("node", "neighbour")
    with_min = with_group_aggregate(
        _symmetrize_edges(edges),
        ["node"],
        "low",
        "min",
        min_endpoint,
        row_id=["neighbour"],
    )
    return with_min.where(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("high"), "low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = with_group_aggregate(
        edges, ["high"], "least", "min", F.col("low"), row_id=["low"]
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return with_min.select(new_high.alias("high"), F.col("least").alias("low"))
