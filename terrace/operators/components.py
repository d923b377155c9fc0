"""Connected components by randomised contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration relabels every node with the lowest-priority node among itself and its neighbours. This
shrinks the graph by a constant factor, so chains of any length converge in a logarithmic number
of iterations and completed components drop out. Each iteration is checkpointed to the shared
scratch directory, so losing an executor recomputes at most its share of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from terrace.functions.names import quoted
from terrace.operators.skew import can_have_hot_keys, skew_join
from terrace.sources.filesystem import ScratchDirectory


def with_hubs(members_df: DataFrame, node_column: str, group_column: str) -> DataFrame:
    """Return the members of multi-node groups, with each group's smallest node as ``hub``.

    ``members_df`` is scanned several times and should be materialised.
    """
    hubs_df = members_df.groupBy(group_column).agg(
        F.min(node_column).alias("hub"), F.max(node_column).alias("_last")
    )
    return skew_join(
        members_df, hubs_df.where("hub != _last").drop("_last"), [group_column], "inner"
    )


def build_star_edges(members_df: DataFrame, node_column: str) -> DataFrame:
    """Build edges (``left``, ``right``) between hubs and members from ``with_hubs`` output.

    A group of n nodes produces n - 1 edges instead of one per pair.
    """
    return members_df.selectExpr(
        "hub AS left", f"{quoted(node_column)} AS right"
    ).where("left != right")


def _to_undirected(edges_df: DataFrame) -> DataFrame:
    endpoints = "least(left, right) AS left", "greatest(left, right) AS right"
    return edges_df.where("left != right").selectExpr(*endpoints).distinct()


def _select_representatives(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Select each node's representative. Iteration 0 ranks by id to collapse stars immediately."""

    def priority_expr(node_column: str) -> str:
        return f"xxhash64('{iteration}', {node_column})" if iteration else node_column

    candidates_df = edges_df.selectExpr(
        "explode(array(left, right)) AS node",
        f"if({priority_expr('left')} <= {priority_expr('right')}, left, right) AS leader",
    )
    return candidates_df.groupBy("node").agg(
        expr(f"min_by(leader, {priority_expr('leader')}) AS leader")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels_df: DataFrame, probe: DataFrame | None
) -> DataFrame:
    """Replace nodes with their representatives. Hot keys found in ``probe`` are not shuffled."""
    mapping_df = labels_df.selectExpr(f"node AS {column}", "leader AS _new_name")
    if probe is None:
        joined_df = df.join(mapping_df, column, "left")
    else:
        joined_df = skew_join(df, mapping_df, [column], probe=probe)
    return joined_df.withColumn(column, coalesce("_new_name", column)).drop("_new_name")


def connected_components(edges_df: DataFrame, scratch: ScratchDirectory) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (smallest node id) and its ``size``."""
    edges_df, edge_count = scratch.store_counted(_to_undirected(edges_df))
    iterations: list[tuple[DataFrame, bool]] = []
    while edge_count or not iterations:
        is_large = can_have_hot_keys(scratch.spark, edge_count)
        labels_df = scratch.store(_select_representatives(edges_df, len(iterations)))
        iterations.append((labels_df, is_large))
        probe = edges_df if is_large else None
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "left", labels_df, probe),
            "right",
            labels_df,
            probe,
        )
        edges_df, edge_count = scratch.store_counted(_to_undirected(contracted_df))

    # Propagate labels in reverse so each join is only as large as the graph at that iteration.
    roots_df, _ = iterations.pop()
    for iteration, (labels_df, is_large) in reversed(list(enumerate(iterations))):
        roots_df = _relabel_nodes(
            labels_df, "leader", roots_df, labels_df if is_large else None
        )
        if is_large or iteration == 0:
            roots_df = scratch.store(roots_df)
    components_df = roots_df.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return skew_join(roots_df, components_df, ["leader"], "inner").drop("leader")
