"""Connected components and shortest paths, implemented as iterative joins.

For both, the number of iterations is logarithmic in the length of the longest path. Each iteration
is checkpointed to shared storage, so plans stay small and a lost executor costs at most one
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from quayside.operators.joins import skew_join
from quayside.runtime import ScratchSpace, truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges ``(a, b)``, one row per ``node``.

    Two nodes share a ``component`` if and only if a path connects them; the label is one of the
    component's nodes. Nodes that only have self-loops are omitted.

    Each iteration contracts every node into a nearby one chosen by a reseeded hash, which shrinks
    the graph by a constant factor regardless of topology (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). A node's neighbours are never collected in one task.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.table(_normalize_edges(edges))
        labels = edges.selectExpr("a AS node", "a AS component").limit(0)
        mappings = []
        while not edges.isEmpty():
            mapping = scratch.table(_merge_into_neighbours(edges, seed=len(mappings)))
            mappings.append(mapping)
            edges = scratch.table(
                _normalize_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
            )
        for mapping in reversed(mappings):
            labels = _relabel(mapping, "component", labels)
        return truncate_lineage(labels.select("node", "component"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` has the same three columns, with non-negative costs. ``legs`` is the smallest number
    of edges among the minimum-cost paths.

    A shortest path of more than n legs starts with a shortest path of exactly n legs. Extending
    only those by all known paths doubles the path length covered in each iteration.
    """
    edges = edges.selectExpr(
        "origin", "destination", "bigint(cost) AS cost", "1 AS legs"
    )
    with ScratchSpace(edges.sparkSession) as scratch:
        paths, max_legs = scratch.table(_min_cost_per_pair(edges)), 1
        while not (frontier := paths.filter(col("legs") == max_legs)).isEmpty():
            onward_paths = paths.toDF(
                "via", "destination", "onward_cost", "onward_legs"
            )
            new_paths = (
                frontier.withColumnRenamed("destination", "via")
                .join(onward_paths, "via")
                .selectExpr(
                    "origin", "destination", "cost + onward_cost", "legs + onward_legs"
                )
            )
            paths, max_legs = (
                scratch.table(_min_cost_per_pair(paths.union(new_paths))),
                max_legs * 2,
            )
        return truncate_lineage(paths)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_into_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbours = (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, near)")
        .groupBy("node")
        .agg(expr(f"min_by(near, xxhash64({seed}, near)) AS near"))
    )
    # Also checking the second hop lets a star graph of any size collapse in one iteration.
    label_sql = (
        f"IF(xxhash64({seed}, near) <= xxhash64({seed}, far), near, far) AS component"
    )
    return skew_join(
        min_neighbours, min_neighbours.toDF("near", "far"), "near"
    ).selectExpr("node", label_sql)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined_df = skew_join(
        df, labels.selectExpr(f"node AS {column}", "component AS _label"), column
    )
    return joined_df.withColumn(column, coalesce("_label", column)).drop("_label")


def _min_cost_per_pair(paths: DataFrame) -> DataFrame:
    return (
        paths.filter("origin <> destination")
        .groupBy("origin", "destination")
        .agg(F.min(struct("cost", "legs")).alias("best"))
        .select("origin", "destination", "best.*")
    )
