"""Graph algorithms for traversing links between documents to any depth.

Both algorithms need a number of iterations that is logarithmic in the size of the graph.
Every iteration is written to the shared scratch folder, which truncates the lineage, tolerates executor
loss and gives the optimizer accurate table sizes for the next iteration.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.operators.joins import join_exact
from cargomirror.scratch import (
    checkpoint_reliably,
    get_scratch_folder,
    write_table_with_metrics,
    write_table,
)
from cargomirror.storage import TemporaryFolder

POINTER_JUMPS_PER_ITERATION = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Find each node's root by following ``(node, parent)`` links, with at most one parent per node.

    Returns ``(node, root, hops)`` for every linked node; ``root`` and ``hops`` are null if its path
    leads into a cycle. Uses pointer jumping: each node advances to its target's target from the
    previous iteration, which multiplies the distance covered in each iteration.
    """
    paths = links.selectExpr("node", "parent AS target", "1L AS hops", "false AS ended")
    max_hops = 1
    with TemporaryFolder(get_scratch_folder(links.sparkSession), "roots") as folder:
        paths = write_table(paths, folder / "links")
        while True:
            max_hops *= POINTER_JUMPS_PER_ITERATION + 1
            paths, metrics = write_table_with_metrics(
                _jump_pointers(paths),
                folder / f"reach-{max_hops}",
                unfinished=F.expr("count_if(NOT ended)"),
                deepest=F.expr("coalesce(max(IF(ended, hops, NULL)), 0)"),
            )
            # All paths shorter than max_hops are resolved. If none has max_hops - 1 hops, no
            # longer path can exist, and the unresolved nodes must lead into cycles.
            if metrics["unfinished"] == 0 or metrics["deepest"] < max_hops - 1:
                return checkpoint_reliably(
                    paths.selectExpr(
                        "node",
                        "IF(ended, target, NULL) AS root",
                        "IF(ended, hops, NULL) AS hops",
                    )
                )


def _jump_pointers(paths: DataFrame) -> DataFrame:
    target_paths = paths.toDF("via", "via_target", "via_hops", "via_ended")
    active_paths = paths.filter("NOT ended")
    for _ in range(POINTER_JUMPS_PER_ITERATION):
        active_paths = active_paths.join(
            target_paths, F.expr("target = via"), "left"
        ).selectExpr(
            "node",
            "coalesce(via_target, target) AS target",
            "hops + coalesce(via_hops, 0) AS hops",
            "coalesce(via_ended, true) AS ended",
        )
    return paths.filter("ended").unionByName(active_paths)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the endpoints of undirected ``(a, b)`` edges.

    The label is an arbitrary member of the component; self-loops are ignored. Each iteration ranks
    the nodes by a new hash, contracts every node into the minimum-hash node within two hops, and keeps
    only the edges between contracted nodes. Regardless of topology, the graph is expected to shrink by a
    constant factor (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions").
    """
    leader_maps = []
    with TemporaryFolder(
        get_scratch_folder(edges.sparkSession), "components"
    ) as folder:
        for iteration in count():
            distinct_edges = (
                edges.filter("a != b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            edges, metrics = write_table_with_metrics(
                distinct_edges, folder / f"edges-{iteration}", edges=F.count("*")
            )
            if metrics["edges"] == 0:
                break
            leader_maps.append(
                write_table(
                    _find_leaders(edges, iteration), folder / f"leaders-{iteration}"
                )
            )
            for endpoint in ("a", "b"):
                edges_with_leader = join_exact(
                    edges,
                    leader_maps[-1].withColumnRenamed("node", endpoint),
                    [endpoint],
                )
                edges = edges_with_leader.drop(endpoint).withColumnRenamed(
                    "leader", endpoint
                )

        # Propagate labels from the most contracted graph back to the original: each node inherits its leader's label.
        components = edges.toDF("node", "component").filter("false")
        for leader_map in reversed(leader_maps):
            resolved = join_exact(
                leader_map,
                components.withColumnRenamed("node", "leader"),
                ["leader"],
                "left",
            )
            components = resolved.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return checkpoint_reliably(components)


def _find_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader is the minimum-hash node within two hops."""
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    rank_exprs = [
        f"named_struct('rank', xxhash64({endpoint}, {iteration}), 'node', {endpoint})"
        for endpoint in ("node", "neighbour")
    ]
    min_ranks = adjacency.groupBy("neighbour").agg(
        F.expr(f"min(least({', '.join(rank_exprs)})) AS best")
    )
    return (
        join_exact(adjacency, min_ranks, ["neighbour"])
        .groupBy("node")
        .agg(F.expr("min(best).node AS leader"))
    )
