"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

Every edge points from a node to a smaller node, its parent. Both steps preserve connectivity, and the
algorithm converges in O(log^2 n) rounds with every node pointing to the minimum node of its component.
No task has to collect all the neighbours of a node.
"""

from pyspark.sql import DataFrame

from faultcast.functions.sql import aggregate
from faultcast.operators.joins import Lookup
from faultcast.storage import materialize, store_with_metrics


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have a parent and at least one other edge, with their minimum parent as ``lowest``."""
    endpoints = links.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    degrees = aggregate(
        endpoints,
        ["node"],
        {"lowest": "min(parent)", "n_parents": "count(parent)", "n_rows": "count(*)"},
    )
    return degrees.filter("n_parents > 0 AND n_rows > 1")


def _large_star(links: DataFrame, unsettled: Lookup) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    by_parent = unsettled.attached(links.selectExpr("parent AS node", "node AS child"))
    return by_parent.selectExpr(
        "child", "nvl(lowest, node) AS parent"
    ).withColumnRenamed("child", "node")


def _small_star(links: DataFrame, unsettled: Lookup) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that parent."""
    reparented = unsettled.attached(links).selectExpr(
        "if(parent > lowest, parent, node)", "nvl(lowest, parent)"
    )
    return reparented.toDF("node", "parent")


def connected_components(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return each ``node`` connected to a smaller node, with the minimum connected node as ``component``.

    Nodes missing from the result are their own component. Self-loops and pairs with a null are ignored.
    """
    links = pairs.filter(f"{left} != {right}").selectExpr(
        f"greatest({left}, {right})", f"least({left}, {right})"
    )
    links = links.toDF("node", "parent")
    step = _large_star
    while True:
        links = materialize(links.distinct())
        unconverged, (n_multi_parent, n_intermediate, *sizes) = store_with_metrics(
            _find_unconverged_nodes(links),
            "count_if(n_parents > 1)",
            "count_if(n_rows > n_parents)",
            *Lookup.SIZES,
        )
        if not n_multi_parent and not n_intermediate:
            return links.withColumnRenamed("parent", "component")
        step = (
            _small_star
            if n_multi_parent and (step is _large_star or not n_intermediate)
            else _large_star
        )
        links = step(links, Lookup(unconverged, ["node"], sizes))
