"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A chain
of n edges converges in a number of steps that is polylogarithmic in n, the edge count never grows,
and no task has to hold a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from rillway.operators.skew import salted_join
from rillway.session import materialize
from rillway.sources.scratch import scratch


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    Roots and isolated nodes get no row of their own.
    """
    edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    with scratch(input_edges.sparkSession, "component-steps") as checkpoint:
        edges = checkpoint(_clean_edges(edges))
        while True:
            has_forks, has_chains = _check_star_violations(edges)
            if not has_forks and not has_chains:
                return materialize(edges, "components")
            if has_forks:
                edges = checkpoint(_clean_edges(_small_star(edges)))
            edges = checkpoint(_clean_edges(_large_star(edges)))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbour(edges, "node"), ["node"], "left")
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour, if it has a smaller one."""
    joined = salted_join(edges, _min_neighbour(edges, "root"), ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("least"))


def _check_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple roots, and whether any root has a root itself."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, has_root)")
    node_stats = endpoints.groupBy("node").agg(
        F.sum("has_root").alias("roots"), (F.min("has_root") == 0).alias("is_root")
    )
    forks, chains = node_stats.selectExpr(
        "any(roots > 1)", "any(roots > 0 AND is_root)"
    ).first()
    return bool(forks), bool(chains)


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("node != root").distinct()
