"""Graph algorithms whose iteration count is logarithmic in the length of the longest path.

Each iteration is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burbuja.operators.joins import flag_matches, lookup_join
from burbuja.sources.scratch import materialize, replace_materialized


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the final ``target`` of its chain and the distance in ``n_steps``.

    Each input node links to one target. Both results are null if the chain enters a cycle. Uses
    pointer jumping, which doubles the distance covered per iteration. Every iteration resolves at
    least one node of any unresolved finite chain, so only cycles remain once progress stops.
    """
    source_nodes = links.select(F.col("node").alias("target"))
    paths = materialize(
        flag_matches(
            links.selectExpr("node", "target", "1L AS n_steps"),
            source_nodes,
            "target",
            "open",
        )
    )
    n_open = paths.filter("open").count()
    prev_n_open = None
    while n_open not in (0, prev_n_open):
        next_hops = paths.selectExpr(
            "node AS target", "struct(target, n_steps, open) AS onward"
        )
        extended_paths = lookup_join(
            paths.filter("open"), next_hops, "target"
        ).selectExpr(
            "node",
            "onward.target",
            "n_steps + onward.n_steps AS n_steps",
            "onward.open",
        )
        paths = replace_materialized(
            paths, paths.filter("NOT open").unionByName(extended_paths)
        )
        n_open, prev_n_open = paths.filter("open").count(), n_open
    return paths.selectExpr(
        "node", "if(open, NULL, target) AS target", "if(open, NULL, n_steps) AS n_steps"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` has the columns ``a`` and ``b``. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase
    the edge count or collect a node's neighbours in a single task.
    """
    directed = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = materialize(directed.distinct())
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _large_star(edges))
        edges = replace_materialized(edges, _small_star(edges))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup_join(edges, min_neighbours, "root", "left")
    return joined.selectExpr("node", "coalesce(smallest, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(edges, _smallest_neighbours(edges), "node")
    relinked = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return relinked.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root with no parent or a leaf of exactly one root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("hangs").alias("hangs"), F.count("*").alias("n")
    )
    return nodes.filter("hangs AND n > 1").isEmpty()
