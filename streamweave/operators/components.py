"""Connected components of a graph, given as edges or as (node, link) memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A small graph goes through many steps; with few edges in each task, these would leave
# thousands of files of a few bytes.
TASK_EDGES = 1 << 15


def _stars(edges: DataFrame, centre: DataFrame) -> DataFrame:
    """Hang every neighbour of `u` on the least node known around `u`.

    The centres are checkpointed first: both join sides are then plain shuffles, so
    adaptive execution can split the partition of a node that very many others touch.
    """
    return edges.join(centre.checkpoint(), "u")


def edge_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges`, which has columns `a` and `b`.

    The component is the least node reachable. Alternates two steps until nothing
    changes: every node hangs its greater neighbours on the least node around it, then
    its lesser ones. Paths shorten geometrically, so a long chain takes few rounds.
    Edges with a null end and self-loops of otherwise unknown nodes are ignored. There are
    never more edges than at the start, whose number decides how many tasks a step has.
    """
    up = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    edges = edges.where("a <> b").select(*up).distinct().checkpoint()
    tasks = 1 + edges.count() // TASK_EDGES
    edges = edges.coalesce(tasks)
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).coalesce(tasks)
        large = _stars(both, least).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks).distinct()
        large = large.coalesce(tasks).checkpoint()
        least = large.groupBy("u").agg(F.min("v").alias("m")).coalesce(tasks)
        small = _stars(large, least).where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
        edges = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().coalesce(tasks).checkpoint()
        fresh = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if fresh == state:
            break
        state = fresh
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the least node id of its connected component.

    `nodes` has column `node`; `links` has (`node`, `link`): nodes sharing a link
    value are connected. Every node of a link is tied to the link's least node, found
    by an aggregation that combines map-side, and the ties are followed to any depth.
    """
    memberships = links.select("node", "link").where("node is not null and link is not null").distinct().checkpoint()
    least = memberships.groupBy("link").agg(F.min("node").alias("b")).checkpoint()
    ties = memberships.join(least, "link").select(F.col("node").alias("a"), "b")
    found = edge_components(ties).withColumnRenamed("component", "label")
    return (
        nodes.select("node").distinct().join(found, "node", "left")
        .select("node", F.coalesce("label", "node").alias("label"))
    )
