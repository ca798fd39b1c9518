"""Graph jobs as iterated DataFrame joins: PageRank over page moves and
connected components.

Each iteration is one or two joins and aggregations keyed by node; the
driver only loops and reads one number per round.  Every round ends in a
reliable ``checkpoint()`` in the cluster's shared checkpoint folder, so plans
stay short and a lost executor repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import cut


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Weighted PageRank.  ``edges`` has (src, dst, weight).

    r(q) = (1-d)/N + d * (sum over p->q of r(p) * w(p,q) / out(p) + dangling/N),
    where dangling is the total rank of nodes without out-edges.  Iterates
    until the L1 change of a round is below ``tol``; each round shrinks the
    change by the damping factor, so this point is always reached.  Returns
    (page, rank)."""
    spark = edges.sparkSession
    out = edges.groupBy("src").agg(F.sum("weight").alias("out"))
    links = cut(edges.join(out, "src").select(
        "src", "dst", (F.col("weight") / F.col("out")).alias("p")))
    nodes = cut(links.select(F.col("src").alias("page"))
                 .union(links.select(F.col("dst").alias("page"))).distinct()
                 .join(out.select(F.col("src").alias("page"), F.lit(True).alias("has_out")),
                       "page", "left")
                 .select("page", F.col("has_out").isNotNull().alias("has_out")))
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"))
    ranks = nodes.select("page", F.lit(1.0 / n).alias("rank"), "has_out",
                         F.lit(None).cast("double").alias("old"))
    while True:
        dangling, delta = ranks.agg(
            F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)),
            F.sum(F.abs(F.col("rank") - F.col("old")))).first()
        if delta is not None and delta < tol:
            return ranks.select("page", "rank")
        contrib = (links.join(ranks.select(F.col("page").alias("src"), "rank"), "src")
                   .groupBy(F.col("dst").alias("page"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        ranks = cut(ranks.join(contrib, "page", "left").select(
            "page", (F.lit((1 - damping) / n)
                     + damping * (F.coalesce("c", F.lit(0.0)) + dangling / n)).alias("rank"),
            "has_out", F.col("rank").alias("old")))


def component_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph: one row (node, component)
    per node that has an edge to another node; ``component`` is the smallest
    node of the component.

    Every round merges each node into the neighbour that comes first in a
    random order, new in each round, and keeps only the edges between merged
    nodes.  The number of nodes left falls by a constant factor per round
    whatever the shape of the graph, so long chains need few rounds and all
    rounds together cost little more than the first.  The merges are then
    followed backwards to label every node.  Both sides of each join are plain
    scans, so adaptive execution can split a node with very many edges."""
    spark = edges.sparkSession
    ends = [F.col(a).alias("u"), F.col(b).alias("v")]

    def undirected(pairs: DataFrame) -> DataFrame:
        return cut(pairs.where(F.col("u") != F.col("v"))
                    .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                    .distinct())

    links, merges = undirected(edges.select(*ends)), []
    while not links.isEmpty():
        turn = F.lit(len(merges))

        def order(node):
            return F.struct(F.xxhash64(node, turn).alias("r"), F.col(node).alias("n"))

        both = links.union(links.select("v", "u"))
        merge = cut(both.groupBy("u").agg(F.min(order("v")).alias("first"))
                     .select("u", F.least("first", order("u"))["n"].alias("to")))
        merges.append(merge)
        left = merge.select("u", F.col("to").alias("u_to"))
        right = merge.select(F.col("u").alias("v"), F.col("to").alias("v_to"))
        links = undirected(links.join(left, "u").join(right, "v")
                           .select(F.col("u_to").alias("u"), F.col("v_to").alias("v")))
    if not merges:
        return links.select(F.col("u").alias("node"), F.col("u").alias("component"))
    labels = merges.pop()
    while merges:
        later = labels.select(F.col("u").alias("to"), F.col("to").alias("end"))
        labels = cut(merges.pop().join(later, "to", "left")
                      .select("u", F.coalesce("end", "to").alias("to")))
    smallest = cut(labels.groupBy("to").agg(F.min("u").alias("component")))
    return labels.join(smallest, "to").select(
        F.col("u").alias("node"), F.least("component", "to").alias("component"))


def connected_components(links: DataFrame, node: str = "customer_id",
                         via: str = "address") -> DataFrame:
    """Components of nodes linked through shared ``via`` values.  ``links``
    has one row per (node, via) pair.  Every node is linked to the smallest
    node of each of its ``via`` values.  Returns (node, component, size);
    ``component`` is the smallest node id of the component."""
    spark = links.sparkSession
    pairs = cut(links.select(node, via).distinct())
    first = cut(pairs.groupBy(via).agg(F.min(node).alias("first")))
    found = component_labels(pairs.join(first, via), node, "first")
    labels = cut(pairs.select(node).distinct()
                  .join(found.withColumnRenamed("node", node), node, "left")
                  .select(node, F.coalesce("component", node).alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(node, "component", "size")
