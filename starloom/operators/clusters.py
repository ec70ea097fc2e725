"""Connected components of a link table, and customer ids linked by shared e-mail addresses.

Components are found by alternating two steps on the links until they stop
changing. The first hangs every larger neighbour of a node on the node's
smallest neighbour, the second hangs a node's smaller neighbours, and the node
itself, on the smallest of them. Both keep what is connected and shorten long
chains by about half, so a chain of a thousand nodes settles in some ten rounds
and each component ends as a star around its smallest node.

A step is one grouped minimum, which aggregates partially, and one join on the
node, which adaptive execution splits where a node has very many links: no node's
neighbours are gathered in one task. Each round is checkpointed to the session's
checkpoint folder, so a lost executor costs no more than the round it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.workspace import reliable_checkpoint


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest of the node and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("_low"))
    return both.join(lowest, "a").where(F.col("b") > F.col("a")).select(
        F.col("b").alias("a"), F.least("a", "_low").alias("b")
    ).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """A node and its neighbours below it are linked to the smallest of those neighbours (a > b in every link)."""
    lowest = links.groupBy("a").agg(F.min("b").alias("_low"))
    below = links.join(lowest, "a").where(F.col("b") > F.col("_low")).select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return below.union(lowest.select("a", F.col("_low").alias("b"))).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to.

    ``links`` has two columns of one orderable type, the ends of each link; their
    direction, repeats, links of a node to itself and rows with a null end do not
    matter. Returns (node, label) for each node with a link to another, the
    smallest node of a component included.
    """
    first, second = links.columns
    links = links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"),
                         (F.col(first).isNotNull() & F.col(second).isNotNull()).alias("_whole"))
    links = reliable_checkpoint(links.where(F.col("_whole") & (F.col("a") > F.col("b"))).select("a", "b").distinct())
    state = None
    while True:
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            break
        state = seen
        links = reliable_checkpoint(_hang_smaller(_hang_larger(links)))
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )


def connected_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Label each ``node`` with the smallest node reachable through shared ``link`` values.

    ``edges`` holds (node, link) pairs. Returns (node, label), one row per node.
    """
    edges = reliable_checkpoint(edges.select(node, link).distinct())
    lowest = edges.groupBy(link).agg(F.min(node).alias("_low"))
    labels = component_labels(edges.join(lowest, link).select(node, "_low"))
    return edges.select(node).distinct().join(labels.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("label", node).alias("label")
    )


def email_clusters(records: DataFrame) -> DataFrame:
    """Clusters of customer ids from (customer_id, customer_email text) records.

    Records with a null or empty e-mail take no part; others link by the e-mail
    trimmed of white space at both ends and lower-cased.
    """
    email = F.col("customer_email")
    edges = records.where(email.isNotNull() & (email != F.lit(""))).select(
        "customer_id", F.lower(F.regexp_replace(email, r"^\s+|\s+\z", "")).alias("_email")
    )
    labels = connected_components(edges, "customer_id", "_email")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").cast("int").alias("cluster_id"), "cluster_size"
    )
