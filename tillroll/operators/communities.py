"""Groups of products that are bought together more than their sales alone would explain.

Products are nodes, and each order that holds two products adds 1 to the
weight of their link. A grouping is good if its modularity is high: the share
of link weight inside groups, less the share expected if links fell at random
between products with the same sales. A best seller has links to everything,
but no more than expected, so it doesn't pull all groups into one.

Products move, about half of them at a time, to the neighbouring group that
gains most. Groups then become the nodes of a smaller graph, and so on until
modularity no longer rises. Each turn is a few joins over the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.baskets import product_pair_cooccurrence
from tillroll.session import written

LEAST_GAIN = 0.001
MOST_TURNS = 5


def _modularity(links: DataFrame, total: int) -> float:
    """Modularity of the grouping in which every node is a group."""
    nodes = links.groupBy("node").agg(F.sum("weight").alias("volume"),
                                      F.sum(F.when(F.col("node") == F.col("other"), F.col("weight")).otherwise(0)).alias("inside"))
    return nodes.agg(F.sum("inside") / total - F.sum(F.pow(F.col("volume") / total, 2))).first()[0]


def _moved(links: DataFrame, total: int) -> DataFrame:
    """``(node, label)``: the group of each node after all turns."""
    state = written(links.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("label", F.col("node")), "groups")
    nodes, outer, before = state.count(), links.where("node <> other"), None
    for turn in range(MOST_TURNS):
        groups = state.groupBy("label").agg(F.sum("degree").alias("volume"), F.count(F.lit(1)).alias("members"))
        placed = state.join(groups, "label")
        own = placed.select("node", "degree", F.col("label").alias("own"), F.col("members").alias("own_members"))
        # A node may stay where it is, even if no neighbour is there.
        near = outer.join(placed.drop("degree").withColumnRenamed("node", "other"), "other") \
            .select("node", "label", "volume", "members", "weight") \
            .union(placed.select("node", "label", "volume", "members", F.lit(0).cast("bigint"))) \
            .groupBy("node", "label", "volume", "members").agg(F.sum("weight").alias("weight"))
        stays = F.col("label") == F.col("own")
        gain = F.col("weight") - F.col("degree") * (F.col("volume") - F.when(stays, F.col("degree")).otherwise(0)) / total
        # Two single nodes would trade places; only the one with the larger number moves.
        trade = (F.col("members") == 1) & (F.col("own_members") == 1) & (F.col("label") > F.col("own"))
        free = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        state = written(near.join(own, "node").where(stays | (free & ~trade)).groupBy("node").agg(
            F.first("degree").alias("degree"), F.first("own").alias("own"),
            F.max_by("label", F.struct(gain, stays, -F.col("label"))).alias("label")), "groups")
        moves = state.where("label <> own").count()
        if before is not None and moves + before <= nodes // 50:
            break
        before = moves
    return state.select("node", "label")


def modular_groups(links: DataFrame) -> DataFrame:
    """``(node, community)`` of all nodes of ``links`` (``node``, ``other``, ``weight``, each link both ways)."""
    links = written(links, "links")
    found = links.select("node", F.col("node").alias("community")).distinct()
    total = links.agg(F.sum("weight")).first()[0]
    if not total:
        return found
    quality = _modularity(links, total)
    while True:
        labels = _moved(links, total)
        links = written(links.join(labels, "node").withColumnRenamed("label", "_node")
                        .join(labels.toDF("other", "_other"), "other")
                        .groupBy(F.col("_node").alias("node"), F.col("_other").alias("other"))
                        .agg(F.sum("weight").alias("weight")), "links")
        better = _modularity(links, total)
        if better < quality + LEAST_GAIN:
            return found
        quality = better
        found = written(found.join(labels.toDF("community", "_label"), "community")
                        .select("node", F.col("_label").alias("community")), "found")


def product_communities(lines: DataFrame) -> DataFrame:
    """The community of every product that was ever bought with another one, and the number of its products.

    A community is named by its smallest product id.
    """
    pairs = product_pair_cooccurrence(lines, min_orders=1)
    links = pairs.toDF("node", "other", "weight").union(pairs.select("product_b", "product_a", "orders"))
    found = modular_groups(links)
    names = found.groupBy("community").agg(F.min("node").alias("community_id"), F.count(F.lit(1)).alias("products"))
    return found.join(names, "community").select(F.col("node").alias("product_id"), "community_id", "products")
