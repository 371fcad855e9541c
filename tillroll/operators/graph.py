"""Graph computations: the category hierarchy and clusters of linked user records.

Both are iterative and run as DataFrame joins, checkpointed after every
round so the lineage stays one round long.

The hierarchy is climbed by pointer doubling: after round ``i`` every
category knows the ancestor ``2**i`` steps up together with the names and
ids in between, so a tree of depth ``d`` is resolved in ``log2(d)`` rounds.
A chain longer than the number of categories must repeat a category, which
is how cycles are found.

User clusters are connected components of a graph that links each user to
the smallest user sharing a key, a star per key rather than all pairs, so a
key shared by many users adds edges in proportion to them. Components are
found by minimum-label propagation with shortcutting (each label jumps to
its own label's label), which converges in a few rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import cents
from tillroll.functions.text import normalized_email, phone_digits
from tillroll.operators.lines import distinct_lines
from tillroll.session import checkpoint_dir

PATH_SEPARATOR = " > "


def climb_categories(categories: DataFrame) -> DataFrame:
    """For each category: root, depth, path of names from the root, ancestors and how the climb ended.

    ``status`` is ``root`` when the climb reached a category without parent,
    ``broken`` when it stopped at a parent id that names no category, and
    ``cycle`` when it revisits a category. ``ancestors`` lists the distinct
    categories the climb visits, the category itself included.
    """
    spark = categories.sparkSession
    checkpoint_dir(spark)
    nodes = categories.select("category_id", "name", "parent_category_id").dropDuplicates(["category_id"])
    n = nodes.count()
    state = nodes.select(
        F.col("category_id").alias("id"),
        F.col("parent_category_id").alias("ptr"),
        F.col("category_id").alias("top"),
        F.col("name").alias("seg"),
        F.lit(1).alias("len"),
        F.array(F.col("category_id")).alias("anc"),
    ).checkpoint(eager=True)
    known = nodes.select(F.col("category_id").alias("ptr"), F.lit(True).alias("_known"))
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)
    for _ in range(rounds):
        up = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("u_ptr"), F.col("top").alias("u_top"),
                          F.col("seg").alias("u_seg"), F.col("len").alias("u_len"), F.col("anc").alias("u_anc"))
        j = state.join(up, "ptr", "left")
        step = F.col("u_len").isNotNull() & (F.col("len") <= F.lit(n))
        state = j.select(
            "id",
            F.when(step, F.col("u_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(step, F.col("u_top")).otherwise(F.col("top")).alias("top"),
            F.when(step, F.concat_ws(PATH_SEPARATOR, F.col("u_seg"), F.col("seg"))).otherwise(F.col("seg")).alias("seg"),
            F.when(step, F.col("u_len") + F.col("len")).otherwise(F.col("len")).alias("len"),
            F.when(step, F.array_distinct(F.concat(F.col("anc"), F.col("u_anc")))).otherwise(F.col("anc")).alias("anc"),
        ).checkpoint(eager=True)
        if state.join(known, "ptr").where(F.col("len") <= F.lit(n)).limit(1).count() == 0:
            break
    ended = state.join(known, "ptr", "left")
    status = (
        F.when(F.col("ptr").isNull(), "root")
        .when(F.col("_known").isNull(), "broken")
        .otherwise("cycle")
    )
    return ended.select(F.col("id").alias("category_id"), "top", "seg", "len", "anc", status.alias("status"))


def category_paths(categories: DataFrame) -> DataFrame:
    """Root id, depth and ``' > '``-joined path of each category; nulls and ``broken`` for cycles."""
    climbed = climb_categories(categories)
    ok = F.col("status") != "cycle"
    return climbed.select(
        "category_id",
        F.when(ok, F.col("top")).alias("root_id"),
        F.when(ok, F.col("len")).cast("int").alias("depth"),
        F.when(ok, F.col("seg")).alias("path"),
        (F.col("status") != "root").alias("broken"),
    )


def category_tree_rollup(categories: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units and exact sales of each category, on its own and with all its subcategories at any depth."""
    per_product = (
        distinct_lines(lines.select("order_detail_id", "product_id", "quantity", "total_price"))
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("u"), F.sum(cents("total_price")).alias("s"))
    )
    own = (
        products.select("product_id", "category_id").where(F.col("category_id").isNotNull())
        .join(per_product, "product_id")
        .groupBy("category_id").agg(F.sum("u").alias("own_units"), F.sum("s").alias("own_sales"))
    )
    cats = categories.select("category_id").distinct()
    own_all = cats.join(own, "category_id", "left").select(
        "category_id",
        F.coalesce(F.col("own_units"), F.lit(0).cast("bigint")).alias("own_units"),
        F.coalesce(F.col("own_sales"), F.lit(0).cast("decimal(38,2)")).alias("own_sales"),
    )
    contributions = (
        climb_categories(categories).select("category_id", F.explode("anc").alias("ancestor"))
        .join(own_all, "category_id")
        .groupBy("ancestor")
        .agg(F.sum("own_units").alias("subtree_units"), F.sum("own_sales").alias("subtree_sales"))
        .withColumnRenamed("ancestor", "category_id")
    )
    return (
        own_all.join(contributions, "category_id", "left")
        .select(
            "category_id", "own_units", F.col("own_sales").cast("double").alias("own_sales"),
            F.coalesce(F.col("subtree_units"), F.lit(0).cast("bigint")).alias("subtree_units"),
            F.coalesce(F.col("subtree_sales"), F.lit(0).cast("decimal(38,2)")).cast("double").alias("subtree_sales"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of an undirected graph; a component is named by its smallest node.

    ``edges`` has columns ``src`` and ``dst``. Labels start as the node
    itself; each round every node takes the smallest label among itself and
    its neighbours, then jumps to the label of its label. Rounds continue
    until no label changes, which always happens: labels only decrease.
    """
    checkpoint_dir(edges.sparkSession)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")) \
        .checkpoint(eager=True)
    while True:
        offered = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left") \
            .select("node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        jumped = (
            stepped.alias("a")
            .join(stepped.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left")
            .select("node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label"))
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def _star_edges(df: DataFrame, key: str) -> DataFrame:
    """Edges from every user holding a key value to the smallest user holding it."""
    keyed = df.where(F.col(key).isNotNull())
    hubs = keyed.groupBy(key).agg(F.min("user_id").alias("dst"))
    return keyed.join(hubs, key).select(F.col("user_id").alias("src"), "dst").where(F.col("src") != F.col("dst"))


def user_duplicate_clusters(users: DataFrame) -> DataFrame:
    """Users linked, transitively, through a shared normalized e-mail or phone number.

    Returns one row per user in a cluster of two or more, with the cluster's
    smallest user id and its size.
    """
    u = users.select("user_id", normalized_email("email").alias("_email"), phone_digits("phone").alias("_phone"))
    edges = _star_edges(u, "_email").union(_star_edges(u, "_phone"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("cluster_id"), "cluster_size")


_CLIMB_SQL = """
WITH RECURSIVE climb(id, cur, depth, path, visited) AS (
  SELECT category_id, category_id, 1, name, [category_id] FROM product_categories
  UNION ALL
  SELECT c.id, p.category_id, c.depth + 1, p.name || ' > ' || c.path, list_append(c.visited, p.category_id)
  FROM climb c
  JOIN product_categories k ON k.category_id = c.cur
  JOIN product_categories p ON p.category_id = k.parent_category_id
  WHERE NOT list_contains(c.visited, p.category_id)
),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY depth DESC) AS rn FROM climb) WHERE rn = 1),
ended AS (
  SELECT l.*, k.parent_category_id AS next_id,
         CASE WHEN k.parent_category_id IS NULL THEN 'root'
              WHEN NOT EXISTS (SELECT 1 FROM product_categories q WHERE q.category_id = k.parent_category_id)
                THEN 'broken'
              ELSE 'cycle' END AS status
  FROM last l JOIN product_categories k ON k.category_id = l.cur)
"""

CATEGORY_PATHS_SQL = _CLIMB_SQL + """
SELECT id AS category_id,
       CASE WHEN status <> 'cycle' THEN cur END AS root_id,
       CASE WHEN status <> 'cycle' THEN depth END::INT AS depth,
       CASE WHEN status <> 'cycle' THEN path END AS path,
       status <> 'root' AS broken
FROM ended
"""

CATEGORY_TREE_ROLLUP_SQL = _CLIMB_SQL + """,
l AS (SELECT DISTINCT order_detail_id, product_id, quantity, total_price FROM order_details),
own AS (
  SELECT c.category_id, coalesce(sum(l.quantity), 0)::BIGINT AS own_units,
         coalesce(sum(l.total_price::DECIMAL(18,2)), 0) AS own_sales
  FROM product_categories c
  LEFT JOIN products p ON p.category_id = c.category_id
  LEFT JOIN l ON l.product_id = p.product_id
  GROUP BY c.category_id),
pairs AS (SELECT DISTINCT id, unnest(visited) AS ancestor FROM ended)
SELECT o.category_id, o.own_units, o.own_sales::DOUBLE AS own_sales,
       coalesce((SELECT sum(x.own_units) FROM pairs q JOIN own x ON x.category_id = q.id
                 WHERE q.ancestor = o.category_id), 0)::BIGINT AS subtree_units,
       coalesce((SELECT sum(x.own_sales) FROM pairs q JOIN own x ON x.category_id = q.id
                 WHERE q.ancestor = o.category_id), 0)::DOUBLE AS subtree_sales
FROM own o
"""

USER_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE u AS (
  SELECT user_id,
         lower(trim(email, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))) AS e,
         CASE WHEN length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 7
              THEN regexp_replace(phone, '[^0-9]', '', 'g') END AS p
  FROM users),
edges AS (
  SELECT a.user_id AS s, b.user_id AS d FROM u a JOIN u b ON a.e = b.e AND a.user_id <> b.user_id
  UNION
  SELECT a.user_id, b.user_id FROM u a JOIN u b ON a.p = b.p AND a.user_id <> b.user_id),
reach(s, d) AS (
  SELECT s, d FROM edges
  UNION
  SELECT r.s, e.d FROM reach r JOIN edges e ON e.s = r.d)
SELECT s AS user_id, least(s, min(d)) AS cluster_id,
       (count(DISTINCT d) + CASE WHEN bool_or(d = s) THEN 0 ELSE 1 END)::BIGINT AS cluster_size
FROM reach GROUP BY s
"""
