"""Flattening nested JSON category trees into path -> key pairs.

Spark schemas cannot recurse, so each tree body is walked once, in pre-order,
inside an Arrow-batched task; a tree is one captured body, so the walk never
needs more than that row. Spark then keeps, per (tree, path), the key of the
last node and the position of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.functions import records
from shelfspark.operators.extract import map_records


def flatten_category_tree(trees: DataFrame, url_col: str = "url", body_col: str = "body",
                          sep: str = "-") -> DataFrame:
    """Every node of every tree as (tree_url, path, key, node_pos, depth).

    Trees are JSON bodies (one leading U+FEFF ignored) with a top-level array
    ``categories`` of nodes carrying ``displayName.zh_TW``, ``shopCategoryKey`` and
    ``children``, to any depth. ``path`` joins the names from the top node down
    with ``sep``; ``node_pos`` is the 1-based pre-order position. When a path
    repeats within a tree, the key of its last node and the position (and depth)
    of its first node are kept.
    """

    def parser(body):
        return records.tree_nodes(body, "categories", ("displayName", "zh_TW"), "shopCategoryKey",
                                  "children", sep)

    nodes = map_records(
        trees.select(F.col(url_col).alias("tree_url"), F.col(body_col).alias("body")), "body", ["tree_url"],
        parser,
        [("node_pos", T.IntegerType()), ("depth", T.IntegerType()), ("path", T.StringType()),
         ("key", T.StringType())],
    )
    return nodes.groupBy("tree_url", "path").agg(
        F.max(F.struct("node_pos", "key")).alias("last"),
        F.min(F.struct("node_pos", "depth")).alias("first"),
    ).select(
        "tree_url", "path",
        F.col("last.key").alias("key"),
        F.col("first.node_pos").alias("node_pos"),
        F.col("first.depth").alias("depth"),
    )
