"""Connected components of a graph whose links may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footprints.session import store_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``); the root is the least node.

    Each round every node takes the least root among its neighbours and itself, then the
    root of that root, so long chains halve. Rounds are stored in the shared folder and
    end when no root has changed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    both = store_table(both, "component-links")
    roots = store_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("root")), "component-roots")
    while True:
        seen = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        nearer = roots.join(seen, "node").select("node", "root", F.least("root", "near").alias("near"))
        up = roots.select(F.col("node").alias("near"), F.col("root").alias("up"))
        moved = nearer.join(up, "near", "left").select("node", F.col("root").alias("old"), F.least("near", "up").alias("root"))
        moved = store_table(moved, "component-roots")
        roots = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return roots
