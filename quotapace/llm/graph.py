"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quotapace.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): the smallest node it can reach.

    Each step takes the smallest root among the neighbours, then that root's
    own root, so a chain of n links needs about log n steps. Every step is
    stored, and it ends when no root changes. An empty table gives none.
    """
    # Both directions come from one computation of the links: a second one may choose other links for the same groups.
    both = stored(links.where("a <> b").select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
                  .distinct())
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                   .select("node", F.least("node", "low").alias("root")))
    while True:
        offered = (both.join(roots, F.col("b") == F.col("node")).groupBy("a")
                   .agg(F.min("root").alias("offered")))
        stepped = (roots.join(offered, F.col("node") == F.col("a"))
                   .select("node", F.col("root").alias("before"), F.least("root", "offered").alias("root")))
        onward = roots.select(F.col("node").alias("at"), F.col("root").alias("beyond"))
        moved = stored(stepped.join(onward, F.col("root") == F.col("at"))
                       .select("node", "before", F.least("root", "beyond").alias("root")))
        roots = moved.select("node", "root")
        if moved.where("root <> before").isEmpty():
            return roots
