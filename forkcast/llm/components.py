"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.columns import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), two long columns.

    Each pass merges every node into the neighbour that comes first in an
    order drawn anew for the pass, and rewrites the links between what is left.
    The links shrink by a constant factor per pass, whatever their shape, and
    only whether any are left reaches the driver. component is one of the nodes.
    """
    links = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    step = 0
    while not links.isEmpty():
        step += 1
        both = links.union(links.select("b", "a"))
        first = F.min(F.struct(F.xxhash64(F.lit(step), F.col("b")).alias("draw"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64(F.lit(step), F.col("a")).alias("draw"), F.col("a").alias("id"))
        parents = stored(both.groupBy("a").agg(first.alias("best"))
                         .select(F.col("a").alias("child"), F.least(own, F.col("best"))["id"].alias("parent")), "parents")
        labels = stored(labels.join(parents, F.col("component") == F.col("child"), "left")
                        .select("node", F.coalesce("parent", "component").alias("component")), "components")
        ends = parents.select(F.col("child").alias("other"), F.col("parent").alias("other_parent"))
        links = stored(links.join(parents, F.col("a") == F.col("child")).join(ends, F.col("b") == F.col("other"))
                       .select(F.least("parent", "other_parent").alias("a"), F.greatest("parent", "other_parent").alias("b"))
                       .where("a != b").distinct(), "links")
    return labels
