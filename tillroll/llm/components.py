"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for each node of ``links`` (``a``, ``b``).

    In each round every node takes the smallest label among its neighbours'
    and then its label's label, which halves the distance to go. Labels are
    written after each round; only the number of changes reaches the driver.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        hooked = labels.join(near, labels["node"] == near["a"]).select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        further = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = saved(hooked.join(further, "component").select("node", F.col("next").alias("component"), "before"), "labels")
        if new.where("component != before").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
