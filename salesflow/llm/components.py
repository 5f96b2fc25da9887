"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import stage


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every linked node.

    ``links`` has ``a`` and ``b``. Every round each node takes the smallest
    component among its neighbours' and then that of its component, which
    halves the remaining distances; rounds end when nothing changes.
    """
    both = stage(links.filter("a <> b").select("a", "b").unionByName(links.filter("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")), "components")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("least"))
        jump = labels.select(F.col("node").alias("least"), F.col("component").alias("further"))
        new = stage(step.join(jump, "least", "left").select("node", "before", F.least("least", "further").alias("component")), "components")
        labels = new.select("node", "component")
        if new.filter("before <> component").isEmpty():
            return labels
