"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.llm.steps import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (a, b); the component is its smallest id.

    Each round takes the smallest label among the neighbours and then the label of that
    label, so the number of rounds grows with the logarithm of a component's width. Only one
    count a round reaches the driver. Null ends are ignored.
    """
    found = stored(links.where("a is not null and b is not null").select("a", "b").distinct(), "links")
    both = stored(found.union(found.select("b", "a")), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = stored(labels.join(near, labels["id"] == near["a"]).select(
            "id", F.least("component", "near").alias("next"), F.col("component").alias("before")), "labels")
        jump = lower.select(F.col("id").alias("_id"), F.col("next").alias("_next"))
        moved = stored(lower.join(jump, lower["next"] == jump["_id"]).select(
            "id", F.col("_next").alias("component"), (F.col("_next") != F.col("before")).alias("moved")), "labels")
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
