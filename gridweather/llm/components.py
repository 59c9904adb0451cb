"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweather.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; component is the smallest node that links reach.

    Each round a node takes the smallest label among its neighbours, then the
    label of that label, so long chains halve. Rounds go on until no label
    changes. Rows with a null end are ignored; repeated links don't matter.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other").distinct()
    both = pairs.union(pairs.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "component"), "other").select("node", "component")
        least = labels.union(near).groupBy("node").agg(F.min("component").alias("component"))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = (
            least.join(hop, "component", "left")
            .select("node", F.least("component", F.coalesce("further", "component")).alias("component"))
            .join(labels.select("node", F.col("component").alias("before")), "node")
            .checkpoint()
        )
        labels = after.select("node", "component")
        if after.where("component <> before").isEmpty():
            return labels
