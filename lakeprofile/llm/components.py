"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprofile.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for every node of the links (a, b), as columns node and component.

    Every pass hands each node the smallest label among its neighbours and
    then follows that label's own label, so long chains settle in few passes.
    Neighbours' labels are combined before the shuffle; all state stays in
    tables. No links give no rows.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(
        edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component")),
        "labels",
    )
    before = None
    while (now := _fingerprint(labels)) != before:
        before = now
        heard = edges.join(labels, edges.b == labels.node).select(F.col("a").alias("node"), "component")
        lowest = saved(heard.union(labels).groupBy("node").agg(F.min("component").alias("component")), "labels")
        onward = lowest.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = saved(lowest.join(onward, "component").select("node", F.col("next").alias("component")), "labels")
    return labels


def _fingerprint(labels: DataFrame) -> object:
    return labels.agg(F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()[0]
