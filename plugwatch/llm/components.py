"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plugwatch.llm.store import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (a, b) -> (id, component): the smallest id each node reaches.

    Every node points at the smallest node known to be connected to it.  A
    round sends each edge's smaller label to the node and to the label that
    the other end held, then follows pointers one step, so long chains shrink
    geometrically.  Labels live in tables; the driver sees one count a round.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    both = edges.union(edges.select("b", "a"))
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(
        F.least(F.min("b"), F.col("a")).alias("component")), "components")
    while True:
        ends = (edges.join(labels.select(F.col("id").alias("a"), F.col("component").alias("la")), "a")
                .join(labels.select(F.col("id").alias("b"), F.col("component").alias("lb")), "b")
                .where("la <> lb"))
        low = F.least("la", "lb")
        offers = ends.select(F.explode(F.array("a", "b", "la", "lb")).alias("id"), low.alias("offer"))
        best = stored(offers.groupBy("id").agg(F.min("offer").alias("offer")), "component-offers")
        if best.isEmpty():
            return labels
        lowered = labels.join(best, "id", "left").select(
            "id", F.least("component", "offer").alias("component"))
        lowered = stored(lowered, "components")
        jump = lowered.select(F.col("id").alias("component"), F.col("component").alias("next"))
        labels = stored(lowered.join(jump, "component").select(
            "id", F.col("next").alias("component")), "components")
