"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.frames import Materializer
from cartwise.llm.lookups import join_lookup


def connected_components(edge_list: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node.

    The smallest node of each component has no output row. Neighbours are only aggregated or joined,
    never collected, so high-degree nodes need no extra memory. Each iteration is checkpointed with
    ``materialize``, which truncates the lineage and survives executor loss.
    """
    high, low = F.col("high"), F.col("low")
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter(high != low).distinct())
    while True:
        endpoints = edges.select(F.explode(F.array(high, low)).alias("node"), low)
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min(low).alias("least"), F.max(low).alias("most")
            )
        )
        # Converged once every component is a star, i.e. all of its edges share the same lower endpoint.
        if nodes.filter(F.col("least") != F.col("most")).count() == 0:
            return edges.select(high.alias("node"), low.alias("component"))

        min_neighbours = nodes.filter(F.col("least") < F.col("node")).select(
            F.col("node").alias("low"), "least"
        )
        large_star = join_lookup(
            edges, min_neighbours, ["low"], spread_by=["high"], how="left"
        )
        large_star = materialize(
            large_star.select(high, F.coalesce("least", low).alias("low"))
        )
        min_low_by_high = large_star.groupBy("high").agg(F.min(low).alias("least"))
        new_high = F.when(low == F.col("least"), high).otherwise(low)
        small_star = join_lookup(
            large_star, materialize(min_low_by_high), ["high"], spread_by=["low"]
        )
        edges = materialize(
            small_star.select(
                new_high.alias("high"), F.col("least").alias("low")
            ).distinct()
        )
