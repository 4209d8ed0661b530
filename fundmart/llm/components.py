"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fundmart import storage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named after its smallest node.

    Each round points every node at its smallest neighbour and contracts the links, which
    shrinks the graph quickly; the pointers are then followed back. Rounds are written out, so
    a lost executor repeats one round at most."""
    spark = links.sparkSession
    folder = storage.job_folder(spark, "components")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links-0")
    rounds = []
    while not links.isEmpty():
        k = len(rounds)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select(
            "node", F.least("node", "to").alias("to"))
        near = stored(near, f"near-{k}")
        # Two steps at once: the neighbour's own neighbour is a smaller name for both.
        ahead = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
        pointers = stored(near.join(ahead, "to").select("node", F.col("next").alias("to")), f"pointers-{k}")
        rounds.append(pointers)
        a, b = (pointers.select(F.col("node").alias(c), F.col("to").alias(f"{c}_to")) for c in "ab")
        links = stored(links.join(a, "a").join(b, "b").where("a_to <> b_to")
                       .select(F.greatest("a_to", "b_to").alias("a"), F.least("a_to", "b_to").alias("b"))
                       .distinct(), f"links-{k + 1}")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[-1].withColumnRenamed("to", "component")
    for pointers in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("to"), "component")
        found = pointers.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return found
