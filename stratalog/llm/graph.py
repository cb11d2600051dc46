"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratalog.llm.tables import work_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member of every linked ``id``'s component, as ``id, component``.

    ``links`` has integer columns ``a`` and ``b``; direction and repeats don't matter,
    and ids without a link to another one aren't returned. Every round hangs each node's
    greater neighbours on its smallest neighbour, then its smaller ones, until all hang on
    their component's smallest member: about log2 of the longest path in rounds. Minima
    are combined before the shuffle, so a node with very many neighbours is no hot spot,
    and each round starts from a written table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        hung = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = work_table(hung, "components")
        least = hung.groupBy("u").agg(F.min("v").alias("m"))
        edges = hung.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work_table(edges.union(least.select("u", "m")).distinct(), "components")
        # The same edges again: nothing moves any more.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
