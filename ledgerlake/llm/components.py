"""Connected components of a link table, by repeated star contraction.

Every round hangs the larger neighbours of each node onto its smallest neighbour, then does
the same for the smaller ones, until each component is a star around its smallest node. Links
are only joined and aggregated, never gathered, and the number of rounds grows with the
logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, work_folder(df.sparkSession, name))


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for links (``a``, ``b``).

    Links may repeat and point either way. Roots and nodes without links to others do not
    appear; links with a null end are ignored.
    """
    down = _stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Stored minima leave the join free to split a node that has very many links.
        low = _stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "links-low")
        large = _stored(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                        .distinct(), "links-large")
        low = _stored(large.groupBy("a").agg(F.min("b").alias("low")), "links-low")
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = _stored(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
