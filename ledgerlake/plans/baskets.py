"""Products bought in the same orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.ranking import check_count
from ledgerlake.session import partitions_for, work_folder
from ledgerlake.sinks import write_table

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT OrderID, ProductID FROM order_lines WHERE OrderID IS NOT NULL),
sizes AS (SELECT ProductID, COUNT(*) AS n FROM baskets GROUP BY ProductID),
pairs AS (
  SELECT a.ProductID, b.ProductID AS CompanionID, COUNT(*) AS orders
  FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID
  GROUP BY ALL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ProductID ORDER BY orders DESC, CompanionID) AS place
  FROM pairs)
SELECT ProductID, CompanionID, place, orders, orders / n AS share
FROM ranked JOIN sizes USING (ProductID) WHERE place <= 3
"""


def _first(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group with their ``place``; each task drops the rest of its
    own rows before they are shuffled."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("bigint")
    return df.withColumn("place", place).where(F.col("place") <= k)


def _met(baskets: DataFrame) -> DataFrame:
    """Every two products of an order, both ways, with the number of orders that hold both."""
    met = (baskets.join(baskets.select("OrderID", F.col("ProductID").alias("CompanionID")), "OrderID")
           .where(F.col("ProductID") < F.col("CompanionID"))
           .groupBy("ProductID", "CompanionID").agg(F.count("*").alias("orders")))
    both_ways = F.array(F.struct("ProductID", "CompanionID", "orders"),
                        F.struct(F.col("CompanionID").alias("ProductID"),
                                 F.col("ProductID").alias("CompanionID"), "orders"))
    return met.select(F.inline(both_ways))


def _with_wide_orders(met: DataFrame, baskets: DataFrame, k: int) -> DataFrame:
    """``met`` with the wide orders of ``baskets`` added to its numbers, and with the likeliest
    companions that meet in those alone."""
    members = (baskets.groupBy("ProductID")
               .agg(F.sort_array(F.collect_list("OrderID")).alias("wide")))
    named = members.select("ProductID", "wide", F.xxhash64("wide").alias("class"))
    leaders = _first(named, "class", [F.col("ProductID")], k + 1).drop("place")
    classes = named.groupBy("class").agg(F.first("wide").alias("wide"))
    linked = (classes.select("class", F.explode("wide").alias("OrderID"))
              .join(classes.select(F.col("class").alias("other"), F.explode("wide").alias("OrderID")),
                    "OrderID").groupBy("class", "other").agg(F.count("*").alias("shared")))
    likely = linked.join(leaders.select(F.col("class").alias("other"),
                                        F.col("ProductID").alias("CompanionID")), "other")
    likely = _first(likely, "class", [F.col("shared").desc(), F.col("CompanionID")], k + 1)
    candidates = (named.select("ProductID", "class").join(likely.select("class", "CompanionID"), "class")
                  .where(F.col("ProductID") != F.col("CompanionID"))
                  .select("ProductID", "CompanionID", F.lit(0).cast("bigint").alias("orders")))

    pairs = met.unionByName(candidates).groupBy("ProductID", "CompanionID").agg(
        F.sum("orders").alias("orders"))
    other = members.select(F.col("ProductID").alias("CompanionID"), F.col("wide").alias("other_wide"))
    in_wide = F.coalesce(F.size(F.array_intersect("wide", "other_wide")), F.lit(0))
    return (pairs.join(members, "ProductID", "left").join(other, "CompanionID", "left")
            .select("ProductID", "CompanionID",
                    (F.col("orders") + F.greatest(in_wide, F.lit(0))).alias("orders")))


def bought_together(lines: DataFrame, k: int = 3, wide: int = 1000) -> DataFrame:
    """For every product the ``k`` others that share the most orders with it, ties by smaller id.

    Output: ProductID, CompanionID, place, orders (that hold both) and share (of the orders that
    hold ProductID). Repeated lines of an order count once; lines without an OrderID don't count.

    Orders of up to ``wide`` products are joined with themselves. A wider one, such as a
    placeholder id that gathers a large part of all lines, would give a pair for every two
    products. Products that lie in the same wide orders are alike but for their ids, so only
    the first k + 1 companions of each such class can matter beside those met in other orders.

    The products of every order, and the result, are stored under the checkpoint folder. Both
    are worked out in tasks whose number follows that of lines and of pairs.
    """
    k = max(check_count(k, "k"), 0)
    spark, size = lines.sparkSession, F.col("count")
    with partitions_for(spark, lines.count()):
        baskets = write_table(lines.where(F.col("OrderID").isNotNull()).select("OrderID", "ProductID").distinct(),
                              work_folder(spark, "baskets"))
        pairs, widest = baskets.groupBy("OrderID").count().agg(
            F.sum(F.when(size <= wide, size * (size - 1))), F.max(size)).first()
    with partitions_for(spark, pairs or 0):
        if (widest or 0) > wide:
            wide_orders = baskets.groupBy("OrderID").count().where(size > wide).select("OrderID")
            met = _met(baskets.join(wide_orders, "OrderID", "left_anti"))
            counted = _with_wide_orders(met, baskets.join(wide_orders, "OrderID", "left_semi"), k)
        else:
            counted = _met(baskets)
        best = _first(counted, "ProductID", [F.col("orders").desc(), F.col("CompanionID")], k)
        held = baskets.groupBy("ProductID").agg(F.count("*").alias("held"))
        return write_table(best.join(held, "ProductID").select(
            "ProductID", "CompanionID", "place", "orders", (F.col("orders") / F.col("held")).alias("share")),
            work_folder(spark, "bought-together"))
