"""Running order totals over sales lines arriving as Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.sales import line_total
from ledgerlake.plans.orders import ORDER_TOTALS_DDL
from ledgerlake.sinks import KeyedTable
from ledgerlake.streaming import batch_name, start

LINE_DDL = ("OrderID bigint, ProductID bigint, UnitPrice double, Quantity bigint, "
            "Discount double, OrderDate timestamp")


def order_totals_stream(spark: SparkSession, source: str, checkpoint: str, table_root: str,
                        files_per_batch: int = 100, until_caught_up: bool = True,
                        schema=None
                        ) -> StreamingQuery:
    """Keep (OrderID, Total) in ``table_root`` current while line files land in ``source``.

    The per-order sums are Spark streaming state (no watermark: late rows are
    counted whenever they arrive), kept in the checkpoint's state store. Each
    micro-batch emits the new totals of the orders it touched (update mode),
    and the stored table replaces those keys once per batch id.
    """
    lines = (spark.readStream.schema(schema or LINE_DDL)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    totals = (lines.where(F.col("OrderID").isNotNull()).groupBy("OrderID")
              .agg(F.coalesce(F.sum(line_total()), F.lit(0.0)).alias("Total")))
    store = KeyedTable(spark, table_root, "OrderID", ORDER_TOTALS_DDL)

    def replace(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        if old is None:
            return batch
        return old.join(batch.select("OrderID"), "OrderID", "left_anti").unionByName(batch)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch_name(checkpoint, batch_id), batch, replace)

    writer = totals.writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, until_caught_up)


def stored_totals(spark: SparkSession, table_root: str) -> DataFrame:
    return KeyedTable(spark, table_root, "OrderID", ORDER_TOTALS_DDL).current()
