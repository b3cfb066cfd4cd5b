"""Loading sales files continuously as deliveries land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.files import SalesLineStore
from ledgerlake.streaming import batch_name, start

FILE_DDL = ("file_id bigint, path string, format string, encoding string, "
            "modified_at timestamp, content binary")


def sales_files_stream(spark: SparkSession, source: str, checkpoint: str, store_root: str,
                       files_per_batch: int = 100, until_caught_up: bool = True,
                        schema=None
                       ) -> StreamingQuery:
    """Ingest each micro-batch of delivery rows into the SalesLineStore at ``store_root``.

    The store keeps the latest delivery per path, so a later delivery replaces
    the records of an earlier one and an earlier one arriving late changes
    nothing; it applies each batch id once.
    """
    files = (spark.readStream.schema(schema or FILE_DDL)
             .option("maxFilesPerTrigger", files_per_batch)
             .parquet(source))
    store = SalesLineStore(spark, store_root)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, batch_name(checkpoint, batch_id))

    return start(files.writeStream.foreachBatch(ingest), checkpoint, until_caught_up)
