"""Translation outcomes kept current from streams of replies or requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.translation import (merge_replies, outcome_store, translate_into,
                                          translated_store)
from ledgerlake.plans.translation_memory import memory_store, translate_with_memory
from ledgerlake.streaming import batch_name, start

REPLY_DDL = ("reply_id bigint, request_id bigint, attempt int, received_at timestamp, "
             "status int, body string, error string")
REQUEST_DDL = "request_id bigint, text string, src string, dest string, requested_at timestamp"


def outcomes_stream(spark: SparkSession, source: str, checkpoint: str,
                    table_root: str, files_per_batch: int = 100, until_caught_up: bool = True,
                    schema=None) -> StreamingQuery:
    """Upsert per-request reply winners from reply files landing in ``source``.

    A reply replaces the stored outcome only when its (attempt, reply_id) is
    larger, so late replies of earlier attempts change nothing. Read the
    outcomes with ``plans.translation.stored_outcomes(store, requests)``.
    """
    replies = (spark.readStream.schema(schema or REPLY_DDL)
               .option("maxFilesPerTrigger", files_per_batch)
               .parquet(source))
    store = outcome_store(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_replies(store, batch, batch_name(checkpoint, batch_id))

    return start(replies.writeStream.foreachBatch(merge), checkpoint, until_caught_up)


def translation_stream(spark: SparkSession, languages: DataFrame, source: str, checkpoint: str,
                       table_root: str, make_send, files_per_batch: int = 100,
                       until_caught_up: bool = True, schema=None) -> StreamingQuery:
    """Translate request files landing in ``source``; each outcome is written once.

    A micro-batch whose id is already committed is skipped without calling the
    service, so a restart does not resend translated requests.
    """
    requests = (spark.readStream.schema(schema or REQUEST_DDL)
                .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    store = translated_store(spark, table_root)

    def translate(batch: DataFrame, batch_id: int) -> None:
        translate_into(store, batch, languages, make_send, batch_name(checkpoint, batch_id))

    return start(requests.writeStream.foreachBatch(translate), checkpoint, until_caught_up)


def memory_stream(spark: SparkSession, languages: DataFrame, source: str, checkpoint: str,
                  table_root: str, make_send, until_caught_up: bool = True, schema=None,
                  body: Column | None = None) -> StreamingQuery:
    """Translate request files landing in ``source``, reusing every translation stored before.

    Requests must land in the order of requested_at. All files that have landed form one
    batch, so their own order does not matter. Another stream may go on with the same table.
    """
    requests = spark.readStream.schema(schema or REQUEST_DDL).parquet(source)
    store = memory_store(spark, table_root)

    def translate(batch: DataFrame, batch_id: int) -> None:
        translate_with_memory(store, batch, languages, make_send, batch_name(checkpoint, batch_id),
                              body)

    return start(requests.writeStream.foreachBatch(translate), checkpoint, until_caught_up)
