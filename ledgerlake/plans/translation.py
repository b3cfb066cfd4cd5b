"""Translation requests, logged service replies and per-request outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.translation import (DEFAULT_DEST, DEFAULT_MODEL, DEFAULT_SRC,
                                              blank_text, normalise_code, reply_content,
                                              reply_problem, request_body)
from ledgerlake.operators.remote import call_per_row
from ledgerlake.sinks import KeyedTable, write_table

TRANSLATION_REQUEST_CHECK_SQL = r"""
WITH offered AS (SELECT lang_code FROM languages WHERE offered),
norm AS (
  SELECT request_id, text,
         COALESCE(NULLIF(lower(regexp_replace(src, '^\s+|\s+$', '', 'g')), ''), 'en') AS src,
         COALESCE(NULLIF(lower(regexp_replace(dest, '^\s+|\s+$', '', 'g')), ''), 'vi') AS dest
  FROM translation_requests)
SELECT request_id, src, dest,
       CASE WHEN text IS NULL OR regexp_matches(text, '^\s*$') THEN 'no_text'
            WHEN src NOT IN (SELECT lang_code FROM offered) THEN 'bad_src'
            WHEN dest NOT IN (SELECT lang_code FROM offered) THEN 'bad_dest'
            ELSE 'ok' END AS status
FROM norm
"""

DISTINCT_TRANSLATION_REQUESTS_SQL = f"""
WITH checked AS ({TRANSLATION_REQUEST_CHECK_SQL})
SELECT r.text, c.src, c.dest, COUNT(*) AS requests, MIN(r.request_id) AS first_request_id
FROM checked c JOIN translation_requests r USING (request_id)
WHERE c.status = 'ok'
GROUP BY r.text, c.src, c.dest
"""

TRANSLATION_OUTCOMES_SQL = """
WITH latest AS (
  SELECT request_id, COUNT(*) AS attempts,
         arg_max(CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                       AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                      THEN body ->> '$.choices[0].message.content' END,
                 (attempt, reply_id)) AS translation
  FROM translation_replies GROUP BY request_id)
SELECT r.request_id, COALESCE(l.attempts, 0) AS attempts, l.translation,
       l.translation IS NOT NULL AS ok
FROM translation_requests r LEFT JOIN latest l USING (request_id)
"""

TRANSLATION_RETRY_QUEUE_SQL = f"""
WITH checked AS ({TRANSLATION_REQUEST_CHECK_SQL}),
outcomes AS ({TRANSLATION_OUTCOMES_SQL})
SELECT c.request_id, c.src, c.dest, o.attempts
FROM checked c JOIN outcomes o USING (request_id)
WHERE c.status = 'ok' AND NOT o.ok
"""

TRANSLATION_REQUEST_BODIES_SQL = """
SELECT request_id,
       json_object('model', 'gpt-3.5-turbo',
                   'messages', json_array(
                      json_object('role', 'system', 'content',
                                  'You are a translator. Translate the following text from '
                                  || COALESCE(src, 'en') || ' to ' || COALESCE(dest, 'vi') || '.'),
                      json_object('role', 'user', 'content', text)))::VARCHAR AS body
FROM translation_requests
WHERE text IS NOT NULL
"""



def request_bodies(requests: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """(request_id, body) for every request with a text."""
    return (requests.where(F.col("text").isNotNull())
            .select("request_id", request_body(model=model).alias("body")))


def reply_contents(replies: DataFrame) -> DataFrame:
    """(reply_id, request_id, content, error) for every logged reply."""
    return replies.select("reply_id", "request_id", reply_content().alias("content"),
                          reply_problem().alias("error"))


def check_requests(requests: DataFrame, languages: DataFrame, others: Sequence[str] = ()
                   ) -> DataFrame:
    """(request_id, src, dest, status, text) with codes normalised and unsendable ones marked.

    Columns of ``requests`` named in ``others`` follow unchanged.

    status is the first of 'no_text', 'bad_src', 'bad_dest' that applies, else 'ok'.
    """
    offered = languages.where(F.col("offered")).select(
        F.lower(F.col("lang_code")).alias("code")).distinct()
    norm = requests.select(
        "request_id", "text", *others,
        normalise_code("src", DEFAULT_SRC).alias("src"),
        normalise_code("dest", DEFAULT_DEST).alias("dest"))
    src_ok = offered.select(F.col("code").alias("src"), F.lit(True).alias("src_ok"))
    dest_ok = offered.select(F.col("code").alias("dest"), F.lit(True).alias("dest_ok"))
    joined = norm.join(src_ok, "src", "left").join(dest_ok, "dest", "left")
    status = (F.when(blank_text("text"), F.lit("no_text"))
              .when(F.col("src_ok").isNull(), F.lit("bad_src"))
              .when(F.col("dest_ok").isNull(), F.lit("bad_dest"))
              .otherwise(F.lit("ok")))
    return joined.select("request_id", "src", "dest", status.alias("status"), "text", *others)


def split_checked_requests(requests: DataFrame, languages: DataFrame, root: str) -> DataFrame:
    """Write sendable requests to ``root/status=ok`` and the rest to their own status folders."""
    checked = check_requests(requests, languages)
    checked.write.partitionBy("status").parquet(root)
    return (checked.sparkSession.read.schema(checked.schema).parquet(root)
            .select("request_id", "src", "dest", "status"))


def distinct_requests(requests: DataFrame, languages: DataFrame) -> DataFrame:
    """One row per distinct (text, src, dest) among sendable requests, with count and first id.

    Texts are grouped exactly as stored. The partial aggregate ships one row
    per distinct key per task, so a text repeated many times costs one row.
    """
    ok = check_requests(requests, languages).where(F.col("status") == "ok")
    return (ok.groupBy("text", "src", "dest")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.min("request_id").alias("first_request_id")))


def latest_outcomes(replies: DataFrame) -> DataFrame:
    """Per request: reply count and the content of its reply with the largest (attempt, reply_id).
    """
    order = F.struct(F.col("attempt"), F.col("reply_id"))
    return (replies.withColumn("content", reply_content())
            .groupBy("request_id")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max_by(F.struct("content", "attempt", "reply_id"), order).alias("win")))


def outcomes(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """(request_id, attempts, translation, ok) for every request; replies of unknown ids ignored."""
    per_request = latest_outcomes(replies)
    return (requests.select("request_id").join(per_request, "request_id", "left")
            .select("request_id",
                    F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                    F.col("win.content").alias("translation"),
                    F.col("win.content").isNotNull().alias("ok")))


WINNER_DDL = ("request_id bigint, attempts bigint, translation string, "
              "win_attempt int, win_reply_id bigint")


def reply_winners(replies: DataFrame) -> DataFrame:
    """Per request: reply count and the winning reply's (content, attempt, reply_id), flat."""
    return latest_outcomes(replies).select(
        "request_id", "attempts", F.col("win.content").alias("translation"),
        F.col("win.attempt").alias("win_attempt"), F.col("win.reply_id").alias("win_reply_id"))


def merge_replies(store: KeyedTable, replies: DataFrame, batch_id) -> bool:
    """Upsert a batch of replies into the stored per-request winners, once per ``batch_id``.

    A stored request keeps its winning (attempt, reply_id); a new reply
    replaces it only when larger, so late replies of earlier attempts change
    nothing, and attempts add up across batches. Only the request-id ranges
    the batch touches are rewritten.
    """
    if store.has_batch(batch_id):
        return False

    def combine(old: DataFrame | None, batch: DataFrame) -> DataFrame:
        if old is None:
            return batch
        o, b = old.alias("o"), batch.alias("b")
        take_new = F.col("b.request_id").isNotNull() & (
            F.col("o.request_id").isNull()
            | (F.struct(F.col("b.win_attempt"), F.col("b.win_reply_id"))
               > F.struct(F.col("o.win_attempt"), F.col("o.win_reply_id"))))

        def pick(name: str):
            return F.when(take_new, F.col(f"b.{name}")).otherwise(F.col(f"o.{name}")).alias(name)

        return o.join(b, F.col("o.request_id") == F.col("b.request_id"), "full").select(
            F.coalesce(F.col("o.request_id"), F.col("b.request_id")).alias("request_id"),
            (F.coalesce(F.col("o.attempts"), F.lit(0))
             + F.coalesce(F.col("b.attempts"), F.lit(0))).alias("attempts"),
            pick("translation"), pick("win_attempt"), pick("win_reply_id"))

    return store.merge(batch_id, reply_winners(replies), combine)


def outcome_store(spark, root: str, width: int = 1 << 22) -> KeyedTable:
    """The stored per-request reply winners at ``root``, bucketed by request_id."""
    return KeyedTable(spark, root, "request_id", WINNER_DDL, width)


def stored_outcomes(store: KeyedTable, requests: DataFrame) -> DataFrame:
    """(request_id, attempts, translation, ok) for every request, from the stored winners.

    Replies of unknown request ids stay in the store but do not appear here.
    """
    winners = store.current()
    return (requests.select("request_id").join(winners, "request_id", "left")
            .select("request_id", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
                    "translation", F.col("translation").isNotNull().alias("ok")))


def retry_queue(requests: DataFrame, languages: DataFrame, replies: DataFrame) -> DataFrame:
    """Sendable requests whose latest reply carries no translation, with their attempt count."""
    checked = check_requests(requests, languages).where(F.col("status") == "ok")
    done = outcomes(requests, replies)
    return (checked.join(done, "request_id", "inner").where(~F.col("ok"))
            .select("request_id", "src", "dest", "attempts"))


def write_retry_queue(requests: DataFrame, languages: DataFrame, replies: DataFrame,
                      path: str) -> DataFrame:
    return write_table(retry_queue(requests, languages, replies), path, sort_key="request_id")



TRANSLATED_DDL = ("request_id bigint, src string, dest string, status string, "
                  "translation string, error string")


def translate(requests: DataFrame, languages: DataFrame, make_send, model: str = DEFAULT_MODEL,
              max_in_flight: int = 4, retries: int = 0, tasks: int = 16) -> DataFrame:
    """Translate every request through a caller-supplied service, capturing failures per row.

    Requests are checked first; only distinct sendable (text, src, dest)
    groups are sent, so a repeated request costs one call, and each outcome
    is joined back to all of its requests. Unsendable requests get their
    status as the error and no call. A failed call is retried ``retries``
    times. Calls are made by ``tasks`` tasks, ``max_in_flight`` at a time
    in each. Output: request_id, src, dest, status, translation, error.
    """
    checked = check_requests(requests, languages)
    groups = (checked.where(F.col("status") == "ok").select("text", "src", "dest").distinct()
              .repartition(tasks).withColumn("body", request_body(model=model)))
    replies = call_per_row(groups, "body", make_send, max_in_flight, retries=retries)
    results = replies.select("text", "src", "dest",
                             reply_content("response").alias("translation"),
                             reply_problem("response", "call_error").alias("error"))
    joined = checked.join(results, ["text", "src", "dest"], "left")
    error = F.when(F.col("status") != "ok", F.concat(F.lit("not sent: "), F.col("status"))) \
        .otherwise(F.col("error"))
    return joined.select("request_id", "src", "dest", "status", "translation",
                         error.alias("error"))


def translate_into(store: KeyedTable, requests: DataFrame, languages: DataFrame, make_send,
                   batch_id, model: str = DEFAULT_MODEL, max_in_flight: int = 4,
                   retries: int = 0) -> bool:
    """Translate a batch of requests and upsert the outcomes by request_id, once per batch.

    The outcomes are checkpointed in the same job that makes the calls, so the
    service sees each request of a committed batch once; a batch id already
    committed is skipped without calling anything.
    """
    if store.has_batch(batch_id):
        return False

    def replace(old: DataFrame | None, fresh: DataFrame) -> DataFrame:
        if old is None:
            return fresh
        return old.join(fresh.select("request_id"), "request_id", "left_anti").unionByName(fresh)

    fresh = translate(requests, languages, make_send, model, max_in_flight, retries)
    return store.merge(batch_id, fresh, replace)


def translated_store(spark, root: str, width: int = 1 << 22) -> KeyedTable:
    """The stored translation outcomes at ``root``, bucketed by request_id."""
    return KeyedTable(spark, root, "request_id", TRANSLATED_DDL, width)


def resend_queue(store: KeyedTable, requests: DataFrame, languages: DataFrame,
                 queue: DataFrame, make_send, batch_id, model: str = DEFAULT_MODEL,
                 max_in_flight: int = 4, retries: int = 0) -> bool:
    """Send again only the requests listed in ``queue`` (a retry queue) and store the outcomes.

    The queue is a short list of request ids next to the request table; the
    semi-join keeps the full request rows of just those ids, and the outcome
    write applies ``batch_id`` once, like any other translation batch.
    """
    queued = requests.join(queue.select("request_id").distinct(), "request_id", "left_semi")
    return translate_into(store, queued, languages, make_send, batch_id, model, max_in_flight,
                          retries)
