"""Request bodies, reply parsing and language codes for a chat-style translation service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MODEL = "gpt-3.5-turbo"
DEFAULT_SRC = "en"
DEFAULT_DEST = "vi"
# System prompt sent with every request; %s are the source and target languages.
SYSTEM_PROMPT = "You are a translator. Translate the following text from %s to %s."
CONTENT_PATH = "$.choices[0].message.content"


def request_body(text: str | Column = "text", src: str | Column = "src",
                 dest: str | Column = "dest", model: str = DEFAULT_MODEL) -> Column:
    """JSON body {"model", "messages": [system prompt, user text]} for one request.

    A null src reads as en and a null dest as vi; the text is carried unchanged
    (``to_json`` escapes quotes and line breaks).
    """
    text, src, dest = (F.col(c) if isinstance(c, str) else c for c in (text, src, dest))
    system = F.format_string(SYSTEM_PROMPT, F.coalesce(src, F.lit(DEFAULT_SRC)),
                             F.coalesce(dest, F.lit(DEFAULT_DEST)))
    messages = F.array(
        F.struct(F.lit("system").alias("role"), system.alias("content")),
        F.struct(F.lit("user").alias("role"), text.alias("content")))
    return F.to_json(F.struct(F.lit(model).alias("model"), messages.alias("messages")))


def _json_object(body: Column) -> Column:
    """``body`` as a VARIANT if all of it is one JSON object, else null.

    The parser stops at the end of the first value. Within brackets, anything that follows
    makes the text invalid or gives a second element, but for a closing bracket; within
    braces, that is invalid too.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"x":'), body, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull()
    return F.when(body.rlike(r"\A[ \t\r\n]*\{") & alone, F.try_variant_get(listed, "$[0]", "variant"))


def reply_content(body: str | Column = "body") -> Column:
    """The string at choices[0].message.content of a JSON-object reply, else null.

    Parsed as a VARIANT, so a number or object at that path is told apart from
    a string, and escaped Unicode is decoded.
    """
    body = F.col(body) if isinstance(body, str) else body
    parsed = _json_object(body)
    at_path = F.try_variant_get(parsed, CONTENT_PATH, "variant")
    return F.when(F.schema_of_variant(at_path) == "STRING",
                  F.try_variant_get(parsed, CONTENT_PATH, "string"))


def reply_problem(body: str | Column = "body", transport_error: str | Column = "error"
                  ) -> Column:
    """Why a reply has no content (null when it has): transport error text and/or a reason."""
    body = F.col(body) if isinstance(body, str) else body
    transport_error = (F.col(transport_error) if isinstance(transport_error, str)
                       else transport_error)
    parsed = _json_object(body)
    service_error = F.try_variant_get(parsed, "$.error.message", "string")
    reason = (F.when(body.isNull(), F.lit("no reply body"))
              .when(parsed.isNull(), F.lit("reply is not a JSON object"))
              .when(service_error.isNotNull(),
                    F.concat(F.lit("service error: "), service_error))
              .otherwise(F.lit("reply has no text at choices[0].message.content")))
    return F.when(reply_content(body).isNull(), F.concat_ws("; ", transport_error, reason))


def normalise_code(code: str | Column, default: str) -> Column:
    """Trim white space, lower-case, and read null or empty as ``default``."""
    code = F.col(code) if isinstance(code, str) else code
    trimmed = F.lower(F.regexp_replace(code, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(default)).otherwise(trimmed)


def blank_text(text: str | Column = "text") -> Column:
    """True when the text is null or only white space."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNull() | text.rlike(r"(?U)^\s*$")
