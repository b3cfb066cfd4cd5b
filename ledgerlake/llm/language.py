"""Language identification by compression.

Every language has a zstandard dictionary of raw sample text. A text is cut into short
segments, each compressed with every dictionary: the language whose dictionary makes the
smallest total is the answer. Segments are short so that the dictionary, not the text before,
supplies the matches. A narrow margin between the two best languages rejects the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.tables import read_table

SEGMENT_BYTES = 2048
UNKNOWN = "und"


def held_out(key: str = "doc_id"):
    """True for the fifth of the rows that nothing is learned from, by the key's CRC-32."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def language_samples(labelled: DataFrame, text: str = "text", lang: str = "lang", max_texts: int = 300,
                     text_chars: int = 1000) -> dict[str, bytes]:
    """Sample text of every language: of at most ``max_texts`` texts, ``text_chars`` characters each.

    The texts are those with the smallest hashes, copies counted once. Rows with a null or
    empty text or a null language are left out.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang")
                           ).where("lang IS NOT NULL AND text != ''").withColumn("place", F.xxhash64("text"))
    # As few rows as there are samples to return. Copies share a hash, so they count once here too.
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("place")).collect()
    if not counts:
        return {}
    likely = F.create_map(*(F.lit(x) for name, n in counts for x in (name, 4 * max_texts / n)))
    middle = F.substring("text", F.greatest(F.lit(1), ((F.length("text") - text_chars) / 2).cast("int")),
                         F.lit(text_chars))
    # A limit on the hash, from the number of texts of each language, leaves few rows to rank.
    few = rows.where(
        F.col("place") / 2.0 ** 64 + 0.5 <= likely[F.col("lang")])
    ranked = few.groupBy("lang", "place").agg(F.first(middle).alias("part")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
    samples: dict[str, list[str]] = {}
    for row in ranked.where(F.col("rank") <= max_texts).select("lang", "part").toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["part"].lower())
    return {name: "\n".join(sorted(parts)).encode() for name, parts in sorted(samples.items())}


def _segments(text: str) -> list[bytes]:
    data = text.lower().encode()
    return [data[i:i + SEGMENT_BYTES] for i in range(0, len(data), SEGMENT_BYTES)]


def identify_language(docs: DataFrame, samples: dict[str, bytes], keep: list[str], text: str = "text",
                      min_margin: float = 0.02) -> DataFrame:
    """``keep`` columns with the language of every whole text.

    Adds ``best`` (language of the smallest encoding, the first by name in a tie), ``score``
    (0 to 1, its weight against the others by bytes saved) and ``lang_found``: ``best``, or
    "und" if its margin over the second is below ``min_margin`` of the size. A text that is
    null or has no letter gives "und" and 0, as does any text when there are no samples.
    """
    names = list(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Matches of three bytes tell languages apart even in a few words.
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, min_match=3, write_content_size=0, write_checksum=0, write_dict_id=0)
        encoders = []
        for name in names:
            sample = zstandard.ZstdCompressionDict(samples[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            sample.precompute_compress(compression_params=settings)
            encoders.append(zstandard.ZstdCompressor(dict_data=sample, compression_params=settings))
        for batch in batches:
            best, scores, found = [], [], []
            for value in batch.column(0):
                value = value.as_py() or ""
                if not names or not any(map(str.isalpha, value)):
                    best.append(UNKNOWN), scores.append(0.0), found.append(UNKNOWN)
                    continue
                parts = _segments(value)
                sizes = np.array([sum(len(e.compress(p)) for p in parts) for e in encoders], float)
                first = int(sizes.argmin())
                second = np.delete(sizes, first).min(initial=np.inf)
                best.append(names[first])
                scores.append(float(1 / np.exp(np.maximum((sizes[first] - sizes) / 2, -700)).sum()))
                found.append(names[first] if second - sizes[first] >= min_margin * sizes[first] else UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(best), pa.array(scores, pa.float64()), pa.array(found)],
                [*keep, "best", "score", "lang_found"])

    return docs.select(F.col(text).cast("string"), *keep).mapInArrow(run, ", ".join(
        f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep)
        + ", best string, score double, lang_found string")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from rows not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_language(docs, language_samples(docs.where(~held_out())), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), F.col("best").alias("lang_pred"),
                        "score", "lang_found")
