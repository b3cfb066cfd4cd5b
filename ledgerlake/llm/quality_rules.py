"""Document filtering with a learned decision list.

Sequential covering learns one rule after another from labelled statistics: a rule grows by
the threshold condition with the best information gain, is pruned on rows it was not grown
on, and the rows it covers are set aside. The rules become one ordered Spark conditional
expression over the statistics, readable as it stands.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.mixing import WORD
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.tables import read_table

# Statistics relative to the length of the text, which rules put thresholds on.
RATIOS = {
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "capital_share": "n_capitals / word_chars",
    "mark_share": "n_marks / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "dup_line_share": "n_dup_lines / n_words",
}

# Places of five-word sequences found twice or more; most texts have none, which a set of
# the sequences' hashes tells.
_REPEATED = """transform(array(if(size(words) < 5, array(), transform(sequence(0, size(words) - 5),
    i -> xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))), grams ->
  if(size(array_distinct(grams)) = size(grams), 0L,
    transform(array(sort_array(transform(grams, (g, i) -> struct(g AS gram, i AS at)))), sorted ->
      aggregate(sort_array(transform(filter(sorted, (x, j) ->
          get(sorted, j - 1).gram <=> x.gram OR get(sorted, j + 1).gram <=> x.gram), x -> x.at)),
        struct(0L AS n, 0 AS upto),
        (a, i) -> struct(a.n + i + 5 - greatest(i, a.upto) AS n, i + 5 AS upto), a -> a.n))[0]))[0]"""


def text_statistics(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns with counts over every whole text; all are 0 for a null text."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("long")
    has_word = lambda line: F.regexp_like(line, F.lit(WORD))
    lines = docs.select(*keep, value.alias("value")).withColumns({
        "words": F.regexp_extract_all("value", F.lit(WORD), F.lit(0)),
        "lines": F.filter(F.split("value", "\n"), has_word)})
    return lines.select(
        *keep, F.size("words").cast("long").alias("n_words"),
        (F.length("value") - count(r"[\x20\x09-\x0D]")).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED).alias("n_repeat_words"),
        count(r"\p{Lu}").alias("n_capitals"), count("[!?]").alias("n_marks"))


BASE_FAILED = "(n_words < 10 OR 100 * n_repeat_words > 20 * n_words)"


def _precision(bad: int, good: int) -> float:
    return (bad + 1) / (bad + good + 2)


def learn_rules(labelled: DataFrame, label: str = "bad", max_rows: int = 50_000, max_rules: int = 8,
                max_conditions: int = 3, bins: int = 32, min_precision: float = 0.9) -> list[str]:
    """SQL conditions, in order, each of which marks rows whose ``label`` is true.

    ``labelled`` has the columns of RATIOS and ``label``; rows with a null label are left
    out. Equal rows count once, with their number as weight. At most ``max_rows`` different
    ones are learned from, those with the smallest hashes. Without rows, or where no condition is precise enough, there are no rules.
    """
    names = list(RATIOS)
    sample = labelled.where(f"{label} IS NOT NULL").groupBy(*names, label).agg(
        F.count("*").alias("weight")).orderBy(F.xxhash64(*names), label).limit(max_rows)
    sample = write_table(sample, work_folder(labelled.sparkSession, "labelled-statistics"))
    steps = [i / bins for i in range(1, bins)]
    cuts = sample.agg(*(F.percentile_approx(n, steps, 1000).alias(n) for n in names)).first()
    edges = {n: sorted(set(cuts[n] or [])) for n in names}
    binned = write_table(sample.select(
        F.col(label).alias("bad"), (F.pmod(F.xxhash64(*names), F.lit(3)) == 0).alias("held"),
        *(sum((F.when(F.col(n) >= e, 1).otherwise(0) for e in edges[n]), F.lit(0)).alias(n)
          for n in names), "weight"),
        work_folder(labelled.sparkSession, "binned-statistics"))

    def counts(rows: DataFrame) -> dict:
        """(feature, bin) -> [good, bad] over the growing rows."""
        found: dict = {}
        for r in rows.where("NOT held").select(F.posexplode(F.array(*names)), "bad", "weight").groupBy(
                "pos", "col", "bad").agg(F.sum("weight").alias("count")).collect():
            found.setdefault((names[r["pos"]], r["col"]), [0, 0])[r["bad"]] = r["count"]
        return found

    rules, left = [], binned
    while len(rules) < max_rules:
        grown, rows = [], left
        while len(grown) < max_conditions:
            by_bin = counts(rows)
            good, bad = (sum(v[i] for k, v in by_bin.items() if k[0] == names[0]) for i in (0, 1))
            if not good or not bad:
                break
            base, best = math.log2(bad / (bad + good)), (0.0, None)
            for name in names:
                for at in range(1, len(edges[name]) + 1):
                    over = [sum(v[i] for (n, b), v in by_bin.items() if n == name and b >= at) for i in (0, 1)]
                    for sign, (g, b) in ((">=", over), ("<", [good - over[0], bad - over[1]])):
                        if b:
                            gain = b * (math.log2(_precision(b, g)) - base)
                            best = max(best, (gain, (name, sign, at)), key=lambda x: x[0])
            if best[1] is None:
                break
            grown.append(best[1])
            rows = rows.where("{} {} {}".format(*best[1]))
        if not grown:
            break
        # Pruning: the shortest beginning of the rule that is most precise on held-out rows.
        tests = [" AND ".join("{} {} {}".format(*c) for c in grown[:n]) for n in range(1, len(grown) + 1)]
        held = left.where("held").agg(*(F.coalesce(F.sum(F.expr(f"if(({t}) AND {side}, weight, 0)")), F.lit(0))
                                        for t in tests for side in ("bad", "NOT bad"))).first()
        scores = [_precision(held[2 * i], held[2 * i + 1]) for i in range(len(tests))]
        keep = scores.index(max(scores))
        if scores[keep] < min_precision:
            break
        rules.append(" AND ".join(f"{n} {sign} {edges[n][at - 1]!r}D" for n, sign, at in grown[:keep + 1]))
        left = left.where(f"NOT ({tests[keep]})")
    return rules


def decision_list(rules: list[str]) -> Column:
    """Number of the first rule that holds, from 1; 0 where none does."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(F.expr(rule), F.lit(number)).otherwise(found)
    return found


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every row of ``documents``, and whether base limits and learned rules keep it.

    The rules are learned from the ``quality`` of labelled documents within the base limits.
    """
    ratios = {name: F.coalesce(F.expr(f"try_divide({ratio.replace(' / ', ', ')})"), F.lit(0.0))
              for name, ratio in RATIOS.items()}
    statistics = write_table(text_statistics(read_table(spark, folder, "documents")),
                             work_folder(spark, "text-statistics")).withColumns(
        {**ratios, "base_failed": F.expr(BASE_FAILED)})
    labels = read_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(statistics.where("NOT base_failed").join(labels, "doc_id"))
    return statistics.withColumn("rule", decision_list(rules)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.expr("NOT base_failed AND rule = 0").alias("kept"), "rule")
