"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that mark labelled toxic texts. Its trie is
intersected with Levenshtein automata: a state of the resulting table is the set of
trie nodes a word beginning can stand at, with the edits spent on each. All words of a text
walk the table together, and most reach a dead end within a few letters. States are worked out
when a word first reaches them, so a lexicon of thousands of terms costs only what texts need.

How often a text uses a term matters more than that it does: one use can be chance or a
mention. Uses are weighed by their context, less within quotation marks than outside, and the
evidence of one, two or more uses is learned apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.language import held_out
from ledgerlake.llm.words import BLANK_SEPARATED, RunHasher, column_bytes, mix, word_hashes, word_spans
from ledgerlake.session import work_folder
from ledgerlake.sinks import write_table
from ledgerlake.tables import read_table

STEM_LETTERS = range(3, 11)
MARKS = 4
MARK_WORDS = 5
QUOTED = 0.3  # weight of a match within quotation marks
CONTEXT_CHARS = 200  # how far away the marks may stand
# Signs often put for letters.
_STANDS_FOR = str.maketrans("0134578@$", "oieastbas")
_QUOTES = '"“”„«»'


class Term(NamedTuple):
    letters: str
    is_stem: bool
    weights: tuple[float, ...]  # log-likelihood ratios of one, two, and three or more uses
    misspelled: float  # what a use with edits counts, 0 to 1


class Lexicon(NamedTuple):
    terms: list[Term]
    prior: float  # log-odds of a text before its terms are seen
    without: float  # log-odds of a text without any term


def _edits(term: str, is_stem: bool) -> int:
    """Edits that a term of this length may be off by."""
    return 0 if len(term) < 5 + is_stem else 1 if len(term) < 9 else 2


class _Code:
    """Code points as letter numbers: 0 between words, 1 for letters that no term has."""

    def __init__(self, terms: list[str]):
        letters = sorted(set("".join(terms)))
        self.size = len(letters) + 2
        self.table = np.zeros(0x110000, np.uint8 if self.size < 256 else np.int32)
        for block in range(0, 0x110000, 0x1000):
            self.table[block:block + 0x1000] = [chr(c).isalnum() for c in range(block, block + 0x1000)]
        for number, letter in enumerate(letters, 2):
            self.table[ord(letter)] = number
        for sign, letter in _STANDS_FOR.items():
            self.table[sign] = max(1, self.table[letter])


class _Automaton:
    """Table of next states by letter number, filled in as far as words have reached.

    ``ends`` has for every state the match of a word that ends there: 2 * term + 1 if
    misspelled, or -1. State 0 is the dead end, 1 the beginning, and -1 stands for unknown.
    """

    def __init__(self, terms: list[tuple[str, bool]], code: _Code):
        self.terms, self.most = terms, [_edits(*t) for t in terms]
        self.trie: list[dict[int, int]] = [{}]
        self.at: list[list[int]] = [[]]  # terms that end at a node
        self.reach = [0]  # most edits of any term at or below a node
        for term, (letters, _) in enumerate(terms):
            node = 0
            self.reach[0] = max(self.reach[0], self.most[term])
            for number in (int(code.table[ord(c)]) for c in letters):
                if number not in self.trie[node]:
                    self.trie[node][number] = len(self.trie)
                    self.trie.append({}), self.at.append([]), self.reach.append(0)
                node = self.trie[node][number]
                self.reach[node] = max(self.reach[node], self.most[term])
            self.at[node].append(term)
        self.width = code.size
        self.forget()

    def forget(self) -> None:
        """Go back to the first two states."""
        self.table, self.ends = np.full((64, self.width), -1, np.int32), np.full(64, -1, np.int32)
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.size = 0  # trie nodes in all states
        self._number(frozenset())
        self.table[0] = 0
        self._number(self._closed({0: 0}))

    def _number(self, state: frozenset) -> int:
        if state in self.numbers:
            return self.numbers[state]
        number = self.numbers[state] = len(self.states)
        self.states.append(state)
        self.size += len(state)
        if number == len(self.ends):
            self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
            self.ends = np.concatenate([self.ends, np.full_like(self.ends, -1)])
        found = [(edits, -1 - node) for node, edits in state if node < 0] + [
            (edits, term) for node, edits in state if node >= 0 for term in self.at[node] if edits <= self.most[term]]
        if found:
            edits, term = min(found)
            self.ends[number] = 2 * term + (edits > 0)
        return number

    def _closed(self, items: dict) -> frozenset:
        """Adds the nodes reached by leaving out letters; keeps the fewest edits for each."""
        todo = list(items.items())
        while todo:
            node, edits = todo.pop()
            if node < 0 or items.get(node, 99) < edits:
                continue
            for term in self.at[node]:
                if self.terms[term][1] and edits <= self.most[term]:  # a stem stays matched whatever follows
                    items[-1 - term] = min(edits, items.get(-1 - term, 99))
            for below in self.trie[node].values():
                if edits < self.reach[below] and edits + 1 < items.get(below, 99):
                    items[below] = edits + 1
                    todo.append((below, edits + 1))
        return frozenset(items.items())

    def _step(self, state: int, letter: int) -> int:
        items: dict[int, int] = {}
        for node, edits in self.states[state]:
            moves = [(node, edits if node < 0 else edits + 1)]
            if node >= 0:
                moves += [(below, edits + (number != letter)) for number, below in self.trie[node].items()]
            for to, cost in moves:
                if (to < 0 or cost <= self.reach[to]) and cost < items.get(to, 99):
                    items[to] = cost
        return self._number(self._closed(items))

    def follow(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states after one more letter each."""
        to = self.table[states, letters]
        unknown = to < 0
        if unknown.any():
            for cell in np.unique(states[unknown].astype(np.int64) * self.width + letters[unknown]).tolist():
                next_state = self._step(*divmod(cell, self.width))  # may replace the table
                self.table[divmod(cell, self.width)] = next_state
            to = self.table[states, letters]
        return to


class Matcher:
    """Finds the terms of a lexicon, with allowed misspellings, in texts."""

    MOST_NODES = 1_000_000  # in the states kept from one block of words to the next
    BLOCK_WORDS = 100_000

    def __init__(self, terms: list[tuple[str, bool]]):
        self.code = _Code([letters for letters, _ in terms])
        self.automaton = _Automaton(terms, self.code)

    def __call__(self, text: str) -> list[tuple[int, int, int]]:
        """(match, start, end) of every matching word, match as in ``_Automaton.ends``."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        letters = self.code.table[points]
        inside = np.concatenate([[False], letters > 0, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found: list[tuple[int, int, int]] = []
        for low in range(0, len(edges), 2 * self.BLOCK_WORDS):
            block = edges[low:low + 2 * self.BLOCK_WORDS]
            found += self._words(letters, block[::2], block[1::2])
        return found

    def _words(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        if self.automaton.size > self.MOST_NODES:
            self.automaton.forget()
        state, at, word, found = np.ones(len(starts), np.int32), starts.copy(), np.arange(len(starts)), []
        while len(word):
            state = self.automaton.follow(state, letters[at])
            at = at + 1
            over = at == ends[word]
            match = self.automaton.ends[state]
            hits = over & (match >= 0)
            found += zip(match[hits].tolist(), starts[word[hits]].tolist(), ends[word[hits]].tolist(), strict=True)
            on = ~over & (state > 0)
            state, at, word = state[on], at[on], word[on]
        return found


def _lowered(text: str) -> str:
    """Lower case, one character for each."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower()[0] for c in text)


def _context_weight(text: str, start: int, end: int) -> float:
    """What a use counts: QUOTED if quotation marks stand around it on its line."""
    before = text[max(0, start - CONTEXT_CHARS):start].rpartition("\n")[2]
    after = text[end:end + CONTEXT_CHARS].partition("\n")[0]
    opened = sum(before.count(q) for q in _QUOTES) % 2 == 1
    return QUOTED if opened and any(q in after for q in _QUOTES) else 1.0


def _words(text: str) -> set[str]:
    return set("".join(c if c.isalnum() else " " for c in text.lower()).split())


def _different_texts(rows: DataFrame) -> DataFrame:
    """``rows`` of (text, label) with one text left of each group of copies and near copies.

    Texts of one label that share the smallest hash of their runs of five words, by any of
    four hash functions, are taken for copies. So words of a much copied text are no evidence.
    """
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, MARKS), np.uint64)
            for row in range(batch.num_rows):
                data, offsets = column_bytes(batch.column(0).slice(row, 1))
                starts, ends, _ = word_spans(data, offsets, BLANK_SEPARATED)
                if len(starts):
                    at = np.arange(max(1, len(starts) - MARK_WORDS + 1))
                    runs = RunHasher(word_hashes(data, starts, ends))(at, np.minimum(at + MARK_WORDS, len(starts)))
                    found[row] = [mix(runs ^ np.uint64(i)).min() for i in range(MARKS)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(found[:, i].view(np.int64)) for i in range(MARKS))],
                ["text", "toxic", *(f"mark{i}" for i in range(MARKS))])

    spark = rows.sparkSession
    names = [f"mark{i}" for i in range(MARKS)]
    marked = write_table(rows.mapInArrow(
        marks, "text string, toxic int, " + ", ".join(f"{n} long" for n in names)), work_folder(spark, "labelled-texts"))
    left = marked.select("toxic", *names)
    for name in names:
        # The least of each group, so that reruns agree.
        left = left.groupBy("toxic", name).agg(F.min(F.struct(*names)).alias("least")).select("toxic", "least.*")
    return write_table(marked.join(F.broadcast(left), ["toxic", *names], "left_semi").dropDuplicates(
        ["toxic", *names]).select("text", "toxic"), work_folder(spark, "different-texts"))


def _evidence_against_chance(bad: str, good: str, usual: float) -> str:
    """SQL: log-likelihood ratio of a term's own share of texts labelled 1 to the usual share."""
    return (f"{bad} * ln({bad} / (({bad} + {good}) * {usual!r}D)) + "
            f"if({good} = 0, 0, {good} * ln({good} / (({bad} + {good}) * {1 - usual!r}D)))")


def _choose_terms(found: dict[str, tuple[int, float]]) -> list[str]:
    """Of terms with their (texts labelled 1, evidence) those that say most, none within another.

    Words end in "$". A stem gives way to a longer term that most texts with it share, or that
    alone says much more than all words with the stem together.
    """
    most, best = Counter(), Counter()  # texts of a term one letter longer, evidence of any longer term
    for term, (texts, evidence) in found.items():
        most[term[:-1]] = max(most[term[:-1]], texts)
        for length in range(1, len(term)):
            best[term[:length]] = max(best[term[:length]], evidence)
    chosen: dict[str, None] = {}
    for term in sorted(found, key=lambda t: (-found[t][0], t)):
        texts, evidence = found[term]
        if most[term] < 0.8 * texts and best[term] < 1.5 * evidence and not any(
                term[:length] in chosen for length in range(1, len(term))):
            chosen[term] = None
    return list(chosen)


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", min_texts: int = 8,
                  min_precision: float = 0.2, min_evidence: float = 15.0) -> Lexicon:
    """Terms that mark texts labelled 1, with their evidence.

    A word or stem is a term if it stands in at least ``min_texts`` texts labelled 1, if chance
    explains that worse by a factor of at least e ** ``min_evidence``, and if surely (by three
    standard errors) at least ``min_precision`` of the texts with it are labelled 1. So a rare
    term must be precise, and a frequent one may also be mentioned in harmless texts. Copies and near
    copies count as one text, and a null text as an empty one. ``labelled`` should be a bounded
    sample: it bounds the number of terms.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = (Counter(), Counter())
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = _words(value.as_py() or "")
                seen[toxic].update({w + "$" for w in words if len(w) >= STEM_LETTERS[0]}
                                   | {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n})
            for toxic in (0, 1):
                yield pa.RecordBatch.from_pydict({"term": list(seen[toxic]), "n": list(seen[toxic].values()),
                                                  "toxic": [toxic] * len(seen[toxic])})

    rows = _different_texts(labelled.where(f"{label} IN (0, 1)").select(
        F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("toxic")))
    totals = dict(rows.groupBy("toxic").count().collect())
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    prior = math.log((toxic + 0.5) / (clean + 0.5)) if toxic + clean else -1.0
    found = {}
    if toxic and clean:
        counted = rows.mapInArrow(count, "term string, n long, toxic long").groupBy("term").agg(
            F.sum(F.expr("if(toxic = 1, n, 0)")).alias("bad"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("good"))
        texts_with = F.col("bad") + F.col("good")
        found = {r["term"]: (r["bad"], r["evidence"]) for r in counted.where(
            (F.col("bad") >= min_texts) & (F.col("bad") - min_precision * texts_with >= 3 * F.sqrt(
                min_precision * (1 - min_precision) * texts_with))).withColumn(
                "evidence", F.expr(_evidence_against_chance("bad", "good", toxic / (toxic + clean)))).where(
                    F.col("evidence") >= min_evidence).collect()}
    terms = [(t.rstrip("$"), not t.endswith("$")) for t in _choose_terms(found)]
    if not terms:
        return Lexicon([], min(prior, -1.0), min(prior, -1.0))

    # How telling one, two or more uses of each term are, over the same texts.
    matcher = Matcher(terms)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for value, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                uses = Counter(m for m, _, _ in matcher(_lowered(value.as_py() or "")))
                seen.update((m, min(3, n), toxic) for m, n in uses.items())
                seen[-1, 0, toxic] += not any(m % 2 == 0 for m in uses)
            keys = list(zip(*seen, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*keys, list(seen.values()))],
                                             ["match", "uses", "toxic", "n"])

    hits = {tuple(r)[:3]: r[3] for r in rows.mapInArrow(
        match, "match long, uses long, toxic long, n long").groupBy("match", "uses", "toxic").agg(F.sum("n")).collect()}

    def texts(match: int, uses: int, label: int) -> int:
        return hits.get((match, uses, label), 0)

    out = []
    for i, (letters, is_stem) in enumerate(terms):
        weights = tuple(math.log((texts(2 * i, n, 1) + 0.5) / (toxic + 1))
                        - math.log((texts(2 * i, n, 0) + 0.5) / (clean + 1)) for n in (1, 2, 3))
        # Misspellings are rare in a sample: trust them unless clean texts have such words too.
        bad, good = (sum(texts(2 * i + 1, n, label) for n in (1, 2, 3)) for label in (1, 0))
        share, usual = (bad + 1.8) / (bad + good + 2), toxic / (toxic + clean)
        out.append(Term(letters, is_stem, weights, max(0.0, (share - usual) / (1 - usual))))
    return Lexicon(out, prior, math.log((texts(-1, 0, 1) + 0.5) / (texts(-1, 0, 0) + 0.5)))


def _evidence(term: Term, uses: float) -> float:
    """Log-likelihood ratio of a term's weighed uses; less than one use counts in part."""
    return uses * term.weights[0] if uses < 1 else term.weights[min(3, int(uses + 0.5)) - 1]


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns with ``score`` (0 to 1) and the matched ``terms`` of every whole text.

    The log-odds of a text are the lexicon's prior plus the evidence of each term's uses. A
    null or empty text has no terms.
    """
    terms = lexicon.terms
    matcher = Matcher([(t.letters, t.is_stem) for t in terms])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = [], []
            for value in batch.column(0):
                value = value.as_py() or ""
                uses, words = Counter(), []
                for match, start, end in matcher(_lowered(value)):
                    counts = terms[match // 2].misspelled if match % 2 else 1.0
                    if counts > 0.5:
                        uses[match // 2] += counts * _context_weight(value, start, end)
                        words.append(value[start:end])
                odds = lexicon.prior + sum(_evidence(terms[t], n) for t, n in uses.items())
                odds = odds if words else lexicon.without
                scores.append(1 / (1 + math.exp(-max(-700.0, min(700.0, odds)))))
                found.append(sorted(set(words)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                [*keep, "score", "terms"])

    return docs.select(F.col(text).cast("string"), *keep).mapInArrow(run, ", ".join(
        f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keep) + ", score double, terms array<string>")


def toxicity_report(spark: SparkSession, folder: str, max_labelled: int = 20_000) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from at most ``max_labelled`` labelled
    rows that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out() & F.col("toxic").isNotNull())
    sample = labels.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    lexicon = learn_lexicon(docs.join(F.broadcast(sample), "doc_id"))
    return score_toxicity(docs, lexicon, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "terms")
