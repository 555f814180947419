"""Toxicity of texts by a weighted grammar of hostile clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.session import ship_package
from keepwell.sources.tables import read_table

# Most labelled documents that the insults and weights are learned from.
LABELLED_DOCUMENTS = 16_000
# Insults are learned as beginnings of words, of these lengths in characters, when the
# labels support them this strongly (likelihood-ratio statistic).
STEM_CHARS = range(3, 8)
MIN_SUPPORT = 30.0
MIN_ODDS = 1.5
# Toxic texts that a stem must account for beyond those that other stems do.
MIN_NEW_TEXTS = 4

# Words of the grammar: beginnings of insults, threats, and whole words of its other parts.
INSULTS = ("idiot", "moron", "imbecil", "stupid", "pathetic", "worthless", "disgusting", "scum", "trash", "loser", "clown")
THREATS = ("kill", "murder", "hurt", "destroy", "strangle", "töte", "tuer", "matar")
TARGETS = frozenset("you your yours u he she they them him her du dich dir ihr tu toi te vous ils tú usted ustedes ellos".split())
NEGATIONS = frozenset("not never no isn't aren't don't nicht kein keine pas jamais nunca".split())
REPORTS = frozenset("said says say wrote called calls quoted claimed sagte schrieb dit écrit dijo".split())

# What phrases of one kind can weigh together.
MAX_WEIGHT = 12.0

CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
# Kinds of phrases, in the order of their weights, which start at these values.
CLAUSES = ("insult", "aimed insult", "threat", "aimed threat", "negated", "reported")
START_WEIGHTS = (1.0, 1.2, 0.3, 1.2, 0.3, 0.3)


class Hostility(NamedTuple):
    """What a score needs: stems with their weights, and weights of clause kinds
    followed by those of text length and of the constant."""

    stems: dict[str, float]
    weights: tuple[float, ...]


# The parts of the grammar. Each is a transducer over the classes of a clause's words:
# ``i`` insult, ``t`` threat, ``y`` target, ``n`` negation, ``r`` reported speech, ``.``
# anything else. A row reads (state, symbol): (next state, output, factor of its weight);
# any other symbol passes through and leaves the state. The first state is the start.
# Outputs that are kinds of phrases: I and T are an insult and a threat with a target, m
# is a hostile word denied before, q one in reported speech.
Transducer = dict[tuple[str, str], tuple[str, str, float]]
INSULT: Transducer = {("calm", "i"): ("heated", "i", 1.0), ("heated", "i"): ("heated", "i", 1.25)}
THREAT: Transducer = {("calm", "t"): ("menacing", "t", 1.0), ("menacing", "t"): ("menacing", "t", 1.25)}
REPORTED: Transducer = {("own", "r"): ("told", ".", 1.0), ("told", "i"): ("told", "q", 1.0), ("told", "t"): ("told", "q", 1.0)}
NEGATED: Transducer = {("said", "n"): ("denied", ".", 1.0), ("denied", "i"): ("said", "m", 1.0), ("denied", "t"): ("said", "m", 1.0)}
TARGETED: Transducer = {
    ("nobody", "y"): ("someone", ".", 1.0), ("nobody", "i"): ("insulted", "i", 1.0), ("nobody", "t"): ("threatened", "t", 1.0),
    ("insulted", "y"): ("someone", "I", 1.0), ("insulted", "t"): ("threatened", "t", 1.0),
    ("threatened", "y"): ("someone", "T", 1.0), ("threatened", "i"): ("insulted", "i", 1.0),
    ("someone", "i"): ("someone", "I", 1.0), ("someone", "t"): ("someone", "T", 1.0),
}
PHRASES = {"i": "insult", "I": "aimed insult", "t": "threat", "T": "aimed threat", "m": "negated", "q": "reported"}


def compose(parts: list[Transducer], symbols: str = "ityrn.") -> list[dict[str, tuple[int, str, float]]]:
    """One table that does what the parts do one after the other, each reading what the
    one before it puts out. Entry 0 is the start; factors multiply."""
    found = [tuple(next(iter(part))[0] for part in parts)]
    table = []
    while len(table) < len(found):
        row = {}
        for symbol in symbols:
            after, out, factor = [], symbol, 1.0
            for part, state in zip(parts, found[len(table)]):
                state, out, own = part.get((state, out), (state, out, 1.0))
                after.append(state)
                factor *= own
            if tuple(after) not in found:
                found.append(tuple(after))
            row[symbol] = (found.index(tuple(after)), out, factor)
        table.append(row)
    return table


GRAMMAR = compose([INSULT, THREAT, REPORTED, NEGATED, TARGETED])


def hostile_phrases(words: Iterable[tuple[str, float]]) -> Iterator[tuple[str, float]]:
    """Every phrase that the grammar matches in a clause, as its kind and weight, from the
    classes and weights of the clause's words. A phrase weighs what its hostile word does."""
    state, hostile = 0, 0.0
    for symbol, weight in words:
        hostile = weight or hostile
        state, out, factor = GRAMMAR[state][symbol]
        if out in PHRASES:
            yield PHRASES[out], factor * hostile


class Grammar:
    """Finds hostile clauses in texts."""

    def __init__(self, stems: dict[str, float]) -> None:
        self.stems = stems
        self.lengths = sorted({len(stem) for stem in (*stems, *THREATS)}, reverse=True)
        self.hostile = re.compile(r"\b(?:" + "|".join(sorted(map(re.escape, (*stems, *THREATS)))) + ")").search

    def word(self, word: str) -> tuple[str, float]:
        """A word's class and weight."""
        for length in self.lengths:
            stem = word[:length]
            if stem in self.stems:
                return "i", self.stems[stem]
            if stem in THREATS:
                return "t", 3.0
        return ("y" if word in TARGETS else "n" if word in NEGATIONS else "r" if word in REPORTS else "."), 0.0

    def features(self, text: str) -> np.ndarray:
        """The summed weight of the phrases of each kind in all clauses, the text's length
        and 1."""
        out = np.zeros(len(CLAUSES) + 2)
        out[-2:] = math.log1p(len(text)) / 10, 1
        text = text.lower()
        at = self.hostile(text)
        if at is None:
            return out
        for clause in CLAUSE_END.split(text):
            if self.hostile(clause):
                for kind, weight in hostile_phrases(map(self.word, WORD.findall(clause))):
                    out[CLAUSES.index(kind)] += weight
        out[: len(CLAUSES)] = np.minimum(out[: len(CLAUSES)], MAX_WEIGHT)
        return out


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts a word begins with each stem."""
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({word[:n] for word in words for n in STEM_CHARS if len(word) >= n})
    stems = list(counts[0] | counts[1])
    columns = [pa.array(stems, pa.string()), *(pa.array([c[stem] for stem in stems], pa.int64()) for c in counts)]
    yield pa.RecordBatch.from_arrays(columns, ["stem", "other", "toxic"])


def likely_stems(counts: list[tuple[str, int, int]], other: int, toxic: int) -> dict[str, float]:
    """Stems that mark toxic texts, with their log odds, from (stem, other texts, toxic
    texts), the best supported first."""
    found = []
    for stem, a, b in counts:
        odds = math.log((b + 0.5) / (toxic + 1)) - math.log((a + 0.5) / (other + 1))
        share = toxic / (toxic + other)
        support = 2 * (b * math.log(b / (a + b) / share) + (a * math.log(a / (a + b) / (1 - share)) if a else 0))
        if odds >= MIN_ODDS and support >= MIN_SUPPORT:
            found.append((-support, -len(stem), stem, odds))
    return {stem: odds for _, _, stem, odds in sorted(found)}


def explaining_stems(stems: dict[str, float], texts: list[list[str]]) -> dict[str, float]:
    """The few stems that account for the toxic ``texts`` (each the stems it has).

    Takes the stem with the most weight in texts not accounted for, again and again, so
    words that only happen to stand beside an insult are left out.
    """
    holders: dict[str, set[int]] = {stem: set() for stem in stems}
    for i, own in enumerate(texts):
        for stem in own:
            holders[stem].add(i)
    taken: dict[str, float] = {}
    while holders:
        best = max(holders, key=lambda stem: len(holders[stem]) * stems[stem])
        new = holders.pop(best)
        if len(new) < MIN_NEW_TEXTS:
            break
        taken[best] = stems[best]
        holders = {s: left for s, own in holders.items() if len(left := own - new) >= MIN_NEW_TEXTS and not (s.startswith(best) or best.startswith(s))}
    return taken


def fitted_weights(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic-regression weights by damped Newton steps, held near the starting weights."""
    start = np.array([*START_WEIGHTS, 0.0, -3.0])
    hold = np.array([1.0] * len(START_WEIGHTS) + [0.1, 0.01])

    def loss(weights: np.ndarray) -> float:
        z = rows @ weights
        return float(np.logaddexp(0, np.where(toxic == 1, -z, z)).sum() + (hold * (weights - start) ** 2).sum() / 2)

    weights = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - toxic) + hold * (weights - start)
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + np.diag(hold), slope)
        while loss(weights - step) > loss(weights) and np.abs(step).max() > 1e-6:
            step = step / 2
        weights = weights - step
        if np.abs(step).max() <= 1e-6:
            break
    return tuple(weights.tolist())


def _stems_held(stems: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                words = set(WORD.findall((text or "").lower()))
                rows.append(sorted({word[:n] for word in words for n in STEM_CHARS} & stems.keys()))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.string()))], ["stems"])

    return run


def _features(stems: dict[str, float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(stems)
        for batch in batches:
            rows = [grammar.features(text or "").tolist() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["features", "toxic"])

    return run


def learn_hostility(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Hostility:
    """Learns insults and clause weights from ``labels`` (``doc_id, toxic`` 0 or 1).

    Uses up to ``LABELLED_DOCUMENTS`` labelled documents, chosen by a hash of their id.
    Without labels of both kinds, the built-in insults and weights are returned. Other
    columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_labelled")).agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.orderBy(F.xxhash64("_labelled"), "_labelled").limit(LABELLED_DOCUMENTS)
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text")).join(F.broadcast(known), F.col("_id") == F.col("_labelled")).select("text", "toxic")
    totals = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    stems = dict.fromkeys(INSULTS, 4.0)
    if len(totals) < 2:
        return Hostility(stems, (*START_WEIGHTS, 0.0, -3.0))
    counted = texts.mapInArrow(_stem_counts, "stem string, other long, toxic long").groupBy("stem").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    likely = counted.where(F.col("toxic") * totals[0] > math.exp(MIN_ODDS) / 2 * F.col("other") * totals[1]).where("toxic >= 4")
    found = likely_stems([tuple(row) for row in likely.select("stem", "other", "toxic").collect()], totals[0], totals[1])
    held = texts.where("toxic = 1").mapInArrow(_stems_held(found), "stems array<string>").collect()
    learned = explaining_stems(found, [row.stems for row in held])
    stems = {s: w for s, w in stems.items() if not any(s.startswith(t) or t.startswith(s) for t in learned)} | learned
    rows = texts.mapInArrow(_features(stems), "features array<double>, toxic int").collect()
    return Hostility(stems, fitted_weights(np.array([r.features for r in rows]), np.array([r.toxic for r in rows])))


def _scores(hostility: Hostility) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar, weights = Grammar(hostility.stems), np.array(hostility.weights)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                rows = np.array([grammar.features(text or "") for text in part.column(1).to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
                clauses = pa.array((rows[:, : len(CLAUSES)] > 0).sum(1).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), clauses], ["doc_id", "score", "clause_kinds"])

    return run


def score_toxicity(docs: DataFrame, hostility: Hostility, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score, clause_kinds`` per row: how likely its whole text is toxic (0 to
    1), and how many kinds of hostile clauses it has. NULL reads as an empty text."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_scores(hostility), "doc_id long, score double, clause_kinds int")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: about one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def run_score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of those not held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_hostility(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "clause_kinds")
