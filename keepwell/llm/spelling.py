"""Grouping words with their likely correct spelling, by permuterm rotations.

A word is marked with a terminator and turned into all its rotations. Two words that
differ by one replaced character have rotations that are equal up to the last place; if
one word has a character more, its rotation goes one place beyond a whole rotation of
the other. So all near words meet under a common prefix, and no pair is ever tried.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import write_table

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 5
MIN_COUNT = 3
# A near word is taken for the right spelling if it is at least so many times as common.
RATIO = 2
# Different words that a task holds before it hands their counts on.
WORDS_AT_ONCE = 200_000
TERMINATOR = "\x00"


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    runs = re.compile(f"[{LETTERS}]{{{MIN_LENGTH},}}")
    counts: Counter[str] = Counter()

    def told() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for top in range(0, len(batch), 256):
            for text in pc.ascii_lower(batch.column(0).slice(top, 256)).to_pylist():
                counts.update(runs.findall(text or ""))
                if len(counts) >= WORDS_AT_ONCE:
                    yield told()
    yield told()


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """How often each word of at least ``MIN_LENGTH`` letters stands in all texts:
    ``word, n``. A word is a run of ``LETTERS``; A-Z count as a-z. NULL texts have none."""
    ship_package(docs.sparkSession)
    return docs.select(F.col(text_column).alias("text")).mapInArrow(_tally, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def rotations(words: DataFrame) -> DataFrame:
    """The places where near words meet. A row has a ``key``, and ``whole`` if that is a
    full rotation of the word; else the key leaves out one character of the word, and
    ``fresh`` tells whether the character before it is another."""
    size = F.length("word")
    marked = F.concat("word", F.lit(TERMINATOR))
    turned = words.withColumn("at", F.explode(F.sequence(F.lit(0), size))).select(
        "word", "n", "at", F.concat(F.substring(marked, F.col("at") + 1, size + 1), F.substring(marked, F.lit(1), F.col("at"))).alias("turn"),
    )
    skipped = F.substring("turn", F.lit(1), size)  # the last character of a turn is the one at its place
    before = F.substring("word", F.col("at") - 1, F.lit(1))
    fresh = (F.col("at") == 1) | (before != F.substring("word", F.col("at"), F.lit(1)))
    whole = F.struct(F.col("turn").alias("key"), F.lit(True).alias("whole"), F.lit(False).alias("fresh"))
    part = F.struct(skipped.alias("key"), F.lit(False).alias("whole"), fresh.alias("fresh"))
    return turned.select("word", "n", F.inline(F.when(F.col("at") > 0, F.array(whole, part)).otherwise(F.array(whole))))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with a near one: ``word, n_near``, and ``best``, the most common near
    word as (-n, word), of equally common ones the first."""
    member = F.struct((-F.col("n")).alias("minus"), F.col("word").alias("word"))
    order = Window.partitionBy("key").orderBy("whole", F.desc("n"), "word")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    part = ~F.col("whole")

    def among(condition: Column) -> Column:
        return F.min(F.when(condition, member)).over(group)

    found = rotations(words).select(
        "word", "whole", "fresh", member.alias("own"), among(part).alias("first"), among(F.col("whole")).alias("shorter"), among(part & F.col("fresh")).alias("longer"),
        F.lead(F.when(part, member)).over(order).alias("next"), F.count_if(part).over(group).alias("parts"), F.count_if(part & F.col("fresh")).over(group).alias("longer_ones"),
    )
    # A word that lacks the skipped character is near once, however often it is repeated.
    shorter = F.when(F.col("fresh"), F.col("shorter"))
    other = F.when(F.col("first") == F.col("own"), F.col("next")).otherwise(F.col("first"))
    emitted = found.select(
        "word",
        F.when(F.col("whole"), F.col("longer_ones")).otherwise(F.col("parts") - 1 + shorter.isNotNull().cast("long")).alias("n_near"),
        F.when(F.col("whole"), F.col("longer")).otherwise(F.least(other, shorter)).alias("best"),
    )
    return emitted.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Each word's likely correct form: ``word, form, root, n, n_near, form_n``.

    ``words`` has columns ``word`` and ``n``; others are ignored. Rows of the same word
    add up, and NULL or empty words have no row. Words with a count under ``MIN_COUNT`` are left out, and a NULL
    count is 0. Two words are near if one inserted, deleted or replaced character makes
    them equal; ``n_near`` is their number. ``form`` is the most common near word (the
    first in order, if several are), given that it is at least ``RATIO`` times as common
    as the word, else NULL. ``root`` is where following the forms ends.
    """
    base = scratch_path(words.sparkSession, "spelling")
    words = words.where("word <> ''").groupBy("word").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).where(F.col("n") >= MIN_COUNT)
    words = write_table(words, f"{base}/words")
    told = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("best.minus") >= RATIO * F.col("n"), F.col("best")).alias("best")
    )
    told = write_table(told.select("word", F.col("best.word").alias("form"), "n", "n_near", (-F.col("best.minus")).alias("form_n")), f"{base}/forms")

    # Every pass doubles the steps that lead towards the root. Counts at least double
    # with a step, so few passes reach the end.
    roots, turn = told.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("open")), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("open"))
        roots = write_table(roots, f"{base}/roots-{turn}")
        if roots.where("open").isEmpty():
            break
        turn += 1
    return told.join(roots.drop("open"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
