"""Quality rules for documents: measures of the text itself, and lines that recur
across the documents of one host."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.wordhash import Words, hash_words, windows
from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A line found in more than this share of a host's documents, and in at least so many,
# is boilerplate there; a document is depleted when boilerplate leaves it fewer
# characters than these, or a smaller share of its own.
MAX_LINE_PERCENT = 10
MIN_LINE_DOCUMENTS = 5
MIN_LEFT_CHARS = 60
MIN_LEFT_PERCENT = 10

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: Words, width: int = WINDOW_WORDS) -> np.ndarray:
    """Per text: words inside any run of ``width`` words that the text holds twice or more."""
    every, bounds = windows(words, width)
    out = np.zeros(len(bounds) - 1, np.int64)
    if not len(every):
        return out
    text = np.repeat(np.arange(len(out)), np.diff(bounds))
    order = np.lexsort((every, text))
    same = (every[order][1:] == every[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(every), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    starts = np.flatnonzero(again)
    if len(starts):
        at = starts - bounds[text[starts]] + words.bounds[text[starts]]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + width, -1)
        inside = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
        out[:] = inside[words.bounds[1:]] - inside[words.bounds[:-1]]
    return out


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hash_words(batch.column(1)):
            n = len(words.bounds) - 1
            chars, symbols, repeats = [], [], []
            for text in batch.column(1).slice(words.first, n).to_pylist():
                text = text or ""
                chars.append(len(text) - sum(map(text.count, WHITE_SPACE)))
                symbols.append(sum(map(text.count, SYMBOLS)))
                lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
                repeats.append(len(lines) - len(set(lines)))
            columns = [np.diff(words.bounds), np.array(chars), np.array(symbols), np.array(repeats), repeated_words(words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, n), batch.column(1).slice(words.first, n), *(pa.array(c.astype(np.int64)) for c in columns)],
                ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            )


def text_measures(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document, beside ``doc_id, text``: words (runs without ASCII white space), their characters, symbol
    characters, lines equal to an earlier one, and words in repeated runs of eight."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_measure, f"doc_id long, text string, {MEASURES}")


def normal_line(line: Column) -> Column:
    """A line without case, digits and outer white space, as compared across documents."""
    return F.btrim(F.translate(F.lower(line), "0123456789", ""), F.lit(" \t\n\x0b\x0c\r"))


def line_chars(text: Column) -> Column:
    """Characters of a text's lines in their normal form."""
    return F.aggregate(F.split(F.coalesce(text, F.lit("")), "\n"), F.lit(0).cast("long"), lambda n, line: n + F.length(normal_line(line)))


def boilerplate_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", max_percent: int = MAX_LINE_PERCENT, min_documents: int = MIN_LINE_DOCUMENTS) -> DataFrame:
    """Lines to remove: ``doc_id, positions`` (line numbers from 0).

    Lines are compared by a 64-bit hash of their normal form. Documents with equal
    lines throughout count once, so copies alone do not turn a text into
    boilerplate. A line in more than ``max_percent`` of the different documents of a
    host, and in at least ``min_documents``, is removed everywhere but in the one with
    the smallest id. A NULL host is a host of its own. Documents without such lines
    have no row.
    """
    base = scratch_path(docs.sparkSession, "boilerplate")
    parts = F.transform(F.split(F.coalesce(text_column, F.lit("")), "\n"), lambda x, i: F.struct(normal_line(x).alias("line"), i.alias("position")))
    hashed = F.transform(F.filter(parts, lambda x: x["line"] != ""), lambda x: F.struct(F.xxhash64(x["line"]).alias("line"), x["position"].alias("position")))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(host_column).cast("string"), F.lit("\0")).alias("host"), hashed.alias("lines"))
    content = F.xxhash64(F.transform("lines", lambda x: x["line"]))
    lines = write_table(rows.select("doc_id", "host", content.alias("content"), F.inline("lines")), f"{base}/lines")
    hosts = lines.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("host_documents"))
    once = lines.groupBy("host", "line", "content").agg(F.min("doc_id").alias("doc_id"))
    common = once.groupBy("host", "line").agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper")).where(F.col("documents") >= min_documents)
    common = common.join(hosts, "host").where(100 * F.col("documents") > max_percent * F.col("host_documents"))
    common = write_table(common.select("host", "line", "keeper"), f"{base}/common")
    removed = lines.join(common, ["host", "line"]).where("doc_id <> keeper")
    return write_table(removed.groupBy("doc_id").agg(F.array_sort(F.collect_set("position")).alias("positions")), f"{base}/removed")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Every document without the boilerplate of its host, with measures, whether it
    fails the basic rules, and whether it stays.

    A document fails with fewer than 20 words, or with more than 30 % of its words in
    repeated runs, both as it came. One that passes still goes when the lines it shares
    with many other documents of its host leave too little of it. NULL texts have no
    words. Returns ``doc_id, text`` (what is left), the measures, ``line_chars,
    removed_chars, base_failed, kept``; one row per row of ``docs``. Rows that share a
    document id count as one document.
    """
    shared = boilerplate_lines(docs, id_column, text_column, host_column).withColumnRenamed("doc_id", "_shared_doc")
    joined = text_measures(docs, id_column, text_column).join(shared, F.col("doc_id") == F.col("_shared_doc"), "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("positions", i)), "\n")
    cleaned = joined.withColumn("line_chars", line_chars(F.col("text"))).withColumn("text", F.when(F.col("positions").isNull(), F.col("text")).otherwise(rest))
    left = F.when(F.col("positions").isNull(), F.col("line_chars")).otherwise(line_chars(F.col("text")))
    cleaned = cleaned.withColumn("removed_chars", F.col("line_chars") - left)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    left = F.col("line_chars") - F.col("removed_chars")
    depleted = (F.col("removed_chars") > 0) & ((left < MIN_LEFT_CHARS) | (100 * left < MIN_LEFT_PERCENT * F.col("line_chars")))
    return cleaned.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~depleted).drop("_shared_doc", "positions")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules over all documents, their source taken as the host."""
    told = quality_rules(read_table(spark, root, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return told.select(*first, *[c for c in told.columns if c not in first])
