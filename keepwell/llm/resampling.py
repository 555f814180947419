"""Choosing documents that read like good ones, by importance resampling."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.wordhash import Words, hash_words, mix
from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

# Buckets that n-grams are hashed into, and the most documents known to be good that
# the target model is fitted on.
BUCKETS = 1 << 14
TARGET_DOCUMENTS = 20_000
# Steps that the range of draws is cut into when looking for the lowest one to keep.
STEPS = 1 << 14
# N-grams that the target model starts from, spread as in all texts: with few good
# documents known, it moves away from these only where there is much to go by.
PRIOR_NGRAMS = 128 * BUCKETS


def hashed_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram and the text it is in: single words and pairs, as they
    are written and as kinds (which sorts of characters a word has, and whether it
    repeats the word before)."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    if not len(text):
        return text, text
    pair = text[1:] == text[:-1]
    kinds = words.signs.astype(np.uint64) << np.uint64(1)
    kinds[1:] |= pair & (words.hashes[1:] == words.hashes[:-1])
    parts, owners = [], []
    for salt, units in ((1, words.hashes), (2, mix(kinds + np.uint64(3)))):
        parts += [units + np.uint64(salt), (units[:-1] * np.uint64(0xD1342543DE82EF95) + units[1:])[pair]]
        owners += [text, text[1:][pair]]
    return (mix(np.concatenate(parts)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams per bucket, over all texts and over those marked as target."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        marked = batch.column(1).to_numpy(zero_copy_only=False)
        for words in hash_words(batch.column(0), signs=True):
            buckets, text = hashed_ngrams(words)
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[marked[words.first + text]], minlength=BUCKETS)
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])], ["bucket", "raw", "target"])


def _weights(ratio: np.ndarray, text_at: int, returned: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first ``returned`` fields of each row, with its number of words and its weight."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = batch.column(0).flatten()
            names = [field.name for field in batch.schema.field(0).type][:returned]
            for words in hash_words(fields[text_at], signs=True):
                buckets, text = hashed_ngrams(words)
                n = len(words.bounds) - 1
                weight = np.bincount(text, ratio[buckets], minlength=n).astype(np.float64)  # whole numbers if there is no word
                rows = pa.StructArray.from_arrays([field.slice(words.first, n) for field in fields[:returned]], names)
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.diff(words.bounds).astype(np.int64)), pa.array(weight)], ["given", "n_words", "log_weight"])

    return run


def density_ratio(docs: DataFrame, good: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """For each bucket of n-grams, the log of how much more common it is among good texts.

    Two models give the probability of hashed n-grams: one counted over all of ``docs``,
    one over up to ``TARGET_DOCUMENTS`` of the good ones, chosen by a hash of their id.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    chosen = good.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    marked = texts.join(F.broadcast(chosen.withColumn("good", F.lit(True))), "doc_id", "left")
    counted = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(_counts, "bucket long, raw long, target long")
    target, raw = np.zeros(BUCKETS), np.ones(BUCKETS)
    for row in counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        target[row.bucket], raw[row.bucket] = row.target, row.raw + 1
    share = raw / raw.sum()
    return np.log((target + PRIOR_NGRAMS * share) / (target.sum() + PRIOR_NGRAMS)) - np.log(share)


def lowest_of_largest(draws: DataFrame, count: int) -> float:
    """The ``count``-th largest value of the column ``draw``, exactly.

    Counts the values in equal steps between the smallest and the largest, and goes on
    inside the step that holds the one sought. A pass returns a row a step at most.
    """
    low, high = draws.agg(F.min("draw"), F.max("draw")).first()
    while low < high:
        step = F.floor((F.col("draw") - F.lit(low)) / F.lit((high - low) / STEPS))
        found = draws.where(F.col("draw").between(low, high)).groupBy(step.alias("step")).agg(F.count("*").alias("n"), F.min("draw").alias("low"), F.max("draw").alias("high"))
        for row in sorted(found.collect(), key=lambda r: -r.step):
            if row.n >= count:
                low, high = row.low, row.high
                break
            count -= row.n
    return low


def _drawn(docs: DataFrame, good: DataFrame, seed: int, id_column: str, text_column: str, whole: bool) -> DataFrame:
    """Stores ``given, n_words, log_weight, draw, kept`` for each row of ``docs``; ``given``
    is the row as a struct, or only its id."""
    spark = docs.sparkSession
    ship_package(spark)
    ratio = density_ratio(docs, good, id_column, text_column)
    names = docs.columns if whole else [id_column, text_column]
    returned = len(names) if whole else 1
    given = docs.select(F.struct(*[F.col(f"`{name}`") for name in names]).alias("given"))
    kinds = ", ".join(f"`{name}`: {docs.schema[name].dataType.simpleString()}" for name in names[:returned])
    weighed = given.mapInArrow(_weights(ratio, names.index(text_column), returned), f"given struct<{kinds}>, n_words long, log_weight double")
    uniform = (F.xxhash64(F.lit(seed), F.col("given").getField(id_column).cast("long")).bitwiseAND(F.lit((1 << 52) - 1)) + F.lit(0.5)) / F.lit(float(1 << 52))
    drawn = write_table(weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))), scratch_path(spark, "resample"))
    like = F.when(F.col("n_words") > 0, F.least(F.exp(F.least("log_weight", F.lit(0.0))), F.lit(1.0)))
    total, keep = drawn.agg(F.count_if(F.col("n_words") > 0), F.round(F.sum(like))).first()
    if not total:
        return drawn.withColumn("kept", F.lit(False))
    limit = lowest_of_largest(drawn.where("n_words > 0").select("draw"), max(1, int(keep)))
    return drawn.withColumn("kept", (F.col("n_words") > 0) & (F.col("draw") >= F.lit(limit)))


def resample(docs: DataFrame, good: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draws documents in proportion to their importance weight, without repeats.

    ``good`` has a column ``doc_id`` with documents known to be good. Returns ``doc_id,
    n_words, log_weight, draw, kept`` per row of ``docs``. The log weight tells how much
    likelier a text is among good documents than among all. ``draw`` is that plus Gumbel
    noise that depends on the id and ``seed`` only, so reruns agree; the documents with
    the largest draws are kept. As many are kept as the weights say are like good ones:
    each document counts as its weight, at most 1. Equal draws at the limit are kept
    together. A NULL or empty text, or one without a word, weighs 0 and is not kept. With
    no good document known, nothing else is rejected. Other columns are ignored.
    """
    drawn = _drawn(docs, good, seed, id_column, text_column, whole=False)
    return drawn.select(F.col("given").getField(id_column).cast("long").alias("doc_id"), "n_words", "log_weight", "draw", "kept")


def keep_like_good(docs: DataFrame, good: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``resample`` keeps, with all their columns. Rows pass
    through the scoring whole, so texts are neither shuffled nor joined."""
    return _drawn(docs, good, seed, id_column, text_column, whole=True).where("kept").select("given.*")


def run_quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """All documents, weighed against those labelled as good."""
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id")
    return resample(read_table(spark, root, "documents"), good)
