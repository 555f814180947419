"""Joining texts whose sets of word shingles are similar by Jaccard."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.components import connected_components
from keepwell.llm.groups import groups_by_mark, links_within_groups
from keepwell.llm.wordhash import hash_words, shingle_sets
from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

# Minima hashed into one signature, and the chance that two sets exactly at the
# threshold share none of their signatures.
MINIMA = 6
MISS = 1e-9


def signature_count(percent: int) -> int:
    """Signatures a set needs so that a pair at ``percent`` similarity shares one
    with probability 1 - ``MISS``."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** MINIMA)))


def _profiles(width: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    seeds = np.random.default_rng(11).integers(1, 1 << 31, bands * MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    step = np.uint64(0xD1342543DE82EF95)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column(1), lower=True):
                sets = shingle_sets(words, width)
                sizes = np.array([len(s) for s in sets])
                full = np.flatnonzero(sizes)
                marks = np.zeros((bands, len(sets)), np.uint64)
                totals = np.zeros((2, len(sets)), np.uint64)
                if len(full):
                    every = np.concatenate([sets[i] for i in full])
                    starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                    totals[0, full] = np.add.reduceat(every, starts)
                    totals[1, full] = np.add.reduceat(every * (every >> np.uint64(7)), starts)
                    short = (every >> np.uint64(32)).astype(np.uint32)
                    scratch = np.empty_like(short)
                    for k, seed in enumerate(seeds):
                        np.multiply(short, seed, out=scratch)
                        marks[k // MINIMA, full] = marks[k // MINIMA, full] * step + np.minimum.reduceat(scratch, starts)
                    marks += np.arange(1, bands + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
                own = np.where(sizes > 0, bands, 0)
                flat = marks.T[sizes > 0].reshape(-1).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(words.first, len(sets)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(totals[0].view(np.int64)),
                        pa.array(totals[1].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(own)]).astype(np.int32)), pa.array(flat)),
                    ],
                    ["id", "n_shingles", "key_1", "key_2", "marks"],
                )

    return profile


def similar_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later sets (by size) with 100 * shared >= percent * united.

    Index lists hold, per shingle, the sets that contain it ordered by size, so a
    probe jumps over the part of a list whose sizes cannot match. The counts of
    shared shingles of one set give those of a similar one: only the lists of
    shingles in which the two differ are read.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    n = len(order)
    tokens, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    own = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    owner = np.repeat(np.arange(n), sizes)
    by_token = np.lexsort((owner, flat))
    places, keys = owner[by_token], flat[by_token] * np.int64(n) + owner[by_token]

    def counts(ids: np.ndarray, low: int, high: int) -> np.ndarray:
        starts, ends = np.searchsorted(keys, ids * np.int64(n) + low), np.searchsorted(keys, ids * np.int64(n) + high)
        length = ends - starts
        at = np.repeat(starts - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        return np.bincount(places[at], minlength=n)

    known: tuple[np.ndarray, int, int, np.ndarray] | None = None
    for i in range(n):
        high = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        if high <= i + 1:
            continue
        shared = None
        if known and known[1] <= i and high <= known[2]:
            gone = np.setdiff1d(known[0], own[i], assume_unique=True)
            new = np.setdiff1d(own[i], known[0], assume_unique=True)
            if len(gone) + len(new) < len(own[i]) // 2:
                shared = known[3] + counts(new, known[1], known[2]) - counts(gone, known[1], known[2])
        if shared is None:
            far = int(np.searchsorted(sizes, 110 * sizes[i] // percent, "right"))
            shared = counts(own[i], i, far)
            known = (own[i], i, far, shared)
        part = shared[i + 1 : high]
        found = i + 1 + np.flatnonzero(100 * part >= percent * (sizes[i] + sizes[i + 1 : high] - part))
        if len(found):
            yield int(order[i]), order[found]


def _linked_sets(width: int, percent: int) -> Callable[[list[str | None]], Iterator[tuple[int, int]]]:
    def linked(texts: list[str | None]) -> Iterator[tuple[int, int]]:
        sets = [s for words in hash_words(pa.array(texts, pa.string()), lower=True) for s in shingle_sets(words, width)]
        for i, others in similar_pairs(sets, percent):
            for j in others:
                yield i, int(j)

    return linked


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Texts have A-Z lower-cased and are split at ASCII white space; a set holds the
    distinct shingles of ``width`` words (fewer words: the whole sequence as one;
    none or a NULL text: an empty set, linked with nothing). Two documents link
    when 100 * shared >= ``percent`` * united shingles, checked exactly.

    Returns ``doc_id, n_shingles, component_id`` per document, the component being
    the smallest id that links reach. Ids are distinct whole numbers; rows with a
    NULL id are left out, and repeats of an id count as one document. Other columns of
    ``docs`` are not read, so their names cannot clash.

    Documents with equal sets are one from the start. The rest get min-hash
    signatures; those sharing one, directly or through others, form a group, and
    only within groups are whole texts compared, in pairs of blocks of bounded
    size. Links are never listed in full: each block pair hands on one spanning
    forest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    base = scratch_path(spark, "similar-documents")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id IS NOT NULL")
    bands = signature_count(percent)
    schema = "id long, n_shingles long, key_1 long, key_2 long, marks array<long>"
    profiles = write_table(texts.mapInArrow(_profiles(width, bands), schema), f"{base}/profiles")

    keys = ["n_shingles", "key_1", "key_2"]
    first = profiles.where("n_shingles > 0").groupBy(*keys).agg(F.min("id").alias("first"))
    sets = write_table(first, f"{base}/sets")
    marks = profiles.join(sets.select(F.col("first").alias("id")), "id", "left_semi").select(F.explode("marks").alias("mark"), "id")
    groups = write_table(groups_by_mark(marks), f"{base}/groups")
    linked = connected_components(links_within_groups(groups, texts, _linked_sets(width, percent)))

    named = sets.join(linked.select(F.col("node").alias("first"), "component"), "first", "left")
    named = named.select(*keys, F.coalesce("component", "first").alias("component"))
    return (
        profiles.select("id", *keys)
        .join(named, keys, "left")
        .groupBy(F.col("id").alias("doc_id"))
        .agg(F.max("n_shingles").alias("n_shingles"), F.coalesce(F.min("component"), F.col("id")).alias("component_id"))
    )


def run_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose sets of four-word shingles are at least 85 % alike."""
    return similar_documents(read_table(spark, root, "documents"), width=4, percent=85)
