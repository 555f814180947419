"""Grouping texts that share a mark, and comparing texts within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwell.llm.components import Forest, connected_components

# Texts of one block; larger groups are compared in pairs of blocks.
BLOCK_TEXTS = 1000
# Bits that tell which ids may be in a group; a fixed 2 MiB, whatever their number.
MEMBER_BITS = 1 << 24


def _to_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by mark: a link from each text to the first one of its mark.
    Only the last mark is carried from batch to batch."""
    mark = first = None
    for batch in batches:
        marks, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if not len(marks):
            continue
        begins = np.concatenate([[True], marks[1:] != marks[:-1]])
        heads = ids[np.maximum.accumulate(np.where(begins, np.arange(len(ids)), 0))]
        if mark == marks[0]:
            heads[: np.argmax(begins[1:]) + 1 if begins[1:].any() else len(heads)] = first
        mark, first = marks[-1], heads[-1]
        far = heads != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(heads[far])], ["a", "b"])


def groups_by_mark(marks: DataFrame) -> DataFrame:
    """Groups of ids that share a mark, directly or through others: ``node, component``.

    ``marks`` has the bigint columns ``mark`` and ``id``. A mark shared by very many
    ids costs one link for each of them, not one for each pair.
    """
    ordered = marks.select("mark", "id").repartition("mark").sortWithinPartitions("mark")
    return connected_components(ordered.mapInArrow(_to_first, "a long, b long"))


def _compared(linked: Callable[[list[str | None]], Iterator[tuple[int, int]]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """From rows sorted by group and block pair: links that connect what is linked."""

    def links(ids: list[int], texts: list[str | None]) -> pa.RecordBatch:
        forest = Forest()
        found = [(ids[i], ids[j]) for i, j in linked(texts) if forest.join(i, j)]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, texts = None, [], []
        for batch in batches:
            for group, low, high, own, text in zip(*(column.to_pylist() for column in batch.columns)):
                if (group, low, high) != key:
                    if len(ids) > 1:
                        yield links(ids, texts)
                    key, ids, texts = (group, low, high), [], []
                ids.append(own)
                texts.append(text)
        if len(ids) > 1:
            yield links(ids, texts)

    return run


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(MEMBER_BITS))


def _held(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            held = np.flatnonzero((bits[slots >> 3] >> (slots & 7)) & 1)
            _, once = np.unique(batch.column(0).to_numpy()[held], return_index=True)
            yield batch.select([0, 1]).take(pa.array(held[once]))

    return run


def possible_members(groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``id`` may be in ``groups``, so that most others are
    not shuffled to find out. No member is lost; some others stay, more of them the more
    members there are. Repeats of an id within a batch go."""
    slots = groups.select((_slot("node") + 1).alias("slot"))
    maps = slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(MEMBER_BITS >> 3, np.uint8)
    for row in maps.toLocalIterator():
        own = np.frombuffer(row.bits, np.uint8)
        bits[(row.part - 1) * len(own) : row.part * len(own)] = own
    return texts.select("id", "text", _slot("id").alias("slot")).mapInArrow(_held(bits), "id long, text string")


def links_within_groups(groups: DataFrame, texts: DataFrame, linked: Callable[[list[str | None]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links between the texts of each group: columns ``a, b``.

    ``groups`` has ``node, component``; ``texts`` has ``id, text``, repeats of an id
    being equal. ``linked`` gets some texts of a group and yields the index pairs that
    link. A group of more than ``BLOCK_TEXTS`` is split into blocks and each pair of
    blocks is one call, so no call holds more than about two blocks. A call hands on
    no more links than it has texts: enough to connect what is linked.
    """
    sized = groups.groupBy("component").agg(F.ceil(F.count("*") / F.lit(BLOCK_TEXTS)).cast("int").alias("blocks"))
    own = (F.abs(F.xxhash64("node")) % F.col("blocks")).cast("int")
    members = groups.join(sized, "component").select("component", F.col("node").alias("id"), "blocks", own.alias("own"))
    placed = members.join(possible_members(groups, texts), "id").dropDuplicates(["id"])
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "text")
    keys = ["component", "low", "high"]
    return placed.repartition(*keys).sortWithinPartitions(*keys, "id").mapInArrow(_compared(linked), "a long, b long")
