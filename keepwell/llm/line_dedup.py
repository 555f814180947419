"""Removing lines that repeat, exactly or with small edits, across documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.components import Forest, connected_components
from keepwell.llm.groups import groups_by_mark, links_within_groups
from keepwell.llm.wordhash import mix, power_tables
from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

# Edits that two lines may differ by, and the characters a line needs for that; of
# shorter lines only exact repeats count.
MAX_EDITS = 2
MIN_LINE_CHARS = 40
# Lines without any letter or digit, such as a brace, are layout: short ones stay.
HOLDS_WORD = r"[\p{L}\p{N}]"
# Characters hashed together; keeps the working arrays at a few megabytes.
CHUNK_CHARS = 1 << 19


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of each of the ``edits + 1`` even segments of a line."""
    parts = edits + 1
    short, longer = divmod(length, parts)
    cuts, start = [], 0
    for i in range(parts):
        size = short + (i >= parts - longer)
        cuts.append((start, size))
        start += size
    return cuts


def probes(length: int, edits: int) -> list[tuple[int, int, int, int]]:
    """Where a line of ``length`` can hold an untouched segment of a line that is at
    most ``edits`` shorter: (that line's length, segment, start here, size).

    If i edits precede a segment, at most ``edits - i`` follow it, which bounds how far
    it can have moved, seen from either end of the line.
    """
    out = []
    for shorter in range(max(length - edits, edits + 1), length + 1):
        moved = length - shorter
        for i, (start, size) in enumerate(segments(shorter, edits)):
            low = max(0, start - i, start + moved - (edits - i))
            high = min(length - size, start + i, start + moved + (edits - i))
            out += [(shorter, i, at, size) for at in range(low, high + 1)]
    return out


def _same_start(a: str, b: str) -> int:
    """How many characters two texts share at their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether two texts are at most ``edits`` insertions, deletions or replacements apart.

    Bit-parallel (Shift-And over the band): after each character of ``b``, word k has
    bit i set when that many characters of ``a``, moved by the diagonal, are matched
    with k edits. Only the ``2 * edits + 1`` diagonals near the middle are kept. What the
    texts share at their start and end is left out first, which changes no distance.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = _same_start(a, b)
    a, b = a[start:], b[start:]
    end = _same_start(a[::-1], b[::-1])
    a, b = a[: len(a) - end], b[: len(b) - end]
    band = (1 << 2 * edits + 1) - 1
    # bit d of a row: a[: j - edits + d] and b[:j] are at most k edits apart
    rows = [sum(1 << d for d in range(edits, edits + k + 1)) for k in range(edits + 1)]
    padded = "\0" * edits + a + "\0" * (edits + 1)
    size = len(a)
    for j, char in enumerate(b, 1):
        equal = 0
        for d in range(2 * edits + 1):
            at = j - 1 + d
            if edits <= at < size + edits and padded[at] == char:
                equal |= 1 << d
        before, rows[0] = rows[0], rows[0] & equal
        for k in range(1, edits + 1):
            old = rows[k]
            row = old & equal | before | before >> 1
            row |= rows[k - 1] << 1
            before, rows[k] = old, row & band
        if not rows[edits]:
            return False
    return bool(rows[edits] >> (size - len(b) + edits) & 1)


@lru_cache(1 << 14)
def _cuts(length: int, edits: int) -> np.ndarray:
    """Start, end and kind of every probe of a line; kinds differ by segment and by the
    length of the line that owns it. A line's own segments are among its probes."""
    rows = np.array(probes(length, edits), np.int64).reshape(-1, 4)
    return np.stack([rows[:, 2], rows[:, 2] + rows[:, 3], rows[:, 0] * (edits + 1) + rows[:, 1]])


def _marks(edits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A mark for each place where a line can hold a segment of another line: ``mark,
    id``. Lines that a batch repeats are marked once."""

    def marked(lines: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        codes = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), np.uint32)
        powers, inverses = power_tables(len(codes) + 1)
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(powers[: len(codes)] * (codes + np.uint64(0x632BE59BD9B4E019)), out=total[1:])
        lengths, which = np.unique(sizes, return_inverse=True)
        plans = [_cuts(int(length), edits) for length in lengths]
        counts = np.array([p.shape[1] for p in plans])
        own = counts[which]
        row = np.arange(own.sum()) + np.repeat((np.cumsum(counts) - counts)[which] - (np.cumsum(own) - own), own)
        start, end, kind = np.concatenate(plans, axis=1)[:, row]
        first = np.repeat(np.cumsum(sizes) - sizes, own)
        parts = (total[first + end] - total[first + start]) * inverses[first + start]
        marks = mix(parts + kind.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        return pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(np.repeat(ids, own))], ["mark", "id"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = np.unique(batch.column(0).to_numpy(), return_index=True)
            lines = batch.column(1).take(pa.array(at))
            sizes = pc.utf8_length(lines).to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + CHUNK_CHARS, "right")))
                yield marked(lines[first:last], ids[first:last], sizes[first:last])
                first = last

    return run


def _linked_lines(edits: int) -> Callable[[list[str | None]], Iterator[tuple[int, int]]]:
    """Pairs of lines within ``edits``, looked up by their segments: enough of them to
    connect each group. Sets of lines are whole numbers with a bit per line."""

    def linked(lines: list[str | None]) -> Iterator[tuple[int, int]]:
        held: dict[tuple[int, int, str], int] = defaultdict(int)
        forest = Forest()
        members = [1 << i for i in range(len(lines))]  # by the first line of a group
        for i in sorted(range(len(lines)), key=lambda i: len(lines[i])):
            line, met = lines[i], 0
            for length, part, at, size in probes(len(line), edits):
                met |= held.get((length, part, line[at : at + size]), 0)
            while met:
                j = met.bit_length() - 1
                if within_edits(lines[j], line, edits):
                    groups = members[forest.find(i)] | members[forest.find(j)]
                    forest.join(i, j)
                    members[forest.find(i)] = groups
                    met &= ~groups
                    yield j, i
                else:
                    met ^= 1 << j
            for part, (at, size) in enumerate(segments(len(line), edits)):
                held[len(line), part, line[at : at + size]] |= 1 << i

    return linked


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_LINE_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to remove: ``doc_id, positions`` (line numbers from 0).

    Equal lines are one group, and so are lines of at least ``min_chars`` characters that
    are at most ``edits`` insertions, deletions or replacements apart, directly or through
    others. The first occurrence of a group by document id and position stays, the others
    are listed here. Shorter lines without a letter or digit are in no group. Documents
    without repeated lines have no row.

    A line is cut into ``edits + 1`` segments. Of two lines that close, one holds a
    segment of the other unchanged and near its place, so lines meet by length and
    segment; distances are computed only between lines that met.
    """
    spark = docs.sparkSession
    ship_package(spark)
    base = scratch_path(spark, "repeated-lines")
    lines = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.posexplode(F.split(text_column, "\n")).alias("position", "text"))
    lines = lines.select("doc_id", "position", F.xxhash64("text").alias("id"), "text")
    long = F.length("text") >= min_chars
    places = write_table(lines.where(long | F.col("text").rlike(HOLDS_WORD)).select("doc_id", "position", "id"), f"{base}/places")

    lines = lines.where(long)
    marks = lines.select("id", "text").mapInArrow(_marks(edits), "mark long, id long")
    close = write_table(groups_by_mark(marks), f"{base}/groups")
    near = connected_components(links_within_groups(close, lines, _linked_lines(edits)))

    grouped = places.join(near.withColumnRenamed("node", "id"), "id", "left").select("doc_id", "position", F.coalesce("component", "id").alias("line"))
    grouped = write_table(grouped, f"{base}/grouped")
    first = grouped.groupBy("line").agg(F.min(F.struct("doc_id", "position")).alias("first"), F.count("*").alias("n")).where("n > 1")
    again = grouped.join(first, "line").where(F.struct("doc_id", "position") != F.col("first"))
    return again.groupBy("doc_id").agg(F.array_sort(F.collect_set("position")).alias("positions"))


def dedup_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_LINE_CHARS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of the texts and ``removed_lines`` added.

    See ``repeated_lines`` for which lines go. All rows and columns stay; a text may
    become empty, and a NULL text stays NULL. Rows that share a document id count as
    one document. A column of ``docs`` named ``removed_lines`` is replaced.
    """
    found = repeated_lines(docs, edits, min_chars, id_column, text_column)
    found = found.select(F.col("doc_id").alias("_repeated_doc"), F.col("positions").alias("_repeated_lines"))
    joined = docs.drop("removed_lines").join(found.hint("merge"), F.col(id_column) == F.col("_repeated_doc"), "left")
    left = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("_repeated_lines", i))
    text = F.when(F.col("_repeated_lines").isNull(), F.col(text_column)).otherwise(F.array_join(left, "\n"))
    removed = F.coalesce(F.size("_repeated_lines"), F.lit(0)).cast("long")
    return joined.withColumns({text_column: text, "removed_lines": removed}).drop("_repeated_doc", "_repeated_lines")


def run_dedup_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated lines: ``doc_id, removed_lines, text``."""
    return dedup_lines(read_table(spark, root, "documents")).select("doc_id", "removed_lines", "text")
