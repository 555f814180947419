"""Compressing vectors to a few bytes each, by codebooks learned from all of them.

A vector is cut into equal parts. Each part position has a codebook, and a part is
stored as the number of its nearest entry there. The codebooks are improved in rounds
(Lloyd's algorithm) over rows that live with their entry: a part stays in the table
part of the entry that owns it, an entry moves to the mean of the members found there,
and only parts that change entry go through the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

PARTS = 4
ENTRIES = 256  # a code is one byte
ROUNDS = 4
# Components are whole steps of 1/1024; beyond this many steps they count as that many,
# which keeps squared distances exact.
STEPS = 1024
LARGEST = 1 << 24
ROWS_AT_ONCE = 4096

MEMBERS = "row long, id long, label {label}, position int, entry int, part array<int>"


class Codes(NamedTuple):
    """``rows``: ``vec_id, label, code, error`` per vector. ``codebooks``: for each part
    position, the entries as rows of whole numbers."""

    rows: DataFrame
    codebooks: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(str(x) for book in self.codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def _steps(column: pa.Array, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)
    return np.clip(np.floor(values * STEPS), -LARGEST, LARGEST).astype(np.int32)


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its nearest entry, the first of equally near ones, and the squared
    distance. Exact: products are summed in doubles only while these hold every sum."""
    far = max(int(np.abs(x).max(initial=0)) for x in (rows, book))
    kind = np.float64 if 4 * rows.shape[1] * far * far < 1 << 53 else np.int64
    entries, book = np.zeros(len(rows), np.int32), book.astype(kind)
    distances = np.zeros(len(rows), np.int64)
    for top in range(0, len(rows), ROWS_AT_ONCE):
        some = rows[top : top + ROWS_AT_ONCE].astype(kind)
        apart = (book * book).sum(1) - 2 * (some @ book.T)
        best = apart.argmin(1)
        entries[top : top + len(some)] = best
        distances[top : top + len(some)] = apart[np.arange(len(some)), best] + (some * some).sum(1)
    return entries, distances


def _cut(bounds: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each part of each vector, without an entry yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _steps(batch.column(3), bounds[-1])
            for position, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                part = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * (b - a), steps[:, a:b].ravel())
                same = [pa.array(np.full(len(batch), v, np.int32)) for v in (position, -1)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], *same, part], ["row", "id", "label", "position", "entry", "part"])

    return run


def _by_position(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The members of each batch by part position, with their parts as a matrix."""
    for batch in batches:
        positions = batch.column("position").to_numpy()
        for position in np.unique(positions):
            own = batch.filter(pa.array(positions == position))
            parts = own.column("part").flatten().to_numpy(zero_copy_only=False)
            yield int(position), own, parts.reshape(len(own), -1) if len(parts) else np.zeros((len(own), 0), np.int32)


def _assigned(books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members with their nearest entry now, the distance to it, and whether it is
    another one than before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for position, own, parts in _by_position(batches):
            entries, distances = nearest(parts, books[position])
            moved = entries != own.column("entry").to_numpy()
            columns = [*own.columns[:4], pa.array(entries), own.column(5), pa.array(distances), pa.array(moved)]
            yield pa.RecordBatch.from_arrays(columns, [*own.schema.names, "error", "moved"])

    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the members of each entry here add up to, a row for each component."""
    for position, own, parts in _by_position(batches):
        entries, place = np.unique(own.column("entry").to_numpy(), return_inverse=True)
        width = parts.shape[1]
        order = np.argsort(place, kind="stable")
        firsts = np.searchsorted(place[order], np.arange(len(entries)))
        sums = np.add.reduceat(parts[order].astype(np.int64), firsts, axis=0)
        columns = [np.full(sums.size, position, np.int32), np.repeat(entries, width), np.tile(np.arange(width, dtype=np.int32), len(entries)), sums.ravel(), np.repeat(np.bincount(place), width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["position", "entry", "component", "total", "members"])


def _moved_to_owners(movers: DataFrame) -> DataFrame:
    """Members dealt out by position, entry and salt. An entry with more members than a
    quarter of a mean partition has several salts, so no task gets one entry's all."""
    sizes = movers.groupBy("position", "entry").count().collect()  # a row for each entry at most
    if not sizes:
        return movers
    room = max(1, sum(r["count"] for r in sizes) // (4 * int(movers.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    salts = np.ones((PARTS, ENTRIES), np.int64)
    for r in sizes:
        salts[r.position, r.entry] = -(-r["count"] // room)
    own = F.get(F.lit(salts.ravel().tolist()), F.col("position") * ENTRIES + F.col("entry"))
    return movers.withColumn("salt", F.pmod(F.xxhash64("row"), own)).repartition("position", "entry", "salt").select(movers.columns)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> Codes:
    """Codes of ``PARTS`` bytes for all vectors, and the codebooks that they point into.

    Vectors that are NULL, empty, or hold a NULL or non-finite component have no row,
    nor have those of another length than most vectors have. Of equally common lengths
    the greatest counts. The codebooks start as the parts of the vectors with the
    smallest ids; with fewer than ``ENTRIES`` vectors they are shorter. An entry without
    members stays as it is. Rows that share an id are coded one by one. Without any
    vector the result is empty, and so are the codebooks. ``error`` is the squared
    distance between vector and code, in steps of 1/1024. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    base = scratch_path(spark, "vector-codes")
    finite = F.forall("vector", lambda x: F.abs(x) < F.lit(float("inf")))
    given = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    given = given.where((F.size("vector") > 0) & finite)
    common = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    given = given.where(F.size("vector") == size)
    bounds = [size * i // PARTS for i in range(PARTS + 1)]

    first = [r.vector for r in given.orderBy("id", "vector").limit(ENTRIES).collect()]
    first = np.clip(np.floor(np.array(first, np.float64).reshape(-1, size) * STEPS), -LARGEST, LARGEST).astype(np.int64) if first else np.zeros((0, 0), np.int64)
    books = [first[:, a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    kind = given.schema["label"].dataType.simpleString()
    schema = MEMBERS.format(label=kind)
    if not common:
        return Codes(spark.createDataFrame([], f"vec_id long, label {kind}, code string, error long"), books)

    members = given.select(F.monotonically_increasing_id().alias("row"), "id", "label", "vector").mapInArrow(_cut(bounds), schema)
    for turn in range(ROUNDS):
        placed = write_table(members.mapInArrow(_assigned(books), f"{schema}, error long, moved boolean"), f"{base}/placed-{turn}", ["moved"])
        movers, stayed = (placed.where(F.col("moved") == flag).select(members.columns) for flag in (True, False))
        members = stayed.unionByName(write_table(_moved_to_owners(movers), f"{base}/arrived-{turn}"))
        totals = members.mapInArrow(_totals, "position int, entry int, component int, total long, members long")
        books = [book.copy() for book in books]
        for r in totals.groupBy("position", "entry", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
            books[r.position][r.entry, r.component] = r.total // r.members

    last = members.mapInArrow(_assigned(books), f"{schema}, error long, moved boolean")
    digits = [F.max(F.when(F.col("position") == i, F.lower(F.lpad(F.hex("entry"), 2, "0")))) for i in range(PARTS)]
    codes = last.groupBy("row").agg(F.max("id").alias("vec_id"), F.max("label").alias("label"), F.concat(*digits).alias("code"), F.sum("error").alias("error"))
    return Codes(write_table(codes.drop("row"), f"{base}/codes"), books)


def run_compress_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings, with the summed error of the vectors that share a label."""
    codes = compress_vectors(read_table(spark, root, "embeddings"))
    by_label = codes.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    told = codes.rows.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return told.select("vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))
