"""Near-duplicate embedding vectors by cosine."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwell.llm.components import connected_components
from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import read_table, write_table

# Vectors of one block at most, rows of one comparison inside it, and the share of
# dimensions that the first comparison reads.
BLOCK_VECTORS = 4096
TILE_ROWS = 1024
LEADING_SHARE = 0.4
# Found pairs whose cosines are computed together, and what single precision may
# get wrong in the first comparison.
PAIRS_AT_ONCE = 1 << 16
ROUNDING = 1e-4
BLOCK_COLUMNS = ["size", "block", "low", "high", "ids", "copies", "marks", "marks_2", "vectors"]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def _unit(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for size in set(batch.column(0).to_pylist()):
            units = _unit(_matrix(batch.filter(pc.equal(batch.column(0), size)).column(1)))
            sums[size] = sums.get(size, 0) + units.T @ units
    for size, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([size], pa.int32()), pa.array([total.tobytes()])], ["size", "moments"])


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, its directions of largest spread first. Tasks send one
    square matrix of that length each, whatever the number of vectors."""
    total: dict[int, np.ndarray] = {}
    for row in vectors.select("size", "embedding").mapInArrow(_moments, "size int, moments binary").toLocalIterator():
        part = np.frombuffer(row.moments).reshape(row.size, row.size)
        total[row.size] = total.get(row.size, 0) + part
    return {size: np.linalg.eigh(m)[1][:, ::-1] for size, m in total.items()}


def _placed(axes: dict[int, np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds each vector's place along the first axis."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(0).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                lead = _unit(_matrix(part.column(5))) @ axes[int(size)][:, 0]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lead), *part.columns[1:]], ["size", "lead", *part.schema.names[1:]])

    return run


def _packed(kind: str, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per block of at most ``most`` vectors from rows sorted by length and place.
    Components stay in their own precision."""

    def row(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        lead = np.concatenate([p.column(1).to_numpy() for p in parts])
        packed = [np.concatenate([p.column(i).to_numpy() for p in parts]) for i in range(2, 6)]
        vectors = np.concatenate([_matrix(p.column(6)).astype(kind) for p in parts])
        values = [pa.array([parts[0].column(0)[0].as_py()], pa.int32()), pa.array([int(packed[0][0])]), pa.array([lead.min()]), pa.array([lead.max()])]
        return pa.RecordBatch.from_arrays([*values, *(pa.array([x.tobytes()]) for x in (*packed, vectors))], BLOCK_COLUMNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, parts, held = None, [], 0
        for batch in batches:
            sizes, at = batch.column(0).to_numpy(), 0
            while at < len(batch):
                if held and (held == most or sizes[at] != size):
                    yield row(parts)
                    parts, held = [], 0
                size = sizes[at]
                end = min(at + most - held, int(np.searchsorted(sizes, size, "right")))
                parts.append(batch.slice(at, end - at))
                held, at = held + end - at, end
        if held:
            yield row(parts)

    return run


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that were packed into blocks, without their vectors."""
    for batch in batches:
        for i in range(len(batch)):
            columns = [pa.array(np.frombuffer(c[i].as_py(), np.int64)) for c in batch.columns]
            yield pa.RecordBatch.from_arrays(columns, ["first", "copies", "mark", "mark_2"])


def close_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows whose cosine is at least ``cosine``, some at a time.

    Rows are turned onto the principal axes. The first comparison reads the leading
    ones only and adds the largest product that the rest can still give, the product
    of the remaining lengths; pairs that cannot reach the threshold end there. The
    others get their cosine in double precision.
    """
    a, b = _unit(left), _unit(right)
    lead = max(1, round(LEADING_SHARE * a.shape[1]))

    def bounded(x: np.ndarray) -> np.ndarray:
        turned = x @ axes
        return np.hstack([turned[:, :lead], np.linalg.norm(turned[:, lead:], axis=1, keepdims=True)]).astype(np.float32)

    first, second = bounded(a), bounded(b).T.copy()
    for top in range(0, len(a), TILE_ROWS):
        reach = first[top : top + TILE_ROWS] @ second
        i, j = np.divmod(np.flatnonzero(reach >= cosine - ROUNDING), len(b))
        for s in range(0, len(i), PAIRS_AT_ONCE):
            x, y = top + i[s : s + PAIRS_AT_ONCE], j[s : s + PAIRS_AT_ONCE]
            near = np.einsum("ij,ij->i", a[x], b[y]) >= cosine
            yield x[near], y[near]


def _compared(axes: dict[int, np.ndarray], cosine: float, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per pair of blocks: how many vectors each vector links with, and links that
    connect what is linked (``n`` is NULL in those)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                r = batch.slice(i, 1).to_pylist()[0]
                same = r["ids"] == r["ids_2"]
                ids = np.frombuffer(r["ids"] if same else r["ids"] + r["ids_2"], np.int64)
                copies = np.frombuffer(r["copies"] if same else r["copies"] + r["copies_2"], np.int64)
                left, right = (np.frombuffer(r[k], kind).astype(np.float64).reshape(-1, r["size"]) for k in ("vectors", "vectors_2"))
                shift = 0 if same else len(left)
                count, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for x, y in close_pairs(left, right, axes[r["size"]], cosine):
                    y = y + shift
                    x, y = (x[x != y], y[x != y]) if same else (x, y)
                    np.add.at(count, x, copies[y])
                    if not same:
                        np.add.at(count, y, copies[x])
                    while len(x) and (label[x] != label[y]).any():
                        low = np.minimum(label[x], label[y])
                        for side in (x, y):
                            np.minimum.at(label, label[side], low)
                            np.minimum.at(label, side, low)
                        label = label[label]
                while (label != label[label]).any():
                    label = label[label]
                some, far = np.flatnonzero(count), np.flatnonzero(label != np.arange(len(ids)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([ids[some], ids[far]])),
                        pa.array(np.concatenate([ids[some], ids[label[far]]])),
                        pa.array([*count[some].tolist(), *[None] * len(far)], pa.int64()),
                    ],
                    ["a", "b", "n"],
                )

    return run


def block_pairs(blocks: DataFrame, cosine: float) -> DataFrame:
    """Each pair of stored blocks that may hold vectors as close as ``cosine``, once.
    Tasks read their two parts of the blocks from storage; no pair is shuffled."""
    step = math.sqrt(max(2 - 2 * cosine, 0)) + ROUNDING
    one = blocks.select("size", "block", "low", "high", "ids", "copies", "vectors")
    other = one.select(*(F.col(c).alias(f"{c}_2") for c in one.columns))
    near = (F.col("size") == F.col("size_2")) & (F.col("block") <= F.col("block_2")) & (F.col("low_2") - F.col("high") <= step) & (F.col("low") - F.col("high_2") <= step)
    return one.join(other.hint("shuffle_replicate_nl"), near).select("size", "ids", "copies", "vectors", "ids_2", "copies_2", "vectors_2")


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", block: int = BLOCK_VECTORS
) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``cosine``.

    Returns ``vec_id, n_links, component_id, kept`` per row: how many other rows it
    links with directly, the smallest id that links reach, and whether that is its
    own. Vectors that are NULL, empty, zero or hold a NULL or non-finite component
    link with nothing, and vectors of different lengths do not link. Ids are
    distinct whole numbers. No other column is read.

    Equal vectors are one row with a count from the start. Vectors are packed into
    blocks sorted along their first principal axis; unit vectors that close lie within
    one step of it, so blocks further apart do not meet. The blocks are stored once and
    tasks read the pairs they compare from there: what is written grows with the number
    of vectors, not with the number of pairs. Rows find their group by a 128-bit hash of
    their vector, so vectors are shuffled once, to find equal ones.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    base = scratch_path(spark, "near-vectors")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where((F.size("embedding") > 0) & sound & F.exists("embedding", lambda x: x != 0))
    axes = principal_axes(usable.select(F.size("embedding").alias("size"), "embedding"))

    marks = [F.xxhash64("embedding").alias("mark"), F.xxhash64(F.lit(1), "embedding").alias("mark_2")]
    distinct = usable.groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = distinct.select(F.size("embedding").alias("size"), "id", "copies", *marks, "embedding")
    held = distinct.schema["embedding"].dataType
    kind = "float32" if held.elementType.typeName() == "float" else "float64"
    placed = distinct.mapInArrow(_placed(axes), f"size int, lead double, id long, copies long, mark long, mark_2 long, embedding {held.simpleString()}")
    packed = placed.sortWithinPartitions("size", "lead").mapInArrow(
        _packed(kind, block), "size int, block long, low double, high double, ids binary, copies binary, marks binary, marks_2 binary, vectors binary"
    )
    blocks = write_table(packed, f"{base}/blocks")

    matched = block_pairs(blocks, cosine)
    found = write_table(matched.mapInArrow(_compared(axes, cosine, kind), "a long, b long, n long"), f"{base}/found")

    links = found.where("n IS NOT NULL").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.where("n IS NULL").select("a", "b"))
    firsts = blocks.select("ids", "copies", "marks", "marks_2").mapInArrow(_members, "first long, copies long, mark long, mark_2 long")
    named = (
        firsts.join(links, "first", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("mark", "mark_2", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    sound_rows = usable.select("id", *marks).join(named, ["mark", "mark_2"]).select("id", "n_links", "component_id")
    return (
        rows.select("id")
        .join(sound_rows, "id", "left")
        .select(
            F.col("id").alias("vec_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
        )
    )


def run_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all embedding vectors."""
    return near_vectors(read_table(spark, root, "embeddings"))
