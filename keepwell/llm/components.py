"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwell.session import scratch_path, ship_package
from keepwell.sources.tables import write_table


class Forest:
    """Disjoint sets of whole numbers, each named by its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent, root = self.parent, x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def join(self, a: int, b: int) -> bool:
        """Unites the sets of ``a`` and ``b``; False when they were one already."""
        a, b = self.find(a), self.find(b)
        if a == b:
            return False
        self.parent[max(a, b)] = min(a, b)
        self.parent.setdefault(min(a, b), min(a, b))
        return True


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One link from each node of a task's links to the smallest node it reaches
    there. The links handed on are never more than those read."""
    for batch in batches:
        forest = Forest()
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            forest.join(a, b)
        nodes = np.fromiter(forest.parent, np.int64, len(forest.parent))
        roots = np.fromiter((forest.find(int(x)) for x in nodes), np.int64, len(nodes))
        far = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[far]), pa.array(roots[far])], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``links`` has two bigint columns, a link a row, in any order, repeats and
    self-links allowed; NULL ends are ignored. ``component`` is the smallest node
    that links reach. A node without links to others has no row.

    Every pass lets each node join its smallest neighbour and keeps only the links
    between different groups, so the links shrink by a large factor a pass and a
    node with very many links is reduced before the shuffle. Passes are stored in
    the shared checkpoint folder, so a lost executor costs no earlier pass.
    """
    spark = links.sparkSession
    ship_package(spark)
    base = scratch_path(spark, "components")
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    links = links.where("a <> b").mapInArrow(_stars, "a long, b long").distinct()
    labels, step = None, 0
    while True:
        links = write_table(links, f"{base}/links-{step}")
        if links.isEmpty():
            break
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = write_table(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("up")), f"{base}/up-{step}")
        higher = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        up = write_table(up.join(higher, "up").select("node", F.col("top").alias("up")), f"{base}/top-{step}")
        links = (
            links.join(up.select(F.col("node").alias("a"), F.col("up").alias("x")), "a")
            .join(up.select(F.col("node").alias("b"), F.col("up").alias("y")), "b")
            .where("x <> y")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
            .distinct()
        )
        if labels is None:
            labels = up.select("node", F.col("up").alias("component"))
        else:
            moved = labels.join(up.select(F.col("node").alias("component"), "up"), "component", "left")
            labels = write_table(moved.select("node", F.coalesce("up", "component").alias("component")), f"{base}/labels-{step}")
        step += 1
    if labels is None:
        return spark.createDataFrame([], "node long, component long")
    return labels
