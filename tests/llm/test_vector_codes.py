"""Vector codes against a plain model of the same rounds."""

import hashlib
import math
import random

from keepwell.llm.vector_codes import compress_vectors, run_compress_vectors


def model(rows):
    """rows: id, label, vector of usable vectors. Codes by id, and the digest."""
    size = len(rows[0][2]) // 4
    rows = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v in rows)
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, _, v in rows[:256]] for p in range(4)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min((apart(part, entry), i) for i, entry in enumerate(book))
    for _ in range(4):
        for p in range(4):
            members = {}
            for _, _, v in rows:
                members.setdefault(nearest(cut(v, p), books[p])[1], []).append(cut(v, p))
            for i, parts in members.items():
                books[p][i] = [sum(column) // len(parts) for column in zip(*parts)]
    codes = {}
    for i, _, v in rows:
        found = [nearest(cut(v, p), books[p]) for p in range(4)]
        codes[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found))
    return codes, hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_compress_vectors(spark, tmp_path):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(30)]
    rows = [(i * 3, rng.choice([None, 1, 2]), [x + rng.gauss(0, 0.2) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(2000 + i, 7, rows[5][2]) for i in range(100)]  # many copies of one vector
    odd = [(-1, 1, None), (-2, 1, []), (-3, 1, [math.nan] * 8), (-4, 1, [math.inf] + [0.0] * 7), (-5, 1, [None] + [0.0] * 7), (-6, 1, [1.0, 2.0])]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, entry int")
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, digest = model(rows)
    by_label = {}
    for i, label, _ in rows:
        by_label[label] = by_label.get(label, 0) + codes[i][1]
    got = run_compress_vectors(spark, str(tmp_path)).collect()
    assert {r.codebooks_sha256 for r in got} == {digest}
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == {i: (*codes[i], by_label[label]) for i, label, _ in rows}
    assert len(got) == len(rows)


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, 0, [0.5, -0.5, 1e30, 0.0, 1.0]), (1, 0, [0.5, -0.5, 1e30, 0.0, 1.0]), (2, 0, [0.0] * 5)], "vec_id long, label int, embedding array<double>")
    codes = compress_vectors(table)
    assert [(r.vec_id, r.code, r.error) for r in codes.rows.orderBy("vec_id").collect()] == [(1, "00000000", 0)] * 2 + [(2, "02020202", 0)]
    assert compress_vectors(table.limit(0)).rows.count() == 0
