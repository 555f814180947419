"""Set, line and vector similarity against brute force over small tables."""

import itertools
import random

import numpy as np
import pytest

from keepwell.llm.line_dedup import dedup_lines, within_edits
from keepwell.llm.shingle_join import similar_documents, similar_pairs
from keepwell.llm.vectors import block_pairs, near_vectors
from keepwell.sources.tables import write_table


def components(nodes, linked):
    """The smallest node reachable from each node."""
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def made_texts():
    """Invented word salad: groups of edited copies, repeats, short and empty texts."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "One", "a b c", "A B C"]
    for _ in range(12):
        words = [rng.choice("abcdefghijkl") * rng.randint(1, 5) for _ in range(rng.randint(5, 90))]
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new%d" % rng.randint(0, 99)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80)])
def test_similar_documents(spark, width, percent):
    texts = dict(enumerate(made_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    sets = {i: shingles(t, width) for i, t in texts.items()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = components(sets, linked)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, width, percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_similar_pairs_reuses_counts_exactly():
    rng = np.random.default_rng(5)
    base = rng.choice(5000, 200, replace=False)
    sets = [np.unique(np.concatenate([base[rng.random(200) > cut], rng.choice(5000, 6)])).astype(np.uint64) for cut in rng.random(60) * 0.2]
    got = {tuple(sorted((i, int(j)))) for i, others in similar_pairs(sets, 80) for j in others}
    want = {(i, j) for i, j in itertools.combinations(range(60), 2) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert got == want and want


def test_dedup_lines(spark):
    long = "this made up line is long enough to be compared with others"
    rows = [(1, f"short\n{long}\nshort"), (2, long), (3, long.replace("made up", "made  up")), (4, None), (5, ""), (6, f"{long}!!!\nmore"), (7, "short\nshort"), (8, "}\n\nshorn\n}\n")]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, removed_lines int")
    got = {r.doc_id: (r.text, r.removed_lines) for r in dedup_lines(docs).collect()}
    assert got == {1: (f"short\n{long}", 1), 2: ("", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: (rows[5][1], 0), 7: ("", 2), 8: (rows[7][1], 0)}
    assert dedup_lines(docs.limit(0)).count() == 0


def test_within_edits():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(1)
    for _ in range(4000):
        a, b = ("".join(rng.choice("ab") for _ in range(rng.randint(0, 8))) for _ in range(2))
        assert [within_edits(a, b, k) for k in (1, 2, 3)] == [distance(a, b) <= k for k in (1, 2, 3)]


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6))
    rows = {i: (centres[i % 8] + rng.normal(size=6) * 0.25).tolist() for i in range(60)}
    rows |= {60: rows[0], 61: rows[0], 62: None, 63: [], 64: [0.0] * 6, 65: [float("nan")] * 6, 66: [1.0, None, 0.0, 0.0, 0.0, 0.0], 67: [1.0, 2.0]}
    usable = {i: np.array(v) for i, v in rows.items() if i < 62 or i == 67}
    cosine = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    linked = [(a, b) for a, b in itertools.combinations(usable, 2) if cosine(usable[a], usable[b])]
    want = components(rows, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (sum(i in pair for pair in linked), want[i], want[i] == i) for i in rows}


def test_vectors_in_many_blocks(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    rows = [(i, (centres[i % 20] + rng.normal(size=8) * 0.2).tolist()) for i in range(400)] + [(400, [0.0, *[1.0] * 7]), (401, [-0.0, *[1.0] * 7])]
    for kind in ("float", "double"):
        table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>")
        one, many = (sorted(map(tuple, near_vectors(table, block=n).collect())) for n in (4096, 7))
        assert one == many and sum(r[1] for r in one) > 400
        assert one[400][2] == one[401][2]


def test_pairs_of_blocks_are_not_shuffled(spark, tmp_path):
    rows = [(2, i, i / 10, i / 10, b"", b"", b"") for i in range(8)] + [(3, 9, 0.0, 0.0, b"", b"", b"")]
    blocks = spark.createDataFrame(rows, "size int, block long, low double, high double, ids binary, copies binary, vectors binary")
    pairs = block_pairs(write_table(blocks, str(tmp_path / "blocks")), 0.98)
    assert pairs.count() == 9 + 7 + 6  # steps of 0.1, and vectors reach 0.2
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
