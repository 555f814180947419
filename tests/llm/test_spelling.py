"""Spelling variants against all pairs of a few made-up words."""

import random

from keepwell.llm.spelling import count_words, spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(6)
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 3, 3, 4, 6, 12, 30, 100]) for _ in range(500)}
    rows = [(w, n - 1, 0) for w, n in counts.items()] + [(w, 1, 0) for w in counts] + [(None, 9, 0), ("", 9, 0), ("zzzzzzz", None, 0)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n int, root int")).collect()}

    counts = {w: n for w, n in counts.items() if n >= 3}
    around = {w: sorted((-counts[v], v) for v in counts if near(w, v)) for w in counts}
    form = {w: a[0][1] if a and -a[0][0] >= 2 * counts[w] else None for w, a in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), counts[w], len(around[w]), counts.get(form[w])) for w in counts}
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_count_words(spark):
    docs = spark.createDataFrame([("Hello hellO, world's élève",), (None,), ("",), ("ÉLÈVE élève_hello1worlds",)], "text string")
    assert {r.word: r.n for r in count_words(docs).collect()} == {"hello": 3, "world": 1, "worlds": 1, "élève": 2, "ÉlÈve": 1}
