"""Text operators against plain versions of their rules, over texts made up at random."""

import itertools
import random
import re

import pytest

from keepwell.llm import licenses, line_dedup, line_quality, mixing
from tests.llm.test_similarity import components

BLANKS = " \t\n\x0b\x0c\r"


def test_license_phrases_everywhere(spark):
    rng = random.Random(11)
    words = ["cc", "BY", "by", "General", "public", "license", "all", "Rights", "reserved", "é", "x9"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", ", ", "_", ""]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

    def places(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return len(own), [(i, label) for label, phrase in phrases.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = licenses.summarize_licenses(licenses.scan_licenses(docs)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, found = places(texts[r.doc_id])
        starts = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert {label for _, label in found} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_text_measures(spark):
    rng = random.Random(12)
    texts = ["".join(rng.choice(["a", "b", "#é", "<", "🙂"]) + rng.choice(" \t\n\n\x0b\x1f ") for _ in range(rng.randint(0, 70))) for _ in range(250)]
    texts += ["one two three four five six seven eight nine " * 3, None]

    def measures(text):
        words = [w for w in re.split(f"[{BLANKS}]+", text or "") if w]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = line_quality.text_measures(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {i: measures(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("sources", [1, 2, 4, 11])
def test_targets_share_out_what_full_sources_leave(spark, sources):
    rng = random.Random(sources)
    sizes = {f"s{i:02d}": rng.choice([1, 5, 80, 1000]) for i in range(sources - 1)} | {None: 7}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    left, still, target = 1.5 * sum(sizes.values()), set(sizes), {}
    while still:
        level = left / sum(weight[s] for s in still)
        full = {s for s in still if weight[s] * level > 2 * sizes[s]}
        for s in full or still:
            target[s] = 2 * sizes[s] if full else weight[s] * level
        left -= sum(2 * sizes[s] for s in full)
        still = still - full if full else set()
    got = mixing.source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long"))
    assert {r.source: r.target for r in got.collect()} == pytest.approx(target)


def test_lines_within_two_edits(spark):
    rng = random.Random(13)

    def edited(line):
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(line))
            line = line[:at] + rng.choice(["", "x", line[at] + "y"]) + line[at + rng.randint(0, 1):]
        return line

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    bases = ["".join(rng.choice("abcde fgh") for _ in range(rng.randint(38, 60))) for _ in range(9)] + ["short", "{", ""]
    docs = {i: "\n".join(edited(b) if len(b) > 9 else b for b in rng.choices(bases, k=rng.randint(1, 6))) for i in range(30)}
    places = [(i, k) for i, text in docs.items() for k in range(len(text.split("\n")))]
    line = {(i, k): docs[i].split("\n")[k] for i, k in places}
    counted = [p for p in places if len(line[p]) >= 40 or re.search(r"\w", line[p])]
    linked = [(p, q) for p, q in itertools.combinations(counted, 2) if line[p] == line[q] or (min(len(line[p]), len(line[q])) >= 40 and distance(line[p], line[q]) <= 2)]
    first = components(counted, linked)
    want = {i: "\n".join(line[i, k] for j, k in places if j == i and first.get((i, k), (i, k)) == (i, k)) for i in docs}
    got = line_dedup.dedup_lines(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want and want != docs
