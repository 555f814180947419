"""Operators on single texts and conversations: round trips, models and held-out labels."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from keepwell.llm import chat, licenses, line_quality, mixing, resampling, tokenizer, toxicity

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_tokenizer_agrees_with_tiktoken_and_decodes():
    encoder = tokenizer.BytePairEncoder.from_file(RANK_FILE)
    other = tiktoken.Encoding("own", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(4)
    texts = ["".join(rng.choice("aaabeilnst rhe éß日🙂\n\t 019.,!'") for _ in range(rng.randint(0, 60))) for _ in range(3000)] + ["", "a" * 3000, "the" * 900]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encode_documents_keeps_odd_rows(spark):
    docs = spark.createDataFrame([(1, "the end", 5), (1, None, 5), (None, "", 5)], "doc_id long, text string, n_tokens int")
    got = Counter((r.doc_id, r.n_tokens, len(r.token_ids)) for r in tokenizer.encode_documents(docs, RANK_FILE).collect())
    assert got == Counter([(1, 2, 2), (1, 0, 0), (None, 0, 0)])


def test_chat_windows_read_back(spark):
    # made up for the test: turns that look like the template's own control strings
    said = ["sys <|end|>", "<|turn|> a", "b <\\|x<\\\\| \\", "<", "|>", "$1 \\1", "<<|text|>", None] * 12
    rows = [(1, i, "system" if i == 0 else "user" if i % 2 else "assistant", t) for i, t in enumerate(said)] + [(2, 0, None, ""), (2, 1, "assistant", "x"), (None, 0, "assistant", "y")]
    windows = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=60)
    assert windows.count() > 5
    size = lambda text: sum(4 + -(-len(part) // 4) for part in text)
    for row in chat.parse_windows(windows).collect():
        parts = [turn.split(chat.TEXT)[1].replace("\\|", "|") for turn in row.text.split(chat.END)[:-1]]
        assert len(parts) == 1 or size(parts) <= 60
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = chat.conversation_digests(windows).collect()
    assert {row.conv_id for row in digests} == {1, 2, None}
    for row in digests:
        own = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        trained = "".join(t for r, t in own if r == "assistant")
        assert (row.n_turns, row.turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), digest(trained))


def test_licenses(spark):
    texts = {1: "CC BY cc-by CC by", 2: None, 3: "", 4: "écc by all rights\n\nreserved", 5: "SPDX-License-Identifier: MIT. Licensed under the MIT License", 6: "GNU General Public License, version 3", 7: "cc by " * 500}
    got = {r.doc_id: tuple(r)[1:] for r in licenses.summarize_licenses(licenses.scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))).collect()}
    assert got[1] == (6, 3, 0, 4, "cc-by", "cc-by", 0.5)
    assert got[2] == got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4] == (5, 1, 2, 2, "reserved", "reserved", 0.5)
    assert got[5][1:] == (0, None, None, "", "mit", 1.0)
    assert got[6][4:6] == ("gpl", "gpl,gpl-3.0")
    assert got[7][:4] == (1000, 500, 0, 998)


def test_every_license_rule_finds_its_own_words(spark):
    rng = random.Random(3)

    def example(pattern):
        # made up for the test: one text that the pattern matches, options and gaps drawn at random
        text = re.sub(r"\[(.)[^]]*\]", r"\1", pattern.replace(licenses.GAP, " some holder"))
        while "(?:" in text:
            text = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] and rng.random() < 0.5 else rng.choice(m[1].split("|")), text)
        return re.sub(r"(.)\?", lambda m: rng.choice(["", m[1]]), text)

    rules = [rule for rule in licenses.signature_rules() for _ in range(4)]
    texts = [example(rule.pattern) for rule in rules]
    for rule, text in zip(rules, texts):
        assert re.fullmatch(rule.pattern, text) and rule.keyword in text
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {(s.first, s.last) for s in r.statements} for r in licenses.scan_licenses(docs).collect()}
    assert all((0, len(text.split()) - 1) in found[i] for i, text in enumerate(texts))


def test_license_texts_without_names(spark):
    bsd = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that: 1. ... other materials provided with the distribution."
    texts = {
        "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction',
        "bsd,bsd-2-clause": bsd + " THIS SOFTWARE IS PROVIDED BY us. " + bsd[:110],
        "bsd-3-clause": bsd + " 3. Neither our name nor others may be used to endorse or promote products derived from this software without specific prior written permission.",
        "cc-by-sa-4.0": "Available under Creative Commons Attribution-ShareAlike 4.0 International",
        "mit-0": "MIT-No Attribution",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.summarize_licenses(licenses.scan_licenses(docs)).collect()}
    assert got == dict(enumerate(texts))


def test_quality_measures_and_boilerplate(spark):
    own = [" ".join(chr(97 + i % 26) * (1 + i // 26) + chr(97 + j) for j in range(26)) for i in range(80)]
    texts = {i: f"{own[i]}\nshared line of this host\n" for i in range(60)} | {60: "shared line of this host\n" + "a b c d e f g h i j k l m n o p q r s t u v", 61: None, 62: "x y " * 40, 63: "a#\n\na#\n b"}
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_quality.quality_rules(docs).collect()}
    assert all(got[i].kept for i in range(60)) and got[1].removed_chars > 0 == got[0].removed_chars
    assert got[61].base_failed and got[61].n_words == 0 and got[62].base_failed and got[62].n_repeat_words == 80
    assert (got[63].n_words, got[63].word_chars, got[63].n_symbols, got[63].n_dup_lines) == (3, 5, 2, 1)
    assert not got[60].kept and not got[60].base_failed
    assert got[0].text == texts[0] and got[1].text == f"{own[1]}\n" and got[61].text is None


def test_boilerplate_is_a_share_of_the_host(spark):
    # a small host whose documents all share a line, and a large one where few do
    texts = [(i, f"Menu{' ' * (i % 3)}{i or ''}{'\t' * (i % 2)}\nown {chr(97 + i)}", "small") for i in range(6)] + [(100 + i, f"own {'x' * i}" + "\nthank you" * (i < 60), "large") for i in range(700)]
    found = line_quality.boilerplate_lines(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    assert {r.doc_id: r.positions for r in found.collect()} == {i: [0] for i in range(1, 6)}


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    docs = [(i, "w " * rng.randint(0, 40), f"s{min(i % 9, 4)}" if i % 7 else None) for i in range(900)]
    mixed = mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    taken, target, source = defaultdict(int), {}, {i: s for i, _, s in docs}
    rows = mixed.collect()
    for r in rows:
        taken[source[r.doc_id]] += r.size if r.copy else 0
        target[source[r.doc_id]] = r.target
    assert {r.doc_id for r in rows} == set(source) and max(Counter(r.doc_id for r in rows).values()) <= 2
    assert all(abs(taken[s] - t) <= max(0.01 * t, 5) for s, t in target.items())
    assert abs(sum(target.values()) - 1.5 * sum(len(t.split()) for _, t, _ in docs)) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()))


def test_held_out_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    test = toxicity.held_out(F.col("doc_id"))
    kept = resampling.resample(docs, labels.where((F.col("quality") == 1) & ~test)).join(labels, "doc_id").where(test)
    assert kept.where((F.col("quality") == 1) == F.col("kept")).count() > 0.97 * kept.count()
    scored = toxicity.run_score_toxicity(spark, root).join(labels, "doc_id").where("held_out")
    assert scored.where("toxic = predicted").count() > 0.95 * scored.count()


def matched_phrases(classes):
    """The phrases of a clause by looking back from each word, without states."""
    found, seen = [], {"i": 0, "t": 0}
    for k, c in enumerate(classes):
        told = "r" in classes[:k]
        if c in "it":
            seen[c] += 1
            factor = 1.25 if seen[c] > 1 else 1.0
            since = max([j for j in range(k) if classes[j] in "it"], default=-1)
            if told:
                found.append(("reported", factor))
            elif "n" in classes[since + 1 : k]:
                found.append(("negated", factor))
            else:
                found.append((("aimed " if "y" in classes[:k] else "") + {"i": "insult", "t": "threat"}[c], factor))
        elif c == "y" and "y" not in classes[:k]:
            # the first target takes the last hostile word before it that is neither denied nor reported
            plain = [kind for kind, _ in found if kind in ("insult", "threat")]
            found += [(f"aimed {plain[-1]}", 1.0)] if plain else []
    return found


def test_composed_grammar_matches_every_phrase():
    rng = random.Random(9)
    for _ in range(5000):
        classes = "".join(rng.choice("iityrn..") for _ in range(rng.randint(0, 9)))
        assert list(toxicity.hostile_phrases((c, 1.0 if c in "it" else 0.0) for c in classes)) == matched_phrases(classes), classes
    # made-up clause: an insult of the speaker's own, and a reported one
    words = [toxicity.Grammar({"idiot": 2.0, "scum": 3.0}).word(w) for w in "you idiot she said you are scum".split()]
    assert list(toxicity.hostile_phrases(words)) == [("aimed insult", 2.0), ("reported", 3.75)]


def test_learning_ignores_other_columns(spark):
    docs = spark.createDataFrame([(i, "you made up idiot" if i % 2 else "fine", "x") for i in range(40)], "doc_id long, text string, toxic string")
    labels = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, toxicity.learn_hostility(docs, labels))
    assert all((r.score > 0.5) == bool(r.doc_id % 2) for r in scored.collect())
