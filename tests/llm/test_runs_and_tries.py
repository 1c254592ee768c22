"""Periodic runs, prefix tries and quality rules against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from requeue.llm import periodic_runs, prefix_trie, rule_quality
from requeue.llm.periodic_runs import Run


def plain_runs(words):
    """Runs by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(24, 3 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((Run(*place, q) for place, q in found.items()), key=lambda run: (run.start, run.period))


def test_runs_match_brute_force():
    draw, total = random.Random(5), 0
    for _ in range(1500):
        letters, size, words = draw.choice([1, 2, 2, 3, 5, 50]), draw.randrange(160), []
        some = lambda most: [b"%d" % draw.randrange(letters) for _ in range(draw.randrange(1, most))]
        while len(words) < size:
            kind = draw.randrange(3)
            if kind == 0:
                words += (some(14) * draw.randrange(1, 9))[: draw.randrange(1, 80)]
            elif kind == 1 and words:
                start = draw.randrange(len(words))
                words += words[start : start + draw.randrange(1, 60)]
            else:
                words += some(20)
        wanted = plain_runs(words)
        assert periodic_runs.runs_in(words) == wanted
        total += len(wanted)
    assert total > 1000


def test_long_texts_of_one_word_or_one_line():
    assert periodic_runs.runs_in([b"a"] * 50_000) == [Run(0, 50_000, 1)]
    line = [b"%d" % i for i in range(300)]
    assert periodic_runs.runs_in(line * 60 + [b"end"]) == [Run(0, 18_000, 300)]


def test_texts_are_cut_to_one_period(documents):
    texts = [None, "", "one", "x " + "a b\x1cc " * 20 + "y", "a " * 23, "\n".join(["la"] * 24)]
    docs = documents(*((i, text, "s") for i, text in enumerate(texts)), (3, texts[3], "s"), (None, "a " * 30, None))
    rows = {row.doc_id: row for row in periodic_runs.periodic_runs(docs).collect()}
    hashed = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [rows[i].n_runs for i in range(6)] == [0, 0, 0, 1, 0, 1]
    assert rows[0][2:6] == (None,) * 4 and rows[0].runs_sha256 == rows[0].collapsed_sha256 == hashed("")
    assert rows[3][1:] == (1, 1, 40, 2, 20000, hashed("1,40,2\n"), hashed("x a b\x1cc y"))
    assert rows[None].n_runs == 1 and rows[5].collapsed_sha256 == hashed("la")
    assert periodic_runs.periodic_runs(docs).count() == len(texts) + 2
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def plain_trie(conversations):
    """All nodes by listing the beginnings of every conversation."""
    members, children, leaves, saved, rows = defaultdict(list), Counter(), Counter(), Counter(), []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children.update(node[:-1] for node in members if node)
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].split()) if node else 0
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(convs), len(node), parent, len(convs), children[node], leaves[node], saved[node],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(rows)


TURNS = "conv_id long, turn int, role string, text string, words string"


@pytest.mark.parametrize("seed", range(3))
def test_trie_matches_brute_force(spark, seed):
    # Chat turns made up for the test, from few enough words that many conversations begin alike.
    draw = random.Random(seed)
    talks = {
        conv: [(draw.choice(["user", ""]), draw.choice(["", "hi", "hi  there", "go on please"])) for _ in range(draw.randrange(5))]
        for conv in [*range(-20, 60), 2**40]
    }
    rows = [(conv, i or None, role or None, text, "clash") for conv, talk in talks.items() for i, (role, text) in enumerate(talk)]
    ids = spark.createDataFrame([(conv,) for conv in talks] + [(None,), (3,)], "conv_id long")
    turns = spark.createDataFrame(draw.sample(rows, len(rows)), TURNS)
    assert Counter(tuple(row) for row in prefix_trie.prefix_trie(turns, ids).collect()) == plain_trie(talks)


def test_trie_of_nothing_and_of_repeated_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(none).count() == 0
    # The same made-up turn twice is two turns.
    twice = spark.createDataFrame([(1, 0, "user", "a b", None)] * 2 + [(None, 0, "user", "a", None)], TURNS)
    assert Counter(tuple(row) for row in prefix_trie.prefix_trie(twice).collect()) == plain_trie({1: [("user", "a b")] * 2})


def test_rules_come_from_tree_paths():
    text = """
  Tree 0 (weight 1.0):
    If (feature 2 <= 0.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 2 > 0.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    Predict: 1.0
"""
    inf = float("inf")
    assert {rule.bounds for rule in rule_quality.rules_of(text)} == {
        ((2, -inf, 0.5),), ((2, -inf, 0.25),), ((2, 0.25, 0.5),), ((2, 0.5, inf),)
    }


def test_quality_rules_separate_held_out_texts(spark, documents):
    good = "The weather in week {} is fine, and trains leave at noon from every larger station."
    junk = "BUY!!! $$$ BUY!!! {} $$$ BUY!!! $$$ BUY!!!"
    texts = documents(*((i, (junk if i % 4 == 0 else good).format(i), "s") for i in range(400)), (900, None, "s"), (901, "", "s"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400) if i % 3], "doc_id long, quality int")
    model = rule_quality.fit(texts, labels)
    scores = {row.doc_id: row.score for row in rule_quality.score(texts, model).select("row.doc_id", "score").collect()}
    assert min(scores[i] for i in range(3, 400, 12)) > 0.8 > 0.2 > max(scores[i] for i in range(0, 400, 12))
    assert 0 <= scores[900] == scores[901] <= 1 and model.weights and "if" in str(model)
    for one_label, score in ((labels.where("quality = 1"), 1), (labels.limit(0), 0.5)):
        same = rule_quality.score(texts, rule_quality.fit(texts, one_label))
        assert same.where(F.abs(F.col("score") - score) > 0.001).count() == 0
