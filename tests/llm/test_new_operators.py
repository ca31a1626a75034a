"""Fingerprints, hard negatives and the prefix trie against brute-force versions on small rows built here."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.llm import fingerprints as fp
from wattgrid.llm.hard_negatives import CoverTree, hard_negatives
from wattgrid.llm.prefix_trie import DoubleArray, no_ends, sequences, trie_nodes


def brute_trie(rows):
    chats = collections.defaultdict(list)
    for chat, turn, role, text, *_ in rows:
        if chat is not None:
            chats[chat].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(v)) for c, v in chats.items()}
    members = collections.defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = collections.Counter(), collections.Counter(), collections.Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] += not children[p]
        saved[p] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
        if p:
            children[p[:-1]] += 1
            leaves[p[:-1]] += leaves[p]
            saved[p[:-1]] += saved[p]
    ends = lambda p: hashlib.sha256(",".join(str(c) for c in sorted(paths) if paths[c] == p).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], ends(p)) for p, m in members.items())


# Made up: chats that share openings, odd rows, repeated rows, and one opening that most chats have.
CHATS = [(c, t, "user" if t % 2 else "system", "hello" if t == 0 and c % 5 else f"text {c % (t + 2)}") for c in range(60) for t in range(c % 7)]
ODD = [(None, 0, "user", "lost"), (70, None, None, None), (70, 1, "user", ""), (70, 1, "user", ""), (70, 1, "user", "b"), (-3, 0, "system", "hello"), (10 ** 12, 0, "x", "y" * 5000)]


@pytest.mark.parametrize("ranges", [1, 2, 7, 40])
def test_trie_equals_brute_force_for_any_number_of_ranges(spark, ranges):
    rows = [(*r, "extra") for r in CHATS + ODD]
    chats = sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    nodes = trie_nodes(chats, ranges).withColumn("ends", no_ends(F.col("ends_sha256")))
    got = sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends) for r in nodes.collect())
    assert got == brute_trie(rows)


def test_trie_of_no_conversations_is_empty(spark):
    assert trie_nodes(sequences(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_double_array_finds_what_was_added_and_nothing_else():
    random.seed(1)
    trie, nodes, childless = DoubleArray(), {(): 0}, [()]
    for _ in range(5):  # a node's children are added together
        level = sorted((*p, c) for p in childless for c in random.sample(range(50), random.choice([1, 2, 20]) if p else 20))
        parents, codes = np.array([nodes[p[:-1]] for p in level]), np.array([p[-1] for p in level])
        trie.add(parents, codes)
        nodes |= {p: int(t) for p, t in zip(level, trie.children(parents, codes))}
        childless = random.sample(level, min(len(level), 40))
    assert len(set(nodes.values())) == len(nodes) > 200 and min(nodes.values()) == 0
    for path, node in nodes.items():
        got = trie.children(np.full(50, node), np.arange(50))
        assert [int(t) for t in got] == [nodes.get((*path, c), -1) for c in range(50)]


def brute_negatives(rows):
    rows, out = [(i, l, np.array(v)) for i, l, v in rows if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)], []
    for i, label, v in (r for r in rows if r[0] % 10 == 0):
        ranked = sorted((-float(w @ v), j, m) for j, m, w in rows if j != i)
        for score, p, _ in [r for r in ranked if r[2] == label][:5]:
            window = [(n, s) for s, n, m in ranked if m != label and -0.3 * score <= -s <= -0.9 * score][:10]
            out += [(i, p, k, n, -score, -s) for k, (n, s) in enumerate(window, 1)]
    return sorted(out)


@pytest.mark.parametrize("trees", [1, 4])
def test_negatives_equal_brute_force(spark, trees, monkeypatch):
    monkeypatch.setattr("wattgrid.llm.hard_negatives.LEAF_ROWS", 8)
    random.seed(2)
    rows = [(i, i % 3, [float(random.randint(-9, 9) + 20 * (i % 4 == d)) for d in range(4)]) for i in range(300)]
    rows += [(i + 300, i % 3, rows[7][2]) for i in range(40)]  # ties
    rows += [(1000, None, [1.0] * 4), (1010, 1, None), (1020, 1, [1.0, None, 1.0, 1.0]), (1030, 1, [1.0, float("nan"), 1.0, 1.0]), (1040, 2, [float("inf")] * 4), (1050, 1, [0.0] * 4)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, label int, vector array<double>, score int")
    assert sorted(map(tuple, hard_negatives(table, table.where("id % 10 = 0"), trees=trees).collect())) == brute_negatives(rows)
    assert hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_every_row_is_within_its_nodes_bounds():
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(c, 1, (800, 5)) for c in (0, 8, -8)])
    tree = CoverTree.grown(np.arange(2400), np.zeros(2400, int), vectors)
    queries = rng.normal(0, 5, (20, 5))
    low, high = tree.bounds(queries)
    assert len(tree.rows) > 3
    for node, (first, end) in enumerate(tree.rows):
        scores = queries @ tree.vectors[first:end].T
        assert (scores >= low[:, [node]]).all() and (scores <= high[:, [node]]).all()


WORDS = [f"w{i}" for i in range(3000)]


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_likeness_is_near_the_true_share(spark):
    random.seed(4)
    pairs = [(None, ""), ("", "a b"), ("one two", "one two"), ("A b", "a b"), (" a\tb\n", "a b")]
    for n in (6, 30, 300, 3000):
        for kept in (1.0, 0.8, 0.5, 0.0):
            words = random.choices(WORDS, k=n)
            pairs.append((" ".join(words), " ".join(words[:int(n * kept)] + random.choices(WORDS, k=n - int(n * kept)))))
    a, b = fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))
    marked = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", a.alias("a"), b.alias("b"))
    got = {r.i: r for r in marked.select("i", fp.likeness(F.col("a"), F.col("b")).alias("near"), fp.printed(F.col("a")).alias("a"), fp.printed(F.col("b")).alias("b")).collect()}
    for i, (x, y) in enumerate(pairs):
        x, y = shingles(x), shingles(y)
        true = len(x & y) / len(x | y) if x | y else 1.0
        assert got[i].near == pytest.approx(true, abs=0.2)
        assert len(got[i].a) == 256 and (got[i].a == got[i].b) == (x == y)
