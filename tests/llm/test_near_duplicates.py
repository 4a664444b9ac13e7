"""Near-duplicate texts and vectors against brute force; components on long chains."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.llm.near_duplicates import links_across, near_duplicates
from custlens.llm.similar_vectors import similar_vectors


def least_reachable(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    random.Random(1).shuffle(edges)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 150)}}


def test_groups_match_all_pairs(make_docs, odd_texts):
    rng, texts = random.Random(3), list(odd_texts)
    for base in range(6):
        words = [f"w{rng.randrange(10**6)}" for _ in range(60)]
        for copy in range(12):  # made-up copies with none to five changed words
            changed = list(words)
            for at in rng.sample(range(60), copy % 6):
                changed[at] = f"c{rng.randrange(10**6)}"
            texts.append((100 + base * 12 + copy, " ".join(changed).upper() if copy % 2 else " ".join(changed)))
    rows = near_duplicates(make_docs(texts), size=3, percent=85).collect()
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k: k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and
              100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = least_reachable(sets, linked)
    assert len(rows) == len(texts)
    assert all((r.component_id, r.kept) == (root[r.doc_id], root[r.doc_id] == r.doc_id) for r in rows)


def test_links_join_groups_once():
    sets = [np.arange(20), np.arange(1, 21), np.arange(2, 22), np.arange(90, 99)]
    assert len(links_across(np.arange(4), np.arange(4), sets, 80)) == 2


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 16))
    rows = [(i, (base[i % 60] + 0.08 * (i // 60) * rng.normal(size=16)).astype("float32").tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [None] * 16), (305, [])]
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    x = np.array([v for _, v in rows[:301]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = np.triu(x @ x.T >= 0.95, 1)
    root = least_reachable(range(306), np.argwhere(close).tolist())
    links = (close | close.T).sum(axis=1)
    assert all((r.component_id, r.n_links) == (root[i], links[i] if i < 301 else 0) for i, r in got.items()) and len(got) == 306


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(6)
    rows = []
    for start, length in [(0, 8), (100, 9), (200, 12)]:
        base = rng.normal(size=(20, length))
        rows += [(start + i, base[i % 20].tolist() if i < 20 else (base[i % 20] + 0.01).tolist()) for i in range(40)]
    rows.append((300, rng.normal(size=13).tolist()))
    got = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    for i, v in rows:
        near = [j for j, w in rows if len(v) == len(w) and np.dot(v, w) >= 0.95 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[i].n_links == len(near) - 1 and (i == 300 or got[i].n_links > 0)


def test_distant_links_are_counted_at_both_ends(spark):
    x = np.random.default_rng(7).normal(size=(300, 3))
    got = similar_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"), cosine=0.8).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.8).sum(axis=1) - 1
    assert all(r.n_links == links[r.vec_id] for r in got) and len(got) == 300


def test_empty_tables(spark, make_docs):
    assert near_duplicates(make_docs([(1, "a")]).where(F.lit(False))).count() == 0
    assert similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
