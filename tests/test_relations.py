"""Set-similarity and graph operators against brute force on small made-up rows."""

import itertools
import random

from issue_mart.operators.graph import connected_components
from issue_mart.operators.similarity import candidate_pairs, jaccard_pairs, word_set


def test_jaccard_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(12)]
    rows = []
    for i in range(160):
        base = rng.sample(vocab, rng.randint(3, 8))
        if rows and rng.random() < 0.3:
            base = list(rows[rng.randrange(len(rows))][2].split())
            if rng.random() < 0.5:
                base.append(rng.choice(vocab))
        rows.append((i, i % 3, " ".join(base) + ("  " if i % 7 == 0 else "")))
    df = spark.createDataFrame(rows, "id long, grp long, text string")
    sets = df.select("id", "grp", word_set("text").alias("w"))
    got = {(r.a, r.b): r.jaccard for r in jaccard_pairs(sets, "id", "w", 0.8, block=("grp",), min_size=4).collect()}
    words = {i: set(t.lower().split()) for i, _, t in rows}
    want = {}
    for (i, g, _), (j, h, _) in itertools.combinations(rows, 2):
        a, b = words[i], words[j]
        if g == h and len(a) >= 4 and len(b) >= 4:
            s = len(a & b) / len(a | b)
            if s >= 0.8:
                want[(min(i, j), max(i, j))] = s
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_few_sets_of_a_small_vocabulary_are_compared(spark):
    rng = random.Random(8)
    rows = [(i, [f"w{w}" for w in rng.sample(range(40), 6)]) for i in range(400)]
    sets = spark.createDataFrame(rows, "id long, tokens array<string>")
    assert candidate_pairs(sets, 0.8, min_size=4).count() < len(rows)


def test_connected_components_equal_brute_force(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    edges += [(i, i + 1) for i in range(100, 130)]  # a long chain
    edges += [(7, 7)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    want = {}
    for v in adj:
        if v in want:
            continue
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        for w in seen:
            want[w] = min(seen)
    assert got == want
