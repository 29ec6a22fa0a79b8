"""Quality rules, the filter audit and ranked search against plain versions, on small tables with odd rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from issue_mart.llm import filter_audit, quality_rules, ranked_search

SPACES = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, id string, n_words string, failed int"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: running text, repeated windows and lines, symbols, capitals, copies, nulls and empty texts."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeéß漢", k=rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    run = prose(9)
    rows = [prose(300), prose(15), f"{prose(40)} {run} {prose(30)} {run}\n{run}", "\n".join([run, prose(5), run, " ", " ", run + " "]), "a " * 30, "x y " * 150]
    rows += [prose(250).upper(), prose(210) + " #", "# $ % & | < > * " * 9, " ".join("A" + word() for _ in range(220)), None, "", " \t\n", "    ", prose(20000), "MIT mit Mit", "a" * 70000]
    return [(k if k != 6 else None, t, rng.choice(["web", "book", None])) for k, t in enumerate([*rows, *rows[:8], rows[0]])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names the operators use themselves must not disturb them.
    return spark.createDataFrame([(i, t, s, "x", "y", 1) for i, t, s in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def measures(text):
    words = re.findall(SPACES, text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(SPACES, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_base_rules(docs, texts, empty):
    found = Counter(tuple(r)[:7] for r in quality_rules.measure_quality(docs).collect())
    expected = [(i, measures(t or "")) for i, t, _ in texts]
    assert found == Counter((i, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]) for i, m in expected)
    assert quality_rules.measure_quality(empty).count() == 0


def test_the_order_of_rules_changes_no_verdict(docs, texts):
    rules = [*quality_rules.BASE_RULES, *quality_rules.RULES]
    stay = Counter(r["doc_id"] for r in quality_rules.apply_rules(docs).where("rejected_by is null").collect())
    for order in (rules, rules[::-1]):
        rows = docs.withColumn("gone", quality_rules.first_failure(order, quality_rules.F.coalesce("text", quality_rules.F.lit(""))))
        assert Counter(r["doc_id"] for r in rows.where("gone is null").collect()) == stay
    assert stay[0] and stay[14]
    assert Counter(r["doc_id"] for r in quality_rules.measure_quality(docs).where("kept").collect()) == stay


def test_rules_that_reject_more_come_first(spark):
    texts = spark.createDataFrame([(f"{k} " + "word " * 50,) for k in range(200)], "text string")
    rules = [quality_rules.Rule("none", ("n_chars",), lambda n: n < 0), quality_rules.Rule("all", ("n_chars",), lambda n: n > 0)]
    assert [r.name for r in quality_rules.by_rejection_per_cost(texts, rules)] == ["all", "none"]


def test_filter_audit(spark, docs, texts, empty):
    labels = {i: (i % 2, int(i % 3 == 0)) for i, *_ in texts if i is not None and i % 5}
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    fails = []
    for i, text, part in texts:
        text = text or ""
        words = re.findall(SPACES, text)
        earlier = [j for j, t, _ in texts if (t or "") == text and j is not None and (i is None or j < i)]
        sets = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), bool(re.search(r"[#$%&*|]", text)), bool(earlier)]
        fails.append((part or "", {f for f, x in zip("ABCDE", sets, strict=True) if x}, *labels.get(i, (0, 0))))
    expected, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {p for p, *_ in fails}:
            left = [f for f in fails if f[0] == part]
            for k, own in enumerate(order, 1):
                gone = [f for f in left if own in f[1]]
                left = [f for f in left if own not in f[1]]
                redundant = sum(own in f[1] for f in fails if f[0] == part) - len(gone)
                alone = sum(f[1] == {own} for f in fails if f[0] == part)
                expected[part, order, k] = [len(left), len(gone), redundant, alone, sum(f[2] for f in gone), sum(f[3] for f in gone)]
                shapley[part, own] += len(gone)
    rows = filter_audit.audit_filters(docs, table).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in rows} == {k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}
    assert len(rows) == len(expected)
    assert filter_audit.audit_filters(empty, table).count() == 0


def test_words_with_equal_hashes_are_told_apart():
    # The hashes are made equal here to force the comparison of bytes.
    text = np.frombuffer(b"ab cd ab abc ", dtype=np.uint8)
    start, end, doc = np.array([0, 3, 6, 9]), np.array([2, 5, 8, 12]), np.zeros(4, dtype=np.int64)
    assert filter_audit.count_distinct(text, doc, np.full(4, 7, dtype=np.uint64), start, end, 1).tolist() == [3]


def ranking(rows, queries, k):
    words = [[w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")] for _, t in rows]
    n, total = sum(map(bool, words)), sum(map(len, words))
    held = Counter(w for ws in words for w in set(ws))
    out = defaultdict(list)
    for item, text in queries.items():
        terms = {w.lower() for w in re.findall(r"\w+", text)}
        scored = []
        for (i, _), ws in zip(rows, words, strict=True):
            tf, m = Counter(ws), 50 + 50 * len(ws) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 20 * m)) for t in terms)
            scored.append((-score, i is None, i))
        out[item] = [(rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:k], 1) if s]
    return dict(out)


@pytest.mark.parametrize("block, depth", [(30_000, 256), (40, 2)])
def test_ranked_search(spark, empty, monkeypatch, block, depth):
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", depth)
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", block)
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["w", "W", "É"]) + str(int(rng.paretovariate(0.5)) % 60) for _ in range(n))
    rows = [(k, text(rng.randint(1, 60))) for k in range(400)] + [(1000, None), (1001, ""), (1002, "., !"), (None, "w1 w2 w3")] + [(2000 + k, "w3 w4 w5") for k in range(30)]
    queries = {1: "w1 w2 w3 w3", 2: "w40 W41 w42 w43", 3: "nothing", 4: "w3 w4 w5 w6 w7 w8"}
    table = spark.createDataFrame([*queries.items(), (5, None)], "item_id long, text string")
    found = defaultdict(list)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    try:
        for r in ranked_search.search_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), table, 20).orderBy("rank").collect():
            found[r["item_id"]].append((r["rank"], r["doc_id"], r["score"]))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {q: r for q, r in ranking(rows, queries, 20).items() if r}
    assert ranked_search.search_documents(empty, table).count() == 0
    assert ranked_search.search_documents(spark.createDataFrame(rows, "doc_id long, text string"), table.limit(0)).count() == 0
