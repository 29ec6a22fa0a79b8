"""Toxic spans and document scores from a linear-chain conditional random field.

Training needs only document labels. Words and word beginnings that
stand in toxic documents far more often than in clean ones label the tokens of
the toxic documents; the chain then learns a weight for every such feature and
for passing from one state to the other. For a text, the forward and backward
passes give each token's probability of being toxic. Their sum and their
maximum give the document's score through a logistic curve that is fitted on
documents the chain has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.storage import portions, stored

WORD = re.compile(r"\w+")
#: At most this many labelled documents of either label are used for training.
TRAINING_DOCUMENTS = 1500
WINDOW = 64
ZEROS = (0.0,) * 3
#: Texts whose padded words fill about this many cells go through the chain together, which bounds the arrays.
CELLS = 200_000
CACHE_WORDS = 200_000
SPANS = "array<struct<start:int,end:int>>"


def word_features(word: str) -> list[str]:
    """The word and its first four and six letters, in lower case."""
    word = word.lower()
    return ["=" + word, word[:4], word[:6]] if len(word) > 3 else ["=" + word]


def chain_marginals(scores: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Probability of state 1 at each place of each chain, and the odds that give it.

    ``scores`` has one column per chain, sorted by falling length, and holds the
    log odds that a token's features give to state 1; ``step[i, j]`` is the log
    weight of passing from state i to state j.
    """
    a, places = np.exp(step), len(scores)
    odds = np.exp(np.clip(scores, -30, 30))
    forward, backward = odds.copy(), np.ones_like(odds)
    alive = np.searchsorted(-lengths, -np.arange(places), side="left")  # chains longer than t
    for t in range(1, places):
        before = forward[t - 1, : alive[t]]
        forward[t, : alive[t]] *= (a[0, 1] + a[1, 1] * before) / (a[0, 0] + a[1, 0] * before)
    for t in range(places - 2, -1, -1):
        after = odds[t + 1, : alive[t + 1]] * backward[t + 1, : alive[t + 1]]
        backward[t, : alive[t + 1]] = (a[1, 0] + a[1, 1] * after) / (a[0, 0] + a[0, 1] * after)
    both = forward * backward
    return both / (1 + both), forward, backward


class WordScores(dict):
    """Log odds that a word's features give to the toxic state, computed once per word."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = score = self.bias + sum(map(self.weights.get, word_features(word), ZEROS))
        return score


@dataclass
class ToxicityModel:
    """Feature weights, state transitions and the logistic curve over (log of the sum, maximum) of marginals."""

    weights: dict[str, float]
    bias: float
    step: np.ndarray
    curve: np.ndarray

    def __post_init__(self):
        self.word_scores = WordScores(self.weights, self.bias)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias, self.step, self.curve)

    def marginals(self, texts: Iterable[str]) -> list[np.ndarray]:
        """For each text, every word's probability of being toxic."""
        scores = [np.array([self.word_scores[w] for w in WORD.findall(t)], dtype=np.float64) for t in texts]
        order, found = sorted(range(len(scores)), key=lambda k: -len(scores[k])), [None] * len(scores)
        while order:
            longest = len(scores[order[0]])
            group, order = order[: max(1, CELLS // max(1, longest))], order[max(1, CELLS // max(1, longest)) :]
            if not longest:
                found = [np.zeros(0) if x is None else x for x in found]
                break
            cells = np.full((longest, len(group)), -30.0)
            for column, k in enumerate(group):
                cells[: len(scores[k]), column] = scores[k]
            toxic, _, _ = chain_marginals(cells, np.array([len(scores[k]) for k in group]), self.step)
            for column, k in enumerate(group):
                found[k] = toxic[: len(scores[k]), column]
        return found

    def score(self, marginals: list[np.ndarray]) -> np.ndarray:
        return 1 / (1 + np.exp(-_summary(marginals) @ self.curve))


def _summary(marginals: list[np.ndarray]) -> np.ndarray:
    return np.array([[1.0, np.log(m.sum() + 1e-2) if len(m) else np.log(1e-2), m.max(initial=0.0)] for m in marginals])


def _marked_words(texts: list[str], toxic: np.ndarray) -> tuple[set[str], set[str]]:
    """Features that mark toxic words, and all features worth a weight (those of two documents or more)."""
    seen: dict[str, list[int]] = {}
    for text, label in zip(texts, toxic, strict=True):
        for f in {f for w in set(WORD.findall(text)) for f in word_features(w)}:
            seen.setdefault(f, [0, 0])[label] += 1
    share = max(1, int(toxic.sum())) / max(1, int((1 - toxic).sum()))
    strong = {f for f, (clean, bad) in seen.items() if bad >= 3 and bad / share >= 20 * (clean + 0.5)}
    return strong, {f for f, n in seen.items() if sum(n) > 1}


def _fit_chain(texts: list[str], toxic: np.ndarray, rounds: int = 40) -> tuple[dict[str, float], float, np.ndarray]:
    """Maximum likelihood with a small penalty, by Adam steps over windows of the texts."""
    strong, useful = _marked_words(texts, toxic)
    windows, tags = [], []
    for text, label in zip(texts, toxic, strict=True):
        words = [w.lower() for w in WORD.findall(text)]
        tag = np.array([bool(label) and not strong.isdisjoint(word_features(w)) for w in words], dtype=bool)
        starts = [s for s in range(0, len(words), WINDOW) if not label or tag[s : s + WINDOW].any()]
        windows += [words[s : s + WINDOW] for s in starts]
        tags += [tag[s : s + WINDOW] for s in starts]
    if not windows:
        return {}, -5.0, np.zeros((2, 2))
    order = sorted(range(len(windows)), key=lambda k: -len(windows[k]))
    lengths = np.array([len(windows[k]) for k in order])
    words = {w: k for k, w in enumerate(dict.fromkeys(w for x in windows for w in x))}
    features = {f: k for k, f in enumerate(dict.fromkeys(f for w in words for f in word_features(w) if f in useful))}
    pairs = np.array([(k, features[f]) for w, k in words.items() for f in word_features(w) if f in features], dtype=np.int64).reshape(-1, 2)
    token, truth = np.zeros((WINDOW, len(order)), dtype=np.int64), np.zeros((WINDOW, len(order)))
    for column, k in enumerate(order):
        token[: len(windows[k]), column] = [words[w] for w in windows[k]]
        truth[: len(tags[k]), column] = tags[k]
    real = np.arange(WINDOW)[:, None] < lengths
    n = real.sum()
    parts = np.zeros(len(features) + 5)  # weights, bias, transitions
    parts[len(features)] = -3
    first, second = np.zeros_like(parts), np.zeros_like(parts)
    follows = real[1:]
    seen = [((truth[:-1] == i) & (truth[1:] == j) & follows).sum() for i in (0, 1) for j in (0, 1)]
    for r in range(1, rounds + 1):
        by_word = np.bincount(pairs[:, 0], parts[pairs[:, 1]], len(words)) + parts[-5]
        scores, step = np.where(real, by_word[token], -30.0), parts[-4:].reshape(2, 2)
        p, forward, backward = chain_marginals(scores, lengths, step)
        wrong = np.where(real, p - truth, 0.0)
        slope = np.bincount(token.ravel(), wrong.ravel(), len(words))
        after = np.exp(np.clip(scores[1:], -30, 30)) * backward[1:]
        joint = np.exp(step)[:, :, None, None] * np.stack([np.ones_like(after), forward[:-1]])[:, None] * np.stack([np.ones_like(after), after])[None]
        joint = (joint / joint.sum((0, 1)) * follows).sum((2, 3)).ravel()
        gradient = np.concatenate([np.bincount(pairs[:, 1], slope[pairs[:, 0]], len(features)), [wrong.sum()], joint - seen]) / n * 1000
        gradient[:-5] += 0.01 * parts[:-5]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        parts -= 0.3 * (first / (1 - 0.9**r)) / (np.sqrt(second / (1 - 0.99**r)) + 1e-8)
    weights = {f: float(parts[k]) for f, k in features.items() if abs(parts[k]) > 0.05}
    return weights, float(parts[-5]), parts[-4:].reshape(2, 2)


def _fit_curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, slightly penalised."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (p - toxic) + 0.1 * w)
    return w


def training_sample(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "toxic", limit: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The labelled documents to train on: up to ``limit`` of either label, chosen by a hash of their ids.

    They are chosen from the labels alone, and only their texts are fetched;
    the ids that go to every task are at most twice ``limit``.
    """
    order = F.xxhash64(id_column), id_column
    chosen = [labels.where(F.col(label_column) == label).select(id_column, label_column).orderBy(*order).limit(limit) for label in (0, 1)]
    return stored(docs.join(F.broadcast(chosen[0].unionByName(chosen[1])), id_column), "training-documents")


def fit(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", order: str = "doc_id", limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model from labelled documents (1: toxic, 0: not).

    At most ``limit`` documents of either label are used, chosen by a hash of
    the ``order`` column; that bounds the driver's memory whatever the table's
    size. Rows without text or label are left out. Without any toxic document
    every score is near zero.
    """
    rows = []
    for label in (0, 1):
        some = labelled.where(F.col(text_column).isNotNull() & (F.col(label_column) == label)).orderBy(F.xxhash64(order), order).limit(limit)
        rows += [(r[0], label) for r in some.select(text_column).collect()]
    texts, toxic = [t for t, _ in rows], np.array([y for _, y in rows], dtype=np.int64)
    if not toxic.any():
        return ToxicityModel({}, -5.0, np.zeros((2, 2)), np.array([-5.0, 0.0, 0.0]))
    # The curve is fitted on every third document, which the chain does not see.
    held = np.arange(len(rows)) % 3 == 2
    chain = _fit_chain([t for t, h in zip(texts, held, strict=True) if not h], toxic[~held])
    model = ToxicityModel(*chain, np.zeros(3))
    model.curve = _fit_curve(_summary(model.marginals([t for t, h in zip(texts, held, strict=True) if h])), toxic[held])
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, ``score`` (0 to 1) and ``toxic_spans``.

    Spans are the code points from the first to behind the last letter of runs
    of words that are toxic with a probability of one half or more. A null text
    counts as empty; a text without words gets the lowest score and no spans.
    Repeated rows are scored each; an empty table gives no rows.
    """

    def spans(text: str, toxic: np.ndarray) -> list[dict]:
        found, last = [], -2
        if len(toxic) and toxic.max() >= 0.5:
            for k, m in enumerate(WORD.finditer(text)):
                if toxic[k] >= 0.5:
                    if last == k - 1:
                        found[-1]["end"] = m.end()
                    else:
                        found.append({"start": m.start(), "end": m.end()})
                    last = k
        return found

    def scored(batches):
        for rows in (part for batch in batches for part in portions(batch)):
            texts = [t or "" for t in rows.column(1).to_pylist()]
            toxic = model.marginals(texts)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            found = pa.array([spans(t, m) for t, m in zip(texts, toxic, strict=True)], kind)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(model.score(toxic), pa.float64()), found], names=["id", "score", "toxic_spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInArrow(scored, f"id {rows.schema['id'].dataType.simpleString()}, score double, toxic_spans {SPANS}")
    return out.withColumnRenamed("id", id_column)


def keep_clean(docs: DataFrame, model: ToxicityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score is below ``least``.

    Rows are scored where they are read, so nothing is shuffled. A null or empty
    text has the lowest score and stays; an empty table stays empty.
    """

    def kept(batches):
        for rows in (part for batch in batches for part in portions(batch, text_column)):
            scores = model.score(model.marginals([t or "" for t in rows.column(text_column).to_pylist()]))
            yield rows.filter(pa.array(scores < least))

    return docs.mapInArrow(kept, docs.schema)
