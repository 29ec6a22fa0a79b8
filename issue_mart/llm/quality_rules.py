"""Quality rules in the order in which they reject most documents for the least time.

A document goes as soon as one rule fails, so the order does not change which
documents stay, only how much is computed for those that go. Every rule is tried
alone on a small sample: how long it takes there and what share it
rejects give its rank. The rules then become one chain of conditions, of which
Spark works out no more than it needs for each text.

Everything runs as Spark expressions; no text passes through Python.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issue_mart.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows that are looked for again in the same text.
WINDOW = 8
#: Documents on which the rules are timed; the sample only decides their order.
SAMPLE_DOCUMENTS = 2000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def word_chars(text: Column) -> Column:
    """Characters that are no white space."""
    return F.length(F.translate(text, SPACE, "")).cast("long")


def n_symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def n_repeat_words(text: Column) -> Column:
    """Words in runs of eight words that the text has twice or more.

    The hash of a run comes from those of its halves, so each takes three
    steps. Only texts in which a hash repeats are sorted to find the places.
    """

    def joined(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        again = lambda x: F.filter(x, lambda e, k: F.coalesce(e["h"] == F.get(x, k - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(x, k + 1)["h"], F.lit(False)))
        places = bound(placed, lambda x: F.sort_array(F.transform(again(x), lambda e: e["k"])))
        lengths = bound(places, lambda x: F.transform(x, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(x, k + 1) - p, F.lit(WINDOW)))))
        return F.aggregate(lengths, F.lit(0), lambda done, n: done + n)

    hashes = F.transform(words(text), lambda w: F.xxhash64(w))
    pairs = bound(hashes, lambda x: joined(x, 1))
    fours = bound(pairs, lambda x: joined(x, 2))
    eights = bound(fours, lambda x: F.slice(joined(x, 4), 1, F.greatest(F.size(x) - WINDOW + 1, F.lit(0))))
    return bound(eights, lambda x: F.when(F.size(F.array_distinct(x)) < F.size(x), covered(x)).otherwise(0)).cast("long")


#: What can be measured of a text.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": n_words,
    "word_chars": word_chars,
    "n_symbols": n_symbols,
    "n_dup_lines": n_dup_lines,
    "n_repeat_words": n_repeat_words,
    "n_chars": lambda text: F.length(text).cast("long"),
    "n_letters": lambda text: F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")).cast("long"),
    "n_lines": lambda text: F.size(F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")).cast("long"),
}


@dataclass(frozen=True)
class Rule:
    """``fails`` is a condition over the measures named in ``needs``."""

    name: str
    needs: tuple[str, ...]
    fails: Callable[..., Column]


BASE_RULES = [
    Rule("too_short", ("n_words",), lambda n: n < 20),
    Rule("repeats_itself", ("n_repeat_words", "n_words"), lambda repeated, n: 100 * repeated > 30 * n),
]
#: Limits far outside of running text in any language.
RULES = [
    Rule("mostly_symbols", ("n_symbols", "n_words"), lambda symbols, n: 2 * symbols > n),
    Rule("odd_word_lengths", ("word_chars", "n_words"), lambda chars, n: (chars > 25 * n) | (2 * chars < 3 * n)),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda repeated, n: (n >= 4) & (2 * repeated > n)),
    Rule("few_letters", ("n_letters", "word_chars"), lambda letters, chars: 2 * letters < chars),
]


def failed(rule: Rule, text: Column, known: dict[str, Column] | None = None) -> Column:
    """Whether a text fails the rule; measures that are ``known`` are not worked out again."""
    known = known or {}
    values = F.struct(*[known.get(m, MEASURES[m](text)).alias(m) for m in rule.needs])
    return bound(values, lambda v: rule.fails(*[v[m] for m in rule.needs]))


def by_rejection_per_cost(texts: DataFrame, rules: list[Rule], sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """``rules``, first those that reject most documents for each second they take.

    ``texts`` has ``text``. About ``sample`` documents are tried, drawn where they
    are read. What a run takes without any rule is not counted.
    """
    some = stored(texts.select("text").sample(min(1.0, sample / max(texts.count(), 1)), seed=0), "rule-sample")

    def tried(rejected: Column) -> tuple[int, float]:
        start = time.perf_counter()
        return some.agg(F.count_if(rejected)).first()[0], time.perf_counter() - start

    tried(F.length("text") < 0)  # the first run also loads classes
    _, idle = tried(F.length("text") < 0)
    worth = {}
    for rule in rules:
        rejected, seconds = tried(failed(rule, F.col("text")))
        worth[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -worth[r.name])


def first_failure(rules: list[Rule], text: Column, known: dict[str, Column] | None = None) -> Column:
    """The name of the first rule that the text fails, else NULL; rules behind it are not worked out."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(failed(rule, text, known), rule.name).otherwise(verdict)
    return verdict


def apply_rules(docs: DataFrame, rules: list[Rule] | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``rejected_by``: the rule by which each document goes, NULL for those that stay.

    A null text counts as empty. Repeated rows are judged each; an empty table
    stays empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    ordered = by_rejection_per_cost(docs.select(text.alias("text")), rules or [*BASE_RULES, *RULES])
    return docs.withColumn("rejected_by", first_failure(ordered, text))


def measure_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id, its measures, ``base_failed`` and ``kept``.

    The measures are needed for every document, so only the rules beyond the
    base ones are skipped where an earlier one has failed. Nulls, repeated rows
    and empty tables are handled as in ``apply_rules``.
    """
    named = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = by_rejection_per_cost(rows, RULES)
    measured = rows.select("id", "text", *[MEASURES[m](F.col("text")).alias(m) for m in named])
    known = {m: F.col(m) for m in named}
    base = failed(BASE_RULES[0], F.col("text"), known) | failed(BASE_RULES[1], F.col("text"), known)
    verdict = F.when(F.col("base_failed"), False).otherwise(first_failure(ordered, F.col("text"), known).isNull())
    return measured.withColumn("base_failed", base).select(F.col("id").alias(id_column), *named, "base_failed", verdict.alias("kept"))
