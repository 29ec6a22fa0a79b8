"""Secrets in whole texts, found through a trigram index of the documents.

Every rule is an expression. The letters that any match must contain give its
trigram query: sets of trigrams of which at least one must be present in full.
Documents are posted under the trigrams that the rules ask for, the postings
are intersected, and only the documents left for a rule are checked with its
expression. A rule without mandatory trigrams, such as a long run of
hexadecimal digits, reads every text.

Everything runs as Spark expressions; no text passes through Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``least`` is the length that ``group`` of a match needs (0: the whole match); ``base`` rules make up the checksum."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    base: bool = False


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, True),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16, True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of lower-case trigrams; every match contains one set in full. Empty: no trigram is mandatory."""

    def alternatives(tree) -> set[frozenset[str]]:
        found, run = {frozenset()}, ""

        def both(left, right):
            return {a | b for a in left for b in right}

        for op, arg in [*tree, (None, None)]:
            name = str(op)
            if name == "LITERAL":
                run += chr(arg).lower()
                continue
            found, run = both(found, {frozenset(run[k : k + 3] for k in range(len(run) - 2))}), ""
            if name == "BRANCH":
                found = both(found, set().union(*map(alternatives, arg[1])))
            elif name == "SUBPATTERN":
                found = both(found, alternatives(arg[-1]))
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and arg[0] > 0:
                found = both(found, alternatives(arg[2]))
        return found

    sets = alternatives(re._parser.parse(pattern))  # the standard library's own reading of the expression
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """``(start, order, end, kind)`` of every match, in code points: the lengths between and of the matches add up to them."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.coalesce(part["whole"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part["secret"] >= rule.least, F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])


def candidates(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(id, h, rules)``: the rules whose trigram query a text with hash ``h`` satisfies.

    The queries are as small as the list of rules, so they go to every task.
    """
    asked = [(t, rule.kind, k, len(s)) for rule in rules for k, s in enumerate(trigram_query(rule.pattern)) for t in sorted(s)]
    wanted = ", ".join(f"('{t}', '{kind}', {k}, {n})" for t, kind, k, n in asked)
    queries = texts.sparkSession.sql(f"SELECT * FROM VALUES {wanted} AS q(trigram, kind, part, need)")
    # A lookahead takes no letters, so one pass finds overlapping trigrams as well.
    any_of = "|".join(re.escape(t) for t in sorted({t for t, *_ in asked}))
    held = F.array_distinct(F.regexp_extract_all("text", F.lit(f"(?i)(?=({any_of}))"), F.lit(1)))
    postings = texts.select("id", "h", F.explode_outer(held).alias("t")).where("t is not null")
    postings = postings.select("id", "h", F.translate("t", ascii_uppercase, ascii_lowercase).alias("trigram")).distinct()
    met = postings.join(F.broadcast(queries), "trigram").groupBy("id", "h", "kind", "part", "need").count().where("count = need")
    return met.groupBy("id", "h").agg(F.collect_set("kind").alias("rules"))


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: the id and ``found``, an array of (start, order, end, kind).

    Matches of one rule are leftmost and do not overlap; those whose secret
    part is too short are dropped. Positions count code points, the end is
    exclusive, and the array is sorted by start and then by the rules' order. A
    null text counts as empty and has an empty array.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("h", F.xxhash64("text"))
    indexed = candidates(texts, rules).select(F.col("id").alias("c_id"), F.col("h").alias("c_h"), "rules")
    joined = texts.join(indexed, (texts["h"] == indexed["c_h"]) & texts["id"].eqNullSafe(indexed["c_id"]), "left")
    parts = []
    for order, rule in enumerate(rules):
        checked = F.array_contains("rules", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(rule.pattern)
        parts.append(F.when(checked, _matches(F.col("text"), rule, order)).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")))
    return joined.select(F.col("id").alias(id_column), F.array_sort(F.concat(*parts)).alias("found"))


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each match, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
