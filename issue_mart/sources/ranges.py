"""Key ranges of similar row counts, for reading a large table in parallel.

Equal steps of a key give unequal shares when a few keys hold many rows. The
bounds here come from a quantile sketch of each key column, so every range
holds about the same number of rows. Each range is an SQL condition that any
database accepts, which ``read_jdbc_tables`` takes as ``predicates``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The large source tables and the integer key by which each is read.
SCAN_KEYS = {
    "issue": "id",
    "issueaction": "issueid",
    "issuelabel": "issue",
    "customfieldvalue": "issue",
    "changegroup": "issueid",
    "changeitem": "groupid",
}
#: A bound's rank in the table is off by at most one part in so many.
ACCURACY = 10_000
SCHEMA = "table_name string, range_no int, lower bigint, upper bigint, condition string"


def conditions(column: str, bounds: list[int]) -> list[tuple[int | None, int | None, str]]:
    """``(lower, upper, condition)`` of the ranges that ``bounds`` cut; every row meets exactly one, a NULL key the first."""
    if not bounds:
        return [(None, None, f"({column} IS NULL OR {column} IS NOT NULL)")]
    first = (None, bounds[0], f"({column} < {bounds[0]} OR {column} IS NULL)")
    inner = [(a, b, f"({column} >= {a} AND {column} < {b})") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return [first, *inner, (bounds[-1], None, f"({column} >= {bounds[-1]})")]


def scan_ranges(tables: Mapping[str, DataFrame], n: int = 16, keys: Mapping[str, str] = SCAN_KEYS) -> DataFrame:
    """``table_name, range_no, lower, upper, condition, row_count`` of up to ``n`` ranges per table.

    One pass over each key column finds the bounds, a second one counts the
    rows of every range. A key value is never split, so a very frequent one
    may make its range larger than the others and leaves fewer of them.
    """
    spark = next(iter(tables.values())).sparkSession
    shares = [k / n for k in range(1, n)] or [0.5]
    sketches = [tables[t].agg(F.lit(t).alias("t"), F.percentile_approx(c, shares, ACCURACY).alias("q"), F.min(c).alias("least")) for t, c in keys.items()]
    # One short array per table.
    found = {r["t"]: sorted(b for b in set(r["q"] or []) if b > r["least"]) if n > 1 else [] for r in reduce(DataFrame.unionByName, sketches).collect()}
    rows = [(t, no, *part) for t, c in keys.items() for no, part in enumerate(conditions(c, found[t]), 1)]
    counts = []
    for t, c in keys.items():
        above = F.size(F.filter(F.array(*map(F.lit, found[t])), lambda b: F.col(c) >= b)) if found[t] else F.lit(0)
        number = F.when(F.col(c).isNull(), 1).otherwise(above + 1)
        counts.append(tables[t].groupBy(number.alias("range_no")).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(t)))
    counted = reduce(DataFrame.unionByName, counts)
    out = spark.createDataFrame(rows, SCHEMA).join(counted, ["table_name", "range_no"], "left")
    return out.select("table_name", "range_no", "lower", "upper", "condition", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def predicates(ranges: DataFrame) -> dict[str, list[str]]:
    """The conditions of ``scan_ranges`` by table, as ``read_jdbc_tables`` takes them."""
    out: dict[str, list[str]] = {}
    for r in ranges.select("table_name", "condition", "range_no").orderBy("table_name", "range_no").collect():
        out.setdefault(r["table_name"], []).append(r["condition"])
    return out
