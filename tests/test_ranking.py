import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from issue_mart.operators.ranking import positions


def test_positions_match_row_number_with_a_hot_key(spark):
    rng = random.Random(11)
    rows = [(1, rng.choice(["a", "b", None, "c"]), rng.randrange(5)) for _ in range(3000)]
    rows += [(k, rng.choice(["x", None]), rng.randrange(3)) for k in range(2, 200) for _ in range(rng.randrange(4))]
    rows += [(None, "n", 1), (None, "n", 1)]
    df = spark.createDataFrame(rows, "k long, s string, v int")
    got = positions(df, "k", ["s", "v"], partitions=16)
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("v").asc_nulls_first())
    want = df.withColumn("_list_idx", F.row_number().over(w) - 1)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert got.where("k = 1").agg(F.max("_list_idx")).first()[0] == 2999


def test_positions_with_parents(spark):
    rows = spark.createDataFrame([(t, k, v) for t in "ab" for k in (1, 2, 3, None) for v in range(4)], "t string, k long, v int")
    parents = spark.createDataFrame([(1, "p"), (1, "q"), (2, "r"), (None, "s")], "k long, parent string")
    got = positions(rows, ["t", "k"], ["v"], partitions=5, parents=parents).collect()
    want = [(t, k, v, p, v) for t in "ab" for k, p in ((1, "p"), (1, "q"), (2, "r")) for v in range(4)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_with_next_matches_lead(spark):
    from issue_mart.operators.ranking import with_next

    rng = random.Random(4)
    rows = [(i, 1 if i % 3 else rng.randrange(2, 40), rng.choice(["a", "b"]), rng.randrange(1000)) for i in range(4000)]
    df = spark.createDataFrame(rows, "item long, k long, f string, t long")
    got = {r.item: (r["__pos"], r.next_t, r.next_exists) for r in with_next(df, ["k", "f"], ["t", "item"], ["t"]).collect()}
    w = Window.partitionBy("k", "f").orderBy("t", "item")
    want = df.select("item", (F.row_number().over(w) - 1).alias("p"), F.lead("t").over(w).alias("n"))
    assert got == {r.item: (r.p, r.n, r.n is not None) for r in want.collect()}
