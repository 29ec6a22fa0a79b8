import datetime as dt
import random
import struct
from decimal import Decimal

from issue_mart.functions.values import double_text, json_timestamp_text, timestamp_text


TEXTS = [
    (5.0, "5"),
    (0.1, "0.1"),
    (2.5e-05, "2.5e-05"),
    (1e15, "1e+15"),
    (-0.0, "-0"),
    (0.0, "0"),
    (123456789.0, "123456789"),
    (1.5e15, "1.5e+15"),
    (999999999999999.0, "999999999999999"),
    (0.0001, "0.0001"),
    (0.00012, "0.00012"),
    (1e-05, "1e-05"),
    (1.2345678e7, "12345678"),
    (-3.25, "-3.25"),
    (1e300, "1e+300"),
    (float("nan"), "NaN"),
    (float("inf"), "Infinity"),
    (5e-324, "5e-324"),
    (1e-323, "1e-323"),
    (0.1 + 0.2, "0.30000000000000004"),
]


def test_double_texts(spark):
    got = spark.createDataFrame([(x,) for x, _ in TEXTS], "x double").select(double_text("x").alias("t")).collect()
    assert [r.t for r in got] == [t for _, t in TEXTS]


def test_double_text_column_keeps_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None), (3, 2.5e-05)], "id long, x double")
    got = {r.id: r.t for r in df.select("id", double_text("x").alias("t")).collect()}
    assert got == {1: "5", 2: None, 3: "2.5e-05"}


def test_timestamp_texts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 2, 3, 4, 5, 120000),), (dt.datetime(2024, 2, 1),)], "t timestamp_ntz"
    )
    rows = df.select(timestamp_text("t").alias("a"), json_timestamp_text("t").alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [
        ("2024-01-02 03:04:05.12", "2024-01-02T03:04:05.12"),
        ("2024-02-01 00:00:00", "2024-02-01T00:00:00"),
    ]


def test_double_text_equals_shortest_repr_on_random_doubles(spark):
    rng = random.Random(7)
    values = [0.1 + 0.2, 1 / 3, 8.41e21, 5e-324, 1.7976931348623157e308, 1e-300, -1e300, 123456789012345.0, 1234567890123456.0]
    for _ in range(20000):
        k = rng.random()
        if k < 0.4:
            values.append(round(rng.uniform(-1e5, 1e5), rng.randint(0, 6)))
        elif k < 0.7:
            values.append(struct.unpack("d", struct.pack("Q", rng.getrandbits(64)))[0])
        else:
            values.append(rng.uniform(-1, 1) * 10 ** rng.randint(-40, 40))
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", double_text("x").alias("t")).collect()
    bad = [(r.x, r.t) for r in rows if r.x == r.x and abs(r.x) != float("inf") and Decimal(r.t) != Decimal(repr(r.x))]
    assert not bad, bad[:5]
