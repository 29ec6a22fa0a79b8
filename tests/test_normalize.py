from collections import Counter

import pytest

from issue_mart.operators.normalize import NameCollisionError, normalize, renest, snake_case
from issue_mart.operators.typing import infer_json_columns, split_variants


def test_struct_beyond_limit_stays_json(spark):
    df = spark.sql("SELECT 1L AS id, named_struct('b', named_struct('c', named_struct('d', 1))) AS a")
    out = normalize(df, "t", max_nesting=2, with_lineage=False)
    assert list(out) == ["t"]
    row = out["t"].collect()[0]
    assert out["t"].columns == ["id", "a__b__c"]
    assert row.a__b__c == '{"d":1}'


def test_json_text_keeps_microseconds(spark):
    df = spark.sql("SELECT 1L AS id, named_struct('t', timestamp_ntz'2024-01-02 03:04:05.123456') AS a")
    row = normalize(df, "t", max_nesting=0, with_lineage=False)["t"].collect()[0]
    assert row.a == '{"t":"2024-01-02T03:04:05.123456"}'


def test_lists_become_child_tables_up_to_limit(spark):
    df = spark.sql("SELECT 1L AS id, array(named_struct('ys', array(named_struct('zs', array(1))))) AS xs")
    out = normalize(df, "t", max_nesting=2, root_key=("id",))
    assert sorted(out) == ["t", "t__xs", "t__xs__ys"]
    ys = out["t__xs__ys"].collect()[0]
    assert ys.zs == "[1]"
    assert ys._parent_id == out["t__xs"].collect()[0]._row_id


def test_limit_zero_keeps_lists_as_json(spark):
    df = spark.sql("SELECT 1L AS id, array(1, 2) AS xs")
    out = normalize(df, "t", max_nesting=0, with_lineage=False)
    assert list(out) == ["t"] and out["t"].collect()[0].xs == "[1,2]"


def test_names_that_normalise_alike_are_rejected(spark):
    df = spark.sql("SELECT 1L AS id, 1 AS dueDate, 2 AS due_date")
    with pytest.raises(NameCollisionError):
        normalize(df, "t", with_lineage=False)
    assert snake_case("dueDate") == "due_date"


def test_scalar_lists_keep_null_elements_and_positions(spark):
    df = spark.createDataFrame([(1, ["b", None, "a"]), (2, None), (3, [])], "id long, tags array<string>")
    child = normalize(df, "t", root_key=("id",))["t__tags"]
    rows = sorted((r.id, r._list_idx, r.value) for r in child.collect())
    assert rows == [(1, 0, "b"), (1, 1, None), (1, 2, "a")]


def test_row_ids_are_stable_and_distinct(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "id long, v string")
    a = sorted(r._row_id for r in normalize(df, "t", root_key=("id",), load_id="L")["t"].collect())
    b = sorted(r._row_id for r in normalize(df.repartition(3), "t", root_key=("id",), load_id="L")["t"].collect())
    assert a == b and len(set(a)) == 3


def test_renest_is_the_inverse(spark):
    df = spark.createDataFrame(
        [(1, ["b", None], [("x", 1)]), (2, None, None), (3, ["c"], [])],
        "id long, tags array<string>, items array<struct<k:string,n:int>>",
    )
    out = normalize(df, "t", root_key=("id",))
    back = renest(out["t"], {"tags": out["t__tags"], "items": out["t__items"]}, {"tags": ["value"], "items": ["k", "n"]}, scalar=("tags",))
    got = {r.id: (r.tags, [tuple(i) for i in r["items"]] if r["items"] is not None else None) for r in back.collect()}
    assert got == {1: (["b", None], [("x", 1)]), 2: (None, None), 3: (["c"], None)}


def test_infer_json_columns(spark):
    df = spark.createDataFrame(
        [
            (1, '{"n": 1, "t": "2024-01-02T03:04:05", "z": null, "v": "10001"}'),
            (2, '{"n": 2, "t": "2024-01-03T00:00:00", "v": "x"}'),
            (3, '{"n": "many"}'),
            (4, "not json"),
            (5, "[1, 2]"),
        ],
        "id long, j string",
    )
    out = infer_json_columns(df, ["id"], "j")
    types = dict(out.dtypes)
    assert types["n"] == "bigint" and types["t"] == "timestamp_ntz" and types["v"] == "string"
    assert "z" not in types and "n__v_text" in types
    rows = {r.id: r for r in out.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[3].n is None and rows[3].n__v_text == "many" and rows[1].v == "10001"


def test_split_variants(spark):
    df = spark.createDataFrame([(1, "007"), (2, ""), (3, " 5"), (4, None), (5, "-2.5e-3"), (6, "1.")], "id long, value string")
    rows = {r.id: (r.value, r.value__v_text) for r in split_variants(df, "value").collect()}
    assert rows == {1: (7.0, None), 2: (None, ""), 3: (None, " 5"), 4: (None, None), 5: (-0.0025, None), 6: (None, "1.")}


def test_change_records_split_three_levels(spark):
    import json

    from issue_mart.plans import nested
    from issue_mart.sources.tables import read_parquet_tables
    from tests.helpers import data_dir

    t = read_parquet_tables(spark, data_dir("sf0.001"))
    parts = nested.normalize_change_records(t)
    assert sorted(parts) == ["change_records", "change_records__items"]
    root = parts["change_records"]
    assert {"author__key", "author__name", "issue__id", "issue__project__id", "issue__project__lead"} <= set(root.columns)
    leads = [r.issue__project__lead for r in root.collect() if r.issue__project__lead is not None]
    assert leads and all(set(json.loads(v)) == {"key", "name"} for v in leads)
    items = parts["change_records__items"]
    assert {"before__value", "before__text", "after__value", "after__text", "_list_idx", "_parent_id"} <= set(items.columns)
    ids = {r._row_id for r in root.collect()}
    assert all(r._parent_id in ids for r in items.collect())
    rows = nested.linked_rows(parts).collect()
    summary = Counter(r.table_name for r in rows)
    ids = {r["_row_id"] for r in rows}
    assert len(ids) == len(rows) and all(r["_parent_id"] in ids for r in rows if r["_list_idx"] is not None)
    assert summary["change_records"] == root.count()


def test_only_whole_literals_and_real_times_are_typed(spark):
    rows = spark.createDataFrame([("5\n",), ("5",)], "v string")
    assert sorted(split_variants(rows, "v").collect(), key=repr) == sorted([(None, "5\n"), (5.0, None)], key=repr)
    times = ["2024-03-31T02:30:00", "2024-03-30T02:30:00", "2024-02-31T00:00:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = spark.createDataFrame([(k, f'{{"t": "{t}"}}') for k, t in enumerate(times)], "id int, j string")
        got = infer_json_columns(df, ["id"], "j").selectExpr("id", "cast(t as string) t", "t__v_text").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(0, "2024-03-31 02:30:00", None), (1, "2024-03-30 02:30:00", None), (2, None, times[2])]
