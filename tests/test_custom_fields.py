"""Custom field views checked against plain Python over the same rows."""

import json
import re

import pytest

from issue_mart import jobs
from tests.helpers import data_dir, duck


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


def _sort_key(v):
    return (v is not None, v.encode("utf-8") if v is not None else b"")


def test_pivot_matches_grouped_values(spark, location):
    con = duck(location)
    rendered = dict(con.sql(f"SELECT id, value FROM ({open_check('custom_value_text')})").fetchall())
    rows = con.sql("SELECT v.id, v.issue, v.customfield FROM customfieldvalue v JOIN customfield f ON f.id = v.customfield").fetchall()
    expected: dict = {}
    for vid, issue, field in rows:
        expected.setdefault(issue, {}).setdefault(field, []).append(rendered[vid])
    fields = [r[0] for r in con.sql("SELECT id FROM customfield ORDER BY id").fetchall()]
    got = jobs.custom_field_pivot(spark, location)
    assert got.columns == ["id"] + [f"cf_{f}" for f in fields]
    got_rows = {r.id: r for r in got.collect()}
    assert set(got_rows) == set(expected)
    for issue, per_field in expected.items():
        for f in fields:
            cell = got_rows[issue][f"cf_{f}"]
            want = sorted(per_field[f], key=_sort_key) if f in per_field else None
            assert cell == want, (issue, f)


def open_check(name):
    from issue_mart.plans.checks import check_sql

    return check_sql(name)


ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$")


def _kind(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "bigint"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "timestamp" if ISO.match(v) else "string"
    return "json"


def test_infer_json_fields_matches_python(spark, location):
    con = duck(location)
    rows = con.sql(
        "SELECT v.id, v.textvalue FROM customfieldvalue v JOIN customfield f ON f.id = v.customfield "
        "WHERE f.customfieldtypekey = 'fieldtype:json'"
    ).fetchall()
    objects = {}
    for vid, text in rows:
        try:
            obj = json.loads(text) if text is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            objects[vid] = obj
    counts: dict = {}
    for obj in objects.values():
        for k, v in obj.items():
            kind = _kind(v)
            if kind:
                counts.setdefault(k, {}).setdefault(kind, 0)
                counts[k][kind] += 1
    kinds = {}
    for k, c in counts.items():
        top = max(c.values())
        leaders = [x for x, n in c.items() if n == top]
        kinds[k] = leaders[0] if len(leaders) == 1 else "string"
    got = jobs.infer_json_fields(spark, location)
    assert set(got.columns) == {"id"} | set(kinds) | {f"{k}__v_text" for k, c in counts.items() if len(c) > 1}
    got_rows = {r.id: r.asDict() for r in got.collect()}
    assert set(got_rows) == set(objects)
    for vid, obj in objects.items():
        for k, kind in kinds.items():
            v = obj.get(k)
            cell = got_rows[vid][k]
            if _kind(v) == kind:
                if kind == "timestamp":
                    assert cell.isoformat() == v
                else:
                    assert cell == v
            else:
                assert cell is None
