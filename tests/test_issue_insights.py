"""Similar issues, scripts of comments, pseudonyms, scan ranges and differences between loads, against plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from issue_mart import jobs
from issue_mart.operators.row_changes import merge_versions, row_changes
from issue_mart.plans import documents
from issue_mart.plans.texts import OTHER, SCRIPTS
from issue_mart.sources.ranges import predicates, scan_ranges
from issue_mart.sources.tables import read_parquet_tables
from tests.fixtures import golden_tables
from tests.helpers import data_dir, duck, duck_rows


def test_comment_scripts(spark):
    t = read_parquet_tables(spark, data_dir("sf0.001"))
    extra = [(9_000_000 + k, 0, None, "comment", dt.datetime(2024, 1, 1), None, b) for k, b in enumerate(["µ ʹ 12", "Привет hi", "漢字かなカナ", "ა ბ", "e\u0301 İ", None, ""])]
    issue = t["issue"].join(t["project"], F.col("project") == t["project"]["id"]).select(t["issue"]["id"]).first()[0]
    actions = t["issueaction"].unionByName(spark.createDataFrame([(i, issue, *r) for i, _, *r in extra], t["issueaction"].schema))
    found = {(r["project_id"], r["script"]): (r["bodies"], round(r["share"], 9), r["leading"]) for r in jobs.comment_language_mix(spark, {**t, "issueaction": actions}).collect()}
    letters = {s: regex.compile(rf"[\p{{L}}&&\p{{Script={s}}}]", regex.V1) for s in [*SCRIPTS, "Common", "Inherited"]}
    project = {r["id"]: r["project"] for r in t["issue"].collect()}
    known = {r["id"] for r in t["project"].collect()}
    bodies, leading, every = Counter(), Counter(), Counter()
    for i, issue, body in {(r["id"], r["issueid"], r["actionbody"]) for r in actions.collect()}:
        if body is None or project.get(issue) not in known:
            continue
        n = {s: len(p.findall(body)) for s, p in letters.items()}
        n[OTHER] = len(regex.findall(r"\p{L}", body)) - sum(n.values())
        n = {s: c for s, c in n.items() if c and s not in ("Common", "Inherited")}
        every[project[issue]] += 1
        bodies.update((project[issue], s) for s in n)
        leading.update((project[issue], s) for s in n if n[s] == max(n.values()))
    assert found == {k: (n, round(n / every[k[0]], 9), leading[k]) for k, n in bodies.items()}


def test_pseudonyms_replace_people_everywhere(spark):
    t = golden_tables(spark)
    fields = t["customfield"].unionByName(spark.createDataFrame([(9, "Owner", "fieldtype:userpicker", None)], t["customfield"].schema))
    values = t["customfieldvalue"].unionByName(spark.createDataFrame([(90, 10, 9, None, "K2", None, None, None), (91, 10, 9, None, None, None, None, None)], t["customfieldvalue"].schema))
    items = t["changeitem"].unionByName(spark.createDataFrame([(1002, 100, "custom", "Owner", "K1", "ana", None, None)], t["changeitem"].schema))
    t = {**t, "customfield": fields, "customfieldvalue": values, "changeitem": items}
    name = lambda key, salt="s": hashlib.sha256((salt + key).encode()).hexdigest()
    plain = {r["id"]: r for r in jobs.issue_documents(spark, t, "AL").collect()}
    rows = {r["id"]: r for r in jobs.pseudonymised_export(spark, t, "AL", "s").collect()}
    assert rows.keys() == plain.keys() and rows[11] == plain[11].__class__(**{**plain[11].asDict(), "changelog": None} if plain[11]["changelog"] is None else plain[11].asDict())
    ten = rows[10]
    assert (ten["createur"], ten["rapporteur"], ten["responsable"]) == (name("K1"), name("K2"), None)
    assert {c["auteur"] for c in ten["commentaires"]} == {name("K1"), None}
    assert sorted(c["value"] or "" for c in ten["custom_fields"] if c["field"] == "Owner") == ["", name("K2")]
    changes = {c["field"]: (c["oldvalue"], c["oldstring"], c["newvalue"], c["newstring"]) for c in ten["changelog"]}
    assert changes == {"status": ("1", "Open", "2", "Done"), "assignee": (None, None, name("K1"), None), "Owner": (name("K1"), None, None, None)}
    assert ten["custom_fields"] == sorted(ten["custom_fields"], key=lambda c: [(v is not None, v or "") for v in c])
    with pytest.raises(ValueError):
        jobs.pseudonymised_export(spark, t, None)


@pytest.mark.parametrize("n", [1, 4, 16])
def test_ranges_hold_each_row_once(spark, n):
    rng = random.Random(n)
    skewed = [(None,)] * 50 + [(7,)] * 800 + [(rng.randint(-1000, 1000),) for _ in range(1000)] + [(3,)] * 100
    tables = {"skewed": spark.createDataFrame(skewed, "k long"), "empty": spark.createDataFrame([], "k long"), "one": spark.createDataFrame([(5,)] * 9, "k long")}
    ranges = scan_ranges(tables, n, dict.fromkeys(tables, "k"))
    counted = defaultdict(list)
    for r in ranges.orderBy("table_name", "range_no").collect():
        rows = tables[r["table_name"]].where(r["condition"])
        assert rows.count() == r["row_count"]
        frequent = Counter(x["k"] for x in rows.collect() if x["k"] is not None)
        assert sum(frequent.values()) - max(frequent.values(), default=0) <= (1 / n + 0.02) * len(skewed)
        counted[r["table_name"]].append(r["row_count"])
    assert {t: sum(c) for t, c in counted.items()} == {t: df.count() for t, df in tables.items()}
    assert all(1 <= len(c) <= n for c in counted.values())
    assert [len(p) for _, p in sorted(predicates(ranges).items())] == [len(c) for _, c in sorted(counted.items())]


def test_row_changes_lead_from_one_table_to_the_other(spark):
    before = [(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "x"), (None, "n")]
    after = [(1, "a"), (2, None), (2, None), (3, "y"), (4, ""), (None, "n")]
    a, b = (spark.createDataFrame(rows, "id long, v string") for rows in (before, after))
    changes = row_changes(a, b, "id", ["id", "v"]).collect()
    removed, added = (Counter((r["id"], r["v"]) for r in changes if r["change"] == c) for c in ("removed", "added"))
    assert removed == Counter([(1, "a"), (1, "a"), (3, "x")]) and Counter(before) - removed + added == Counter(after)


def test_versions_follow_the_loads(spark):
    rng = random.Random(2)
    moments = [dt.datetime(2024, m, 1) for m in range(1, 7)]
    loads = [{k: rng.choice(["a", "b", None]) for k in range(30) if rng.random() < 0.8} for _ in moments]
    history = spark.createDataFrame([], "id long, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    for moment, load in zip(moments, loads, strict=True):
        rows = spark.createDataFrame(list(load.items()), "id long, v string")
        history = spark.createDataFrame(merge_versions(history, rows, "id", ["v"], moment).collect(), history.schema)
    for moment, load in zip(moments, loads, strict=True):
        rows = [r for r in history.collect() if r["valid_from"] <= moment and (r["valid_to"] is None or r["valid_to"] > moment)]
        assert {r["id"]: r["v"] for r in rows} == load and len(rows) == len(load)
        again = merge_versions(history, spark.createDataFrame(list(load.items()), "id long, v string"), "id", ["v"], moment)
        assert Counter(again.collect()) == Counter(history.collect())
    spans = defaultdict(list)
    for r in sorted(history.collect(), key=lambda r: r["valid_from"]):
        spans[r["id"]].append(r)
    assert all(a["valid_to"] != b["valid_from"] or a["v"] != b["v"] for s in spans.values() for a, b in zip(s, s[1:]))


def test_catalog_names_give_the_documents(spark, tmp_path):
    rows = jobs.catalog_export(spark, data_dir("sf0.001"), "HUB", str(tmp_path), "by_name")
    docs = jobs.issue_documents(spark, data_dir("sf0.001"), "HUB")
    sizes = [F.coalesce(F.size(c), F.lit(0)) for c in documents.COLLECTIONS]
    expected = docs.select("id", "numero", "status_tache", *[F.greatest(s, F.lit(0)) for s in sizes])
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, expected.collect()))


def test_own_query_gives_every_edit(spark, tmp_path):
    con = duck(data_dir("sf0.001"))
    rows = jobs.export_own_query(spark, data_dir("sf0.001"), "HUB", str(tmp_path)).collect()
    _, expected = duck_rows(con, """SELECT i.id, g.id, c.id, c.field FROM issue i JOIN project p ON p.id = i.project AND p.pkey = 'HUB'
        LEFT JOIN changegroup g ON g.issueid = i.id LEFT JOIN changeitem c ON c.groupid = g.id""")
    assert Counter(map(tuple, rows)) == Counter(expected)
