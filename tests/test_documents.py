import json

import pytest

from issue_mart.plans import documents
from issue_mart.plans.documents import MissingProjectKeyError
from tests.fixtures import T1, T2, golden_tables


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def test_golden_documents(tables):
    rows = {r.id: r for r in documents.issue_documents(tables, "AL").collect()}
    assert set(rows) == {10, 11}
    a, b = rows[10], rows[11]
    assert (a.project, a.project_code, a.numero) == ("Alpha", "AL", 1)
    assert (a.type_urgence, a.priorite, b.type_urgence, b.priorite) == ("High", "2", None, "9")
    assert (a.type_tache, a.sous_type_tache, a.status_tache, a.resolution, a.niveau_securite) == ("Sub-task", "subtask", "Open", "Fixed", "Staff")
    assert (a.createur, a.rapporteur, a.responsable) == ("ana", "bo", None)
    assert (a.nb_votes, a.nb_observateurs, b.nb_votes, b.nb_observateurs) == (3, 0, 0, 0)
    assert a.etiquettes == [None, "ui", "ui"] and b.etiquettes is None
    assert [tuple(c) for c in a.commentaires] == [(T1, T2, "ana", 'é "x"'), (T2, T2, None, None)]
    assert [tuple(c) for c in a.custom_fields] == [
        ("Note", None, ""),
        ("Note", None, "007"),
        ("Note", "Core", "7"),
        ("Points", None, None),
        ("Points", None, "5"),
        ("Start", None, "2024-01-02 03:04:05.12"),
        ("Team", "Core", "7"),
    ]
    assert b.custom_fields is None
    assert [tuple(c) for c in a.changelog] == [
        (T1, "bo", "assignee", None, None, "K1", "ana"),
        (T1, "bo", "status", "1", "Open", "2", "Done"),
    ]
    assert b.changelog is None and b.commentaires is None


def test_key_is_exact_and_required(tables):
    assert documents.issue_documents(tables, "al").count() == 0
    assert documents.issue_documents(tables, "BE").count() == 1
    with pytest.raises(MissingProjectKeyError):
        documents.issue_documents(tables, None)


def test_all_documents_drop_missing_projects(tables):
    ids = sorted(r.id for r in documents.all_issue_documents(tables).collect())
    assert ids == [10, 11, 12]


def test_repeated_user_key_multiplies_rows(spark, tables):
    t = dict(tables)
    t["app_user"] = tables["app_user"].unionByName(spark.createDataFrame([(3, "K1", "ana2")], "id long, user_key string, lower_user_name string"))
    rows = documents.issue_documents(t, "AL").where("id = 10").collect()
    assert sorted(r.createur for r in rows) == ["ana", "ana2"]
    assert all(len(r.commentaires) == 3 for r in rows)


def test_document_plan_has_no_cartesian_product(tables):
    plan = documents.issue_documents(tables, "AL")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_json_collections_hold_the_same_elements(spark):
    t = golden_tables(spark)
    full = {r["id"]: r for r in documents.issue_documents(t, "AL").collect()}
    for r in documents.issue_documents_json(t, "AL").collect():
        for name, fields in documents.COLLECTIONS.items():
            want = full[r["id"]][name]
            got = None if r[name] is None else json.loads(r[name])
            if want is None or name == "etiquettes":
                assert got == want
                continue
            assert [list(e) for e in got] == [fields] * len(want)
            assert [e.get("description", e.get("value")) for e in got] == [e.asDict().get("description", e.asDict().get("value")) for e in want]
