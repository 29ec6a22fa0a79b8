"""Full-refresh loads into a warehouse folder: replace, restart, evolve and read back."""

import pytest
from pyspark.sql import functions as F

from issue_mart import jobs
from issue_mart.plans import documents, export
from issue_mart.sinks.warehouse import Warehouse
from issue_mart.sources.tables import SchemaMismatchError, read_parquet_tables
from tests.helpers import data_dir

FIVE = [export.ROOT_TABLE] + [export.child_table(export.ROOT_TABLE, c) for c in documents.COLLECTIONS]


@pytest.fixture(scope="module")
def tables(spark):
    return read_parquet_tables(spark, data_dir("sf0.001"))


def counts(wh, dataset):
    return {n: wh.read_table(dataset, n).count() for n in FIVE}


def expected_counts(tables, key):
    docs = documents.issue_documents(tables, key)
    out = {export.ROOT_TABLE: docs.count()}
    for c in documents.COLLECTIONS:
        out[export.child_table(export.ROOT_TABLE, c)] = docs.select(F.sum(F.coalesce(F.size(c), F.lit(0)))).first()[0] or 0
    return out


def test_export_counts_and_rerun(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = {r.table_name: r.row_count for r in export.export_project(tables, wh, "HUB", load_id="a").collect()}
    assert first == expected_counts(tables, "HUB")
    again = export.export_project(tables, wh, "HUB", load_id="a").collect()
    assert {r.table_name: r.row_count for r in again} == first
    ledger = wh.ledger().where("load_id = 'a'").collect()
    assert sorted(r.table_name for r in ledger) == sorted(FIVE)
    assert counts(wh, "tracker_hub") == first


def test_replace_leaves_no_old_rows(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    export.export_project(tables, wh, "HUB", dataset="shared")
    small = tables["project"].join(tables["issue"], tables["project"].id == tables["issue"].project, "left_anti").first()["pkey"]
    export.export_project(tables, wh, small, dataset="shared")
    assert counts(wh, "shared") == {n: 0 for n in FIVE}
    assert wh.read_table("shared", export.ROOT_TABLE).columns[0] == "id"


def test_child_rows_of_other_projects_stay_where_they_are(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    root = export.stage(wh, export.export_root(tables, "HUB", "a"), "a", export.ROOT_TABLE)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = export.project_children(tables, root)["etiquettes"]
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_failed_load_keeps_previous(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    export.export_project(tables, wh, "HUB", load_id="good")
    before = counts(wh, "tracker_hub")
    root = export.export_root(tables, "HUB", "bad")
    parts = {export.ROOT_TABLE: root, **export.export_children(tables, root, "HUB")}
    parts[FIVE[2]] = parts[FIVE[2]].withColumn("boom", F.raise_error(F.lit("stop")))
    with pytest.raises(Exception):
        wh.write_load(parts, "bad", {"tracker_hub": "HUB"})
    assert counts(wh, "tracker_hub") == before
    ledger = {r.table_name: r.row_count for r in export.export_project(tables, wh, "HUB", load_id="bad").collect()}
    assert ledger == before
    assert wh.ledger().where("load_id = 'bad'").count() == 5


def test_schema_evolves_across_loads(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    scalars = documents.issue_scalars(tables, "HUB")
    a = scalars.select("id", "numero", F.concat(F.lit("L"), F.col("numero").cast("string")).alias("legacy_ref"))
    wh.write_load({"t": a}, "A", {"d": "HUB"})
    wh.write_load({"t": scalars}, "B", {"d": "HUB"})
    out = wh.read_table("d", "t")
    assert out.columns == scalars.columns + ["legacy_ref"]
    assert out.where("legacy_ref IS NOT NULL").count() == 0
    assert out.count() == scalars.count()


def test_every_project(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    rows = export.export_every_project(tables, wh, load_id="all").collect()
    issues = sum(r.row_count for r in rows if r.table_name == export.ROOT_TABLE)
    assert issues == documents.all_issue_documents(tables).count()
    assert len(rows) == 5 * tables["project"].count()
    hub = {r.table_name: r.row_count for r in rows if r.pkey == "HUB"}
    assert hub == expected_counts(tables, "HUB")
    assert counts(wh, "tracker_hub")[export.ROOT_TABLE] >= hub[export.ROOT_TABLE]


def test_every_project_beside_one_that_has_the_load(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    expected = {(r.pkey, r.table_name): r.row_count for r in export.export_every_project(tables, Warehouse(spark, f"{tmp_path}/other"), load_id="x").collect()}
    export.export_project(tables, wh, "HUB", load_id="nightly")
    rows = {(r.pkey, r.table_name): r.row_count for r in export.export_every_project(tables, wh, load_id="nightly").collect()}
    # "Hub" shares the dataset that already has the load, so it is not written again.
    assert {k: n for k, n in rows.items() if k[0] != "Hub"} == {k: n for k, n in expected.items() if k[0] != "Hub"}
    assert counts(wh, "tracker_hub") == expected_counts(tables, "HUB")
    assert {r.dataset for r in wh.ledger().collect()} == {export.dataset_name(k) for k, _ in expected}
    assert {k: n for k, n in rows.items()} == {(r.pkey, r.table_name): r.row_count for r in export.export_every_project(tables, wh, load_id="nightly").collect()}


def test_changed_types_are_kept(spark, tmp_path):
    first = spark.createDataFrame([("a", 1, "x", 2.5), ("b", 2, "y", 3.0)], "d string, ref bigint, note string, gone double")
    refs = ["10001", "-5", "007", "+5", "-0", "5.0", " 5", "", "9223372036854775808", None]
    second = spark.createDataFrame([(d, r, k) for d in "abc" for k, r in enumerate(refs)], "d string, ref string, note bigint")
    fits = {"10001": 10001, "-5": -5}
    many = Warehouse(spark, f"{tmp_path}/many")
    for load_id, df in (("A", first), ("B", second)):
        many.write_load({"t": df}, load_id, {d: d for d in "abc"}, dataset_column="d")
    single = Warehouse(spark, f"{tmp_path}/single")
    single.write_load({"t": first.drop("d")}, "A", {"a": "a"})
    single.write_load({"t": second.where("d = 'a'").drop("d")}, "B", {"a": "a"})
    for wh, dataset in ((many, "a"), (many, "b"), (single, "a")):
        out = wh.read_table(dataset, "t")
        assert dict(out.dtypes) == {"ref": "bigint", "ref__v_text": "string", "note": "string", "gone": "double"}
        rows = sorted(out.collect(), key=lambda r: int(r["note"]))
        assert [(r["ref"], r["ref__v_text"], r["gone"]) for r in rows] == [(fits.get(r), None if r in fits else r, None) for r in refs]
    # "c" had no rows in the first load, but it had the table.
    assert many.read_table("c", "t").where("ref__v_text = '007'").count() == 1


def test_a_table_read_back_keeps_its_nested_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first = spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], "id bigint, v string").groupBy("id").agg(F.collect_list(F.struct("v")).alias("vs"))
    wh.write_load({"t": first}, "A", {"a": "a"})
    stored = wh.read_table("a", "t")
    assert stored.schema["vs"].dataType != first.schema["vs"].dataType  # files allow NULL elements
    wh.write_load({"t": stored}, "B", {"a": "a"})
    again = wh.read_table("a", "t")
    assert again.dtypes == first.dtypes
    assert {r.id: sorted(v.v or "" for v in r.vs) for r in again.collect()} == {1: ["a", "b"], 2: [""]}


def test_own_query_replaces_the_dataset(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path), catalog=True)
    export.export_project(tables, wh, "HUB", dataset="own")
    sql = "SELECT id, named_struct('a', issuenum) AS r, array(named_struct('x', id, 'ys', array(1, 2), 'deep', array(named_struct('z', array(3))))) AS xs FROM issue WHERE summary <> :odd"
    ledger = export.export_query(wh, sql, {"odd": "' OR 1 = 1 --"}, tables, "own", "things", "q")
    n = tables["issue"].count()
    assert {r["table_name"]: r["row_count"] for r in ledger.collect()} == {"things": n, "things__xs": n, "things__xs__ys": 2 * n, "things__xs__deep": n}
    assert sorted(wh.tables_of("own")) == sorted(r["viewName"] for r in spark.sql("SHOW VIEWS IN own").collect() if r["namespace"] == "own")
    linked = spark.sql("SELECT count(*) AS n FROM own.things t JOIN own.things__xs x ON x._parent_id = t._row_id JOIN own.things__xs__ys y ON y._parent_id = x._row_id WHERE t.id = x.x")
    assert linked.first()["n"] == 2 * n
    assert dict(spark.table("own.things__xs__deep").dtypes)["z"] == "string"


def test_names_switch_only_to_whole_loads(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path), catalog=True)
    wh.write_load({"t": spark.range(3), "empty": spark.range(0)}, "A", {"named": ""})
    broken = spark.range(5).withColumn("boom", F.raise_error(F.lit("stop")))
    with pytest.raises(Exception):
        wh.write_load({"t": spark.range(5), "empty": broken}, "B", {"named": ""})
    assert spark.table("named.t").count() == 3 and spark.table("named.empty").count() == 0
    wh.write_load({"t": spark.range(5).withColumnRenamed("id", "other")}, "B", {"named": ""})
    assert spark.sql("SELECT count(other) AS n, count(id) AS old FROM named.t").first() == (5, 0)
    assert [r["viewName"] for r in spark.sql("SHOW VIEWS IN named").where("NOT isTemporary").collect()] == ["t"]


def test_renest_equals_documents(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    export.export_project(tables, wh, "HUB")
    rebuilt, expected = export.renest_documents(wh, "tracker_hub"), documents.issue_documents(tables, "HUB")
    assert rebuilt.columns == expected.columns
    assert sorted(map(repr, rebuilt.collect())) == sorted(map(repr, expected.collect()))


def test_a_load_id_belongs_to_its_dataset(spark, tables, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    keys = [r["pkey"] for r in tables["project"].join(tables["issue"], F.col("project") == tables["project"]["id"]).groupBy("pkey").count().orderBy(F.desc("count")).limit(2).collect()]
    first, second = (export.export_project(tables, wh, key, load_id="nightly").collect() for key in keys)
    assert {r["project_code"] for r in first} == {keys[0]} and {r["project_code"] for r in second} == {keys[1]}
    assert len(export.export_project(tables, wh, keys[0], load_id="nightly").collect()) == len(first)
    assert wh.ledger().count() == len(first) + len(second)


def test_bad_input_is_rejected_before_anything_is_written(spark, tables, tmp_path):
    with pytest.raises(ValueError):
        jobs.export_project(spark, data_dir("sf0.001"), project_key=None, target=f"{tmp_path}/out")
    for name, table in tables.items():
        (table.drop("votes") if name == "issue" else table).write.parquet(f"{tmp_path}/in/{name}.parquet")
    with pytest.raises(ValueError):
        jobs.export_project(spark, f"{tmp_path}/in", project_key="HUB", target=f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_child_rows_point_at_parents(spark, tables):
    root = export.export_root(tables, "HUB", "x")
    parts = {export.ROOT_TABLE: root, **export.export_children(tables, root, "HUB")}
    root_ids = parts[export.ROOT_TABLE].select("_row_id")
    for name in FIVE[1:]:
        child = parts[name]
        assert child.join(root_ids, child._parent_id == root_ids._row_id, "left_anti").count() == 0
        assert child.select("_row_id").distinct().count() == child.count()


def test_snapshot_rejects_mismatch_before_writing(spark, tmp_path):
    raw = read_parquet_tables(spark, data_dir("sf0.001"), validate=False)
    raw["issuelabel"] = raw["issuelabel"].withColumn("issue", F.col("issue").cast("string"))
    from issue_mart.sources.snapshot import write_snapshot

    target = tmp_path / "snap"
    with pytest.raises(SchemaMismatchError, match="issuelabel"):
        write_snapshot(spark, raw, str(target))
    assert not target.exists()


def test_query_binds_values(spark):
    location = data_dir("sf0.001")
    assert jobs.query_source(spark, location, params={"key": "HUB' OR '1'='1"}).count() == 0
    assert jobs.query_source(spark, location).count() == jobs.project_filter(spark, location).count()
    with pytest.raises(Exception):
        jobs.query_source(spark, location, sql="SELEC id FROM issue")
