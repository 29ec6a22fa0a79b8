"""Job entry points: each takes a Spark session and the source tables.

``source`` is the folder of the twelve source tables (Parquet files named after
the tables), which are read with their declared schemas, or a mapping of the
tables as any reader gives them, such as ``read_jdbc_tables``. A job returns
its result as a lazy DataFrame; jobs that write also perform their writes
before returning what they wrote.

Run parameters have standard defaults (``STANDARD``), which a deployment
overrides by keyword or through the Spark setting ``spark.issue_mart.<name>``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issue_mart.plans import custom_fields, documents, estimates, export, forecast, history, incremental, models, nested, privacy, relations, reports, texts
from issue_mart.sinks.warehouse import Warehouse, quoted
from issue_mart.sources.query import read_query
from issue_mart.sources.snapshot import write_snapshot
from issue_mart.session import checkpoint_dir
from issue_mart.sources.ranges import scan_ranges
from issue_mart.sources.tables import read_parquet_tables, validate_schema

Source = str | Mapping[str, DataFrame]

# Default run parameters of the scheduled jobs.
STANDARD = {
    "project_key": "HUB",
    "as_of_status": "2024-01-01 00:00:00",
    "as_of_time_in_status": "2027-01-01 00:00:00",
    "as_of_backlog": "2024-01-01 00:00:00",
    "since": "2026-01-01 00:00:00",
    "cutoff": "2025-01-01 00:00:00",
    "label_support": "0.01",
    "first_month": "2018-02-01",
    "last_month": "2027-01-01",
    "similar_issues": "5",
    "scan_ranges": "16",
    "salt": "pepper",
    "answer_hours": "24",
    "bots": "automation",
}


#: Stands for a project key that the caller left out; a null key is passed on and rejected.
CONFIGURED = "<configured>"


def parameter(spark: SparkSession, name: str, value=CONFIGURED):
    """A run parameter: the keyword value, else the Spark setting, else the standard default."""
    if value != CONFIGURED and (value is not None or name == "project_key"):
        return value
    configured = spark.conf.get(f"spark.issue_mart.{name}", None)
    return configured if configured is not None else STANDARD.get(name)


def timestamp_parameter(spark: SparkSession, name: str, value=None) -> dt.datetime:
    v = parameter(spark, name, value)
    return v if isinstance(v, dt.datetime) else dt.datetime.fromisoformat(str(v))


def tables(spark: SparkSession, source: Source):
    """The source tables, scanned with their declared schemas."""
    if not isinstance(source, str):
        return source
    return read_parquet_tables(spark, source, validate="declared")


def checked_tables(spark: SparkSession, source: Source):
    """The source tables for a job that writes: a missing or changed column is an error before anything is written."""
    if not isinstance(source, str):
        return {name: validate_schema(df, name) for name, df in source.items()}
    return read_parquet_tables(spark, source, validate=True)


def work_location(spark: SparkSession, purpose: str, value: str | None = None) -> str:
    """Where a job writes: the given path, the configured one, or a fresh folder under the shared checkpoint folder.

    Only a local-mode session may fall back to a local temporary folder.
    """
    if value:
        return value
    configured = spark.conf.get(f"spark.issue_mart.{purpose}", None)
    if configured:
        return configured
    shared = checkpoint_dir(spark)
    if shared:
        return f"{shared.rstrip('/')}/issue_mart/{purpose}-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"issue-mart-{purpose}-")
    raise RuntimeError(f"set spark.issue_mart.{purpose} or spark.checkpoint.dir to a shared folder")


# ---------------------------------------------------------------------------
# Documents


def issue_documents(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    """One project's issue documents (exact key match)."""
    return documents.issue_documents(tables(spark, source), parameter(spark, "project_key", project_key))


def all_issue_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Documents of every issue of every existing project."""
    return documents.all_issue_documents(tables(spark, source))


def issue_scalars(spark: SparkSession, source: Source) -> DataFrame:
    """The 22 resolved scalar columns for all issues of existing projects."""
    return documents.issue_scalars(tables(spark, source))


def project_filter(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    """The issue rows of one project, unchanged."""
    return documents.project_filter(tables(spark, source), parameter(spark, "project_key", project_key))


def user_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Every issue with its creator, reporter and assignee names."""
    return documents.issue_user_roles(tables(spark, source))


def issue_constant_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Every issue with its type, status, priority, resolution and security names."""
    return documents.issue_constant_lookup(tables(spark, source))


def collect_labels(spark: SparkSession, source: Source) -> DataFrame:
    return documents.collect_labels(tables(spark, source))


def collect_comments(spark: SparkSession, source: Source) -> DataFrame:
    return documents.collect_comments(tables(spark, source))


def collect_custom_fields(spark: SparkSession, source: Source) -> DataFrame:
    return documents.collect_custom_fields(tables(spark, source))


def collect_changelog(spark: SparkSession, source: Source) -> DataFrame:
    return documents.collect_changelog(tables(spark, source))


# ---------------------------------------------------------------------------
# Reports and custom field views


def source_integrity_report(spark: SparkSession, source: Source) -> DataFrame:
    return reports.source_integrity_report(tables(spark, source))


def user_activity(spark: SparkSession, source: Source) -> DataFrame:
    return reports.user_activity(tables(spark, source))


def label_usage(spark: SparkSession, source: Source) -> DataFrame:
    return reports.label_usage(tables(spark, source))


def custom_field_coverage(spark: SparkSession, source: Source) -> DataFrame:
    return reports.custom_field_coverage(tables(spark, source))


def comment_thread_stats(spark: SparkSession, source: Source) -> DataFrame:
    return reports.comment_thread_stats(tables(spark, source))


def resolution_times(spark: SparkSession, source: Source) -> DataFrame:
    return reports.resolution_times(tables(spark, source))


def project_summary(spark: SparkSession, source: Source) -> DataFrame:
    return reports.project_summary(tables(spark, source))


def change_events(spark: SparkSession, source: Source) -> DataFrame:
    t = tables(spark, source)
    return documents.change_events(t["changegroup"], t["changeitem"])


def comment_rows(spark: SparkSession, source: Source) -> DataFrame:
    return reports.comment_rows(tables(spark, source))


def field_option_match(spark: SparkSession, source: Source) -> DataFrame:
    return reports.field_option_match(tables(spark, source))


def custom_value_text(spark: SparkSession, source: Source) -> DataFrame:
    return reports.custom_value_text(tables(spark, source))


def custom_field_values(spark: SparkSession, source: Source) -> DataFrame:
    return reports.custom_field_values(tables(spark, source))


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    return reports.status_transitions(tables(spark, source))


def approx_distinct_commenters(spark: SparkSession, source: Source) -> DataFrame:
    return estimates.approx_distinct_commenters(tables(spark, source))


def approx_comment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    return estimates.approx_comment_quantiles(tables(spark, source))


def approx_resolution_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    return estimates.approx_resolution_percentiles(tables(spark, source))


def heavy_hitter_labels(spark: SparkSession, source: Source, support: float | None = None) -> DataFrame:
    return estimates.heavy_hitter_labels(tables(spark, source), float(parameter(spark, "label_support", support)))


def custom_field_pivot(spark: SparkSession, source: Source) -> DataFrame:
    return custom_fields.custom_field_pivot(tables(spark, source))


def split_type_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    return custom_fields.split_type_conflicts(tables(spark, source))


def infer_json_fields(spark: SparkSession, source: Source) -> DataFrame:
    return custom_fields.infer_json_fields(tables(spark, source))


def orphan_children(spark: SparkSession, source: Source, quarantine: str | None = None) -> DataFrame:
    """Child rows whose parent is missing, written to a quarantine table and read back from it."""
    path = f"{work_location(spark, 'quarantine', quarantine).rstrip('/')}/run={export.new_load_id()}"
    reports.orphan_children(tables(spark, source)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def comment_language_mix(spark: SparkSession, source: Source) -> DataFrame:
    """The scripts in which each project's comments are written."""
    return texts.comment_language_mix(tables(spark, source))


def error_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """The methods found most widely in pasted stack traces."""
    return texts.error_hotspots(tables(spark, source))


def first_response_times(spark: SparkSession, source: Source, target_hours: float | None = None, bots: str | None = None) -> DataFrame:
    """How long new issues waited for their first answer; ``bots`` lists user keys, comma-separated."""
    hours, machines = float(parameter(spark, "answer_hours", target_hours)), parameter(spark, "bots", bots).split(",")
    return reports.first_response_times(tables(spark, source), hours, machines)


def backlog_forecast(spark: SparkSession, source: Source, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Weeks that each project needs for its open issues, with the odds."""
    return forecast.backlog_forecast(tables(spark, source), timestamp_parameter(spark, "as_of_backlog", as_of))


def issue_sla_breaches(spark: SparkSession, source: Source) -> DataFrame:
    """Service-level values per project, breach state and month."""
    return reports.issue_sla_breaches(tables(spark, source))


def pseudonymised_export(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, salt: str | None = None) -> DataFrame:
    """One project's issue documents with people replaced by pseudonyms."""
    return privacy.pseudonymised_documents(tables(spark, source), parameter(spark, "project_key", project_key), parameter(spark, "salt", salt))


def balanced_scan_ranges(spark: SparkSession, source: Source, n: int | None = None) -> DataFrame:
    """Key ranges of similar row counts by which the large tables can be read in parallel."""
    return scan_ranges(tables(spark, source), int(parameter(spark, "scan_ranges", n)))


# ---------------------------------------------------------------------------
# Export and load


def warehouse(spark: SparkSession, target: str | None = None, catalog: bool = False) -> Warehouse:
    return Warehouse(spark, work_location(spark, "warehouse", target), catalog)


def export_project(
    spark: SparkSession,
    source: Source,
    project_key: str | None = CONFIGURED,
    target: str | None = None,
    dataset: str | None = None,
    root_table: str = export.ROOT_TABLE,
    load_id: str | None = None,
) -> DataFrame:
    """Full refresh of one project's dataset; returns ``load_id, table_name, row_count``."""
    ledger = export.export_project(
        checked_tables(spark, source), warehouse(spark, target), parameter(spark, "project_key", project_key), dataset, root_table, load_id
    )
    return ledger.select("load_id", "table_name", "row_count")


def export_every_project(spark: SparkSession, source: Source, target: str | None = None, load_id: str | None = None) -> DataFrame:
    """Every project into its own dataset; returns ``pkey, table_name, row_count``."""
    return export.export_every_project(checked_tables(spark, source), warehouse(spark, target), load_id=load_id)


def export_every_project_datasets_readback(spark: SparkSession, source: Source, target: str | None = None, load_id: str | None = None) -> DataFrame:
    """Export every project, then read each dataset's tables back: their rows, issues and rows of other projects."""
    return export.datasets_readback(checked_tables(spark, source), warehouse(spark, target), load_id=load_id)


def load_ledger(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, target: str | None = None, load_id: str | None = None) -> DataFrame:
    """Export one project and return the ledger rows its load appended."""
    ledger = export.export_project(checked_tables(spark, source), warehouse(spark, target), parameter(spark, "project_key", project_key), load_id=load_id)
    return ledger.select("load_id", "project_code", "table_name", "row_count", "status", "loaded_at")


def extract_row_count(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, target: str | None = None) -> DataFrame:
    """Export one project; the document rows counted during the root table's write."""
    ledger = export.export_project(checked_tables(spark, source), warehouse(spark, target), parameter(spark, "project_key", project_key))
    return ledger.where(F.col("table_name") == F.lit(export.ROOT_TABLE)).select("project_code", "row_count")


def dataset_sink(
    spark: SparkSession,
    source: Source,
    project_key: str | None = CONFIGURED,
    target: str | None = None,
    dataset: str | None = None,
    root_table: str = export.ROOT_TABLE,
) -> DataFrame:
    """Export one project into a named dataset (created if missing); row counts read back from it."""
    key = parameter(spark, "project_key", project_key)
    wh = warehouse(spark, target)
    export.export_project(checked_tables(spark, source), wh, key, dataset, root_table)
    ds = export.dataset_name(key, dataset)
    names = [root_table] + [export.child_table(root_table, c) for c in documents.COLLECTIONS]
    counts = [(ds, n, wh.read_table(ds, n).count()) for n in names]
    return spark.createDataFrame(counts, "dataset string, table_name string, row_count bigint")


# A published export in plain SQL: each issue with the sizes of its collections.
COLLECTION_SIZES = """
SELECT i.id, i.numero, i.status_tache, {sizes}
FROM {dataset}.{root} i {joins}
"""


def collection_sizes_sql(dataset: str, root_table: str = export.ROOT_TABLE) -> str:
    """A statement over catalog names alone that counts each root row's child rows."""
    joins = [
        f"LEFT JOIN (SELECT _parent_id, count(*) AS n FROM {quoted(dataset, export.child_table(root_table, c))} GROUP BY _parent_id) {c} ON {c}._parent_id = i._row_id"
        for c in documents.COLLECTIONS
    ]
    sizes = ", ".join(f"coalesce({c}.n, 0) AS {c}" for c in documents.COLLECTIONS)
    return COLLECTION_SIZES.format(sizes=sizes, dataset=quoted(dataset), root=quoted(root_table), joins=" ".join(joins))


def catalog_export(
    spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, target: str | None = None, dataset: str | None = None, root_table: str = export.ROOT_TABLE, load_id: str | None = None
) -> DataFrame:
    """Export one project and publish its tables as ``dataset.table`` in the catalog; its issues, read through these names."""
    key = documents.require_key(parameter(spark, "project_key", project_key))
    export.export_project(checked_tables(spark, source), warehouse(spark, target, catalog=True), key, dataset, root_table, load_id)
    return spark.sql(collection_sizes_sql(export.dataset_name(key, dataset), root_table))


# A statement with lists in lists: a project's issues with their edits and the fields each edit changed.
EDITS_QUERY = """
SELECT i.id, e.edits
FROM issue i JOIN project p ON p.id = i.project
LEFT JOIN (
    SELECT g.issueid, collect_list(named_struct('group_id', g.id, 'items', c.items)) AS edits
    FROM changegroup g
    LEFT JOIN (SELECT groupid, collect_list(named_struct('item_id', id, 'field', field)) AS items FROM changeitem GROUP BY groupid) c ON c.groupid = g.id
    GROUP BY g.issueid
) e ON e.issueid = i.id
WHERE p.pkey = :key
"""


def load_query(
    spark: SparkSession, source: Source, sql: str, params: dict | None, dataset: str, root_table: str = export.ROOT_TABLE, target: str | None = None, load_id: str | None = None
) -> DataFrame:
    """Load the result of any statement over the source tables as linked tables; returns the load's ledger rows."""
    return export.export_query(warehouse(spark, target), sql, params, checked_tables(spark, source), dataset, root_table, load_id)


def export_own_query(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, target: str | None = None, dataset: str = "own_query") -> DataFrame:
    """A project's edits, loaded through ``EDITS_QUERY`` and read back from the three linked tables."""
    wh = warehouse(spark, target)
    key = documents.require_key(parameter(spark, "project_key", project_key))
    export.export_query(wh, EDITS_QUERY, {"key": key}, checked_tables(spark, source), dataset)
    issues, edits, items = (wh.read_table(dataset, export.ROOT_TABLE + part) for part in ("", "__edits", "__edits__items"))
    edits = edits.select(F.col("_parent_id").alias("of_issue"), F.col("_row_id").alias("edit"), "group_id")
    items = items.select(F.col("_parent_id").alias("of_edit"), "item_id", "field")
    rows = issues.join(edits, F.col("_row_id") == F.col("of_issue"), "left").join(items, F.col("edit") == F.col("of_edit"), "left")
    return rows.select(F.col("id").alias("issue"), "group_id", "item_id", "field")


def renest_documents(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, target: str | None = None) -> DataFrame:
    """Export one project, read its five tables back and rebuild the documents."""
    key = parameter(spark, "project_key", project_key)
    wh = warehouse(spark, target)
    export.export_project(checked_tables(spark, source), wh, key)
    return export.renest_documents(wh, export.dataset_name(key))


def row_lineage(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, load_id: str | None = None) -> DataFrame:
    """The export's root rows with their row id and load id."""
    key = documents.require_key(parameter(spark, "project_key", project_key))
    root = export.export_root(checked_tables(spark, source), key, load_id or export.new_load_id())
    return root.select("id", "_row_id", "_load_id")


def _unnest(spark: SparkSession, source: Source, column: str, project_key: str | None) -> DataFrame:
    return export.unnest(tables(spark, source), parameter(spark, "project_key", project_key), column)


def unnest_labels(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    return _unnest(spark, source, "etiquettes", project_key)


def unnest_comments(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    return _unnest(spark, source, "commentaires", project_key)


def unnest_custom_fields(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    return _unnest(spark, source, "custom_fields", project_key)


def unnest_changelog(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    return _unnest(spark, source, "changelog", project_key)


# ---------------------------------------------------------------------------
# History and relations


def issue_state_as_of(spark: SparkSession, source: Source, as_of: str | None = None) -> DataFrame:
    return history.issue_state_as_of(tables(spark, source), timestamp_parameter(spark, "as_of_status", as_of))


def time_in_status(spark: SparkSession, source: Source, as_of: str | None = None) -> DataFrame:
    return history.time_in_status(tables(spark, source), timestamp_parameter(spark, "as_of_time_in_status", as_of))


def field_value_timeline(spark: SparkSession, source: Source) -> DataFrame:
    return history.field_value_timeline(tables(spark, source))


def cumulative_flow(spark: SparkSession, source: Source, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Issues per project, month and status, for a cumulative flow chart."""
    first, last = (timestamp_parameter(spark, name, value).date() for name, value in (("first_month", first_month), ("last_month", last_month)))
    return history.cumulative_flow(tables(spark, source), first, last)


def workflow_paths(spark: SparkSession, source: Source) -> DataFrame:
    """The routes that issues take through the statuses."""
    return history.workflow_paths(tables(spark, source))


def similar_resolved_issues(spark: SparkSession, source: Source, k: int | None = None) -> DataFrame:
    """For every open issue, the resolved issues of its project with the most similar texts."""
    return relations.similar_resolved_issues(tables(spark, source), int(parameter(spark, "similar_issues", k)))


def link_clusters(spark: SparkSession, source: Source) -> DataFrame:
    return relations.link_clusters(tables(spark, source))


def near_duplicate_issues(spark: SparkSession, source: Source) -> DataFrame:
    return relations.near_duplicate_issues(tables(spark, source))


# ---------------------------------------------------------------------------
# Incremental


def issues_changed_since(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED, since: str | None = None) -> DataFrame:
    return incremental.issues_changed_since(
        tables(spark, source), parameter(spark, "project_key", project_key), timestamp_parameter(spark, "since", since)
    )


# ---------------------------------------------------------------------------
# Sources

# An example statement over the source tables, with one bound parameter.
EXAMPLE_QUERY = "SELECT i.id, i.issuenum, p.pkey FROM issue i JOIN project p ON p.id = i.project WHERE p.pkey = :key"


def query_source(spark: SparkSession, source: Source, sql: str | None = None, params: dict | None = None) -> DataFrame:
    """Run a SQL statement with bound ``:name`` parameters over the source tables."""
    bound = params if params is not None else {"key": parameter(spark, "project_key")}
    return read_query(spark, sql or EXAMPLE_QUERY, bound, tables(spark, source))


def source_snapshot(spark: SparkSession, source: Source, target: str | None = None) -> DataFrame:
    """Validate and land all twelve source tables as a Parquet snapshot."""
    raw = read_parquet_tables(spark, source, validate=False) if isinstance(source, str) else source
    folder = f"{work_location(spark, 'snapshot', target).rstrip('/')}/snapshot={export.new_load_id()}"
    return write_snapshot(spark, raw, folder)


# ---------------------------------------------------------------------------
# Models


def priority_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predicted priorities for issues with no or an unknown priority."""
    return models.priority_classifier(tables(spark, source))


def resolution_time_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Predicted hours to resolution for open issues."""
    return models.resolution_time_regression(tables(spark, source))


def issue_documents_json(spark: SparkSession, source: Source, project_key: str | None = CONFIGURED) -> DataFrame:
    """One project's issue documents with the collections as JSON text."""
    return documents.issue_documents_json(tables(spark, source), parameter(spark, "project_key", project_key))


def normalize_nested(spark: SparkSession, source: Source, max_nesting: int = 2) -> DataFrame:
    """Nested change records split into linked tables; every row of each table produced."""
    return nested.linked_rows(nested.normalize_change_records(tables(spark, source), max_nesting))
