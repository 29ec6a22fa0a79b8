"""Issue documents: one row per issue with resolved scalars and four nested collections.

The document job is one lazy plan. The issue is joined to its project (inner:
issues of a missing project are dropped), its five coded attributes are looked
up by name, and its three user roles are resolved. Each child table (labels,
comments, custom values, change items) is aggregated by issue on its own and
left-joined afterwards, so an issue without children keeps its row with a NULL
collection, and two child tables never multiply each other.

For one project, each child table is first semi-joined to that project's
issue ids, so only the project's children are shuffled and aggregated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.functions.values import first_filled_text, json_timestamp_text, to_json_text
from issue_mart.operators.relational import attach, collect_sorted, lookup, resolve_user, scope

Tables = Mapping[str, DataFrame]

# Output columns of an issue document, in order.
SCALAR_COLUMNS = [
    "id",
    "project",
    "project_code",
    "numero",
    "type_urgence",
    "type_tache",
    "sous_type_tache",
    "resume",
    "status_tache",
    "createur",
    "rapporteur",
    "responsable",
    "resolution",
    "niveau_securite",
    "nb_votes",
    "nb_observateurs",
    "description",
    "priorite",
    "create_date",
    "update_date",
    "resolution_date",
    "echeance_date",
]
COMMENT_FIELDS = ["create_date", "update_date", "auteur", "description"]
CUSTOM_FIELD_FIELDS = ["field", "option", "value"]
CHANGELOG_FIELDS = ["date", "auteur", "field", "oldvalue", "oldstring", "newvalue", "newstring"]
COLLECTIONS = {
    "etiquettes": ["value"],
    "commentaires": COMMENT_FIELDS,
    "custom_fields": CUSTOM_FIELD_FIELDS,
    "changelog": CHANGELOG_FIELDS,
}
DOCUMENT_COLUMNS = SCALAR_COLUMNS + list(COLLECTIONS)


class MissingProjectKeyError(ValueError):
    """A per-project job was called without a project key."""


def require_key(project_key: str | None) -> str:
    if project_key is None:
        raise MissingProjectKeyError("a project key is required; refusing to run for no project")
    return project_key


def selected_projects(tables: Tables, project_key: str | None = None) -> DataFrame:
    """The project rows to export: all of them, or those whose key equals ``project_key`` exactly."""
    projects = tables["project"]
    if project_key is not None:
        projects = projects.where(F.col("pkey") == F.lit(project_key))
    return projects


def project_filter(tables: Tables, project_key: str | None) -> DataFrame:
    """Issues of the projects whose key equals ``project_key`` exactly, columns unchanged.

    A semi-join: if several projects shared a key, each issue is still kept once.
    """
    key = require_key(project_key)
    ids = selected_projects(tables, key).select(F.col("id").alias("__project_id"))
    return tables["issue"].join(ids, F.col("project") == F.col("__project_id"), "left_semi")


def constant_names(tables: Tables, kind: str) -> DataFrame:
    """The rows of one kind of issue constant (type, status, priority, resolution)."""
    return tables["issueconstant"].where(F.col("kind") == F.lit(kind))


def coded_names(issues: DataFrame, tables: Tables) -> DataFrame:
    """Add the names of an issue's type, status, priority, resolution and security level.

    Left lookups on exact text ids: an unknown or NULL id gives NULL names.
    """
    df = lookup(issues, constant_names(tables, "issuetype"), "issuetype", "id", {"__type_name": "pname", "__type_style": "pstyle"})
    df = lookup(df, constant_names(tables, "issuestatus"), "issuestatus", "id", {"__status_name": "pname"})
    df = lookup(df, constant_names(tables, "priority"), "priority", "id", {"__priority_name": "pname"})
    df = lookup(df, constant_names(tables, "resolution"), "resolution", "id", {"__resolution_name": "pname"})
    return lookup(df, tables["schemeissuesecuritylevels"], "security", "id", {"__security_name": "name"})


def issue_constant_lookup(tables: Tables) -> DataFrame:
    """Every issue with its coded attributes' names; the raw priority id is kept."""
    df = coded_names(tables["issue"], tables)
    return df.select(
        "id",
        F.col("__type_name").alias("type_tache"),
        F.col("__type_style").alias("sous_type_tache"),
        F.col("__status_name").alias("status_tache"),
        F.col("__priority_name").alias("type_urgence"),
        F.col("priority").alias("priorite"),
        F.col("__resolution_name").alias("resolution"),
        F.col("__security_name").alias("niveau_securite"),
    )


def user_roles(issues: DataFrame, users: DataFrame) -> DataFrame:
    """Add the names of an issue's creator, reporter and assignee (one left join each)."""
    df = resolve_user(issues, users, "creator", "__creator_name")
    df = resolve_user(df, users, "reporter", "__reporter_name")
    return resolve_user(df, users, "assignee", "__assignee_name")


def issue_user_roles(tables: Tables) -> DataFrame:
    """Every issue's id with its three resolved user names."""
    df = user_roles(tables["issue"], tables["app_user"])
    return df.select(
        "id",
        F.col("__creator_name").alias("createur"),
        F.col("__reporter_name").alias("rapporteur"),
        F.col("__assignee_name").alias("responsable"),
    )


def issue_scalars(tables: Tables, project_key: str | None = None) -> DataFrame:
    """The 22 resolved scalar columns, for one project's issues or for all issues of existing projects."""
    projects = selected_projects(tables, project_key).select(
        F.col("id").alias("__project_id"), F.col("pname").alias("__project_name"), F.col("pkey").alias("__project_key")
    )
    issues = tables["issue"].join(projects, F.col("project") == F.col("__project_id"), "inner")
    df = user_roles(coded_names(issues, tables), tables["app_user"])
    return df.select(
        "id",
        F.col("__project_name").alias("project"),
        F.col("__project_key").alias("project_code"),
        F.col("issuenum").alias("numero"),
        F.col("__priority_name").alias("type_urgence"),
        F.col("__type_name").alias("type_tache"),
        F.col("__type_style").alias("sous_type_tache"),
        F.col("summary").alias("resume"),
        F.col("__status_name").alias("status_tache"),
        F.col("__creator_name").alias("createur"),
        F.col("__reporter_name").alias("rapporteur"),
        F.col("__assignee_name").alias("responsable"),
        F.col("__resolution_name").alias("resolution"),
        F.col("__security_name").alias("niveau_securite"),
        F.coalesce(F.col("votes"), F.lit(0).cast("bigint")).alias("nb_votes"),
        F.coalesce(F.col("watches"), F.lit(0).cast("bigint")).alias("nb_observateurs"),
        "description",
        F.col("priority").alias("priorite"),
        F.col("created").alias("create_date"),
        F.col("updated").alias("update_date"),
        F.col("resolutiondate").alias("resolution_date"),
        F.col("duedate").alias("echeance_date"),
    )


# ---------------------------------------------------------------------------
# Child elements: one flat row per future array element, keyed by issue id.


def label_elements(labels: DataFrame) -> DataFrame:
    """Label rows as elements: ``id`` (issue) and ``value``."""
    return labels.select(F.col("issue").alias("id"), F.col("label").alias("value"))


def comment_elements(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Comment rows with the author's name: every action row, whatever its type."""
    df = resolve_user(actions, users, "author", "__author_name")
    return df.select(
        F.col("issueid").alias("id"),
        F.col("created").alias("create_date"),
        F.col("updated").alias("update_date"),
        F.col("__author_name").alias("auteur"),
        F.col("actionbody").alias("description"),
    )


def custom_value_text_column(values: DataFrame):
    """The value row's text: first filled of its string, number, text and date slots."""
    types = {f.name: f.dataType for f in values.schema.fields}
    return first_filled_text([(c, types[c]) for c in ("stringvalue", "numbervalue", "textvalue", "datevalue")])


def custom_value_rows(values: DataFrame, fields: DataFrame, options: DataFrame) -> DataFrame:
    """Value rows of defined fields, named, with the option label their text points to.

    The option matches when its id written as decimal text equals the stored
    string exactly, whichever field owns the option.
    """
    named = values.join(
        fields.select(F.col("id").alias("__field_id"), F.col("cfname").alias("__field_name")),
        F.col("customfield") == F.col("__field_id"),
        "inner",
    )
    labelled = lookup(named, options.withColumn("__option_text", F.col("id").cast("string")), "stringvalue", "__option_text", {"__option_label": "customvalue"})
    return labelled.select(
        "id",
        "issue",
        F.col("__field_name").alias("field"),
        F.col("__option_label").alias("option"),
        custom_value_text_column(values).alias("value"),
    )


def custom_field_elements(values: DataFrame, fields: DataFrame, options: DataFrame) -> DataFrame:
    return custom_value_rows(values, fields, options).select(F.col("issue").alias("id"), *CUSTOM_FIELD_FIELDS)


def change_events(groups: DataFrame, items: DataFrame) -> DataFrame:
    """One row per change item paired with its group (inner: orphans on either side vanish)."""
    g = groups.select(
        F.col("id").alias("group_id"),
        F.col("issueid").alias("issue"),
        F.col("created").alias("date"),
        F.col("author"),
    )
    return items.join(g, F.col("groupid") == F.col("group_id"), "inner").select(
        F.col("id").alias("item_id"),
        "group_id",
        "issue",
        "date",
        "author",
        "field",
        "oldvalue",
        "oldstring",
        "newvalue",
        "newstring",
    )


def changelog_elements(groups: DataFrame, items: DataFrame, users: DataFrame) -> DataFrame:
    df = resolve_user(change_events(groups, items), users, "author", "auteur")
    return df.select(F.col("issue").alias("id"), *CHANGELOG_FIELDS)


def child_elements(tables: Tables, issues: DataFrame | None = None) -> dict[str, DataFrame]:
    """Element rows of the four collections, optionally only for ``issues``' ids."""

    def scoped(df: DataFrame, key: str) -> DataFrame:
        return df if issues is None else scope(df, key, issues, "id")

    users = tables["app_user"]
    return {
        "etiquettes": label_elements(scoped(tables["issuelabel"], "issue")),
        "commentaires": comment_elements(scoped(tables["issueaction"], "issueid"), users),
        "custom_fields": custom_field_elements(
            scoped(tables["customfieldvalue"], "issue"), tables["customfield"], tables["customfieldoption"]
        ),
        "changelog": changelog_elements(scoped(tables["changegroup"], "issueid"), tables["changeitem"], users),
    }


def collections(tables: Tables, issues: DataFrame | None = None) -> list[DataFrame]:
    """The four per-issue collections, each one row per issue id with a sorted array."""
    elements = child_elements(tables, issues)
    return [
        collect_sorted(elements[name], "id", fields, name, scalar=(name == "etiquettes"))
        for name, fields in COLLECTIONS.items()
    ]


def build_documents(tables: Tables, project_key: str | None, only_ids: DataFrame | None = None) -> DataFrame:
    """Documents of one project (or all), optionally only for the issue ids in ``only_ids.id``."""
    if only_ids is not None:
        keep = only_ids.select(F.col("id").alias("__keep"))
        tables = dict(tables)
        tables["issue"] = tables["issue"].join(keep, F.col("id") == F.col("__keep"), "left_semi")
    scalars = issue_scalars(tables, project_key)
    scoped_issues = None
    if project_key is not None:
        scoped_issues = project_filter(tables, project_key)
    elif only_ids is not None:
        scoped_issues = tables["issue"]
    return attach(scalars, "id", collections(tables, scoped_issues)).select(*DOCUMENT_COLUMNS)


def issue_documents(tables: Tables, project_key: str | None) -> DataFrame:
    """One project's issues as documents (22 scalars and four sorted collections).

    The key is compared exactly; a missing key is rejected and an unknown one
    gives no rows.
    """
    return build_documents(tables, require_key(project_key))


def all_issue_documents(tables: Tables) -> DataFrame:
    """Documents of every issue of every existing project, in one pass over the children."""
    return build_documents(tables, None)


def collect_labels(tables: Tables) -> DataFrame:
    return collect_sorted(label_elements(tables["issuelabel"]), "id", ["value"], "etiquettes", scalar=True)


def collect_comments(tables: Tables) -> DataFrame:
    return collect_sorted(comment_elements(tables["issueaction"], tables["app_user"]), "id", COMMENT_FIELDS, "commentaires")


def collect_custom_fields(tables: Tables) -> DataFrame:
    elements = custom_field_elements(tables["customfieldvalue"], tables["customfield"], tables["customfieldoption"])
    return collect_sorted(elements, "id", CUSTOM_FIELD_FIELDS, "custom_fields")


def collect_changelog(tables: Tables) -> DataFrame:
    elements = changelog_elements(tables["changegroup"], tables["changeitem"], tables["app_user"])
    return collect_sorted(elements, "id", CHANGELOG_FIELDS, "changelog")


def _json_elements(column: str, fields: list[str]):
    """The sorted array of a collection as JSON text, timestamps written ``YYYY-MM-DDTHH:MM:SS[.f]``.

    Records are written one by one and then joined: written in one go, the text
    of an issue with very many comments takes several times its size in memory.
    """
    timestamp_fields = {"create_date", "update_date", "date"}

    def element(e):
        return to_json_text(F.struct(*[(json_timestamp_text(e[f]) if f in timestamp_fields else e[f]).alias(f) for f in fields]))

    if column == "etiquettes":
        return to_json_text(F.col(column))
    return F.concat(F.lit("["), F.array_join(F.transform(F.col(column), element), ","), F.lit("]"))


def documents_as_json(documents: DataFrame) -> DataFrame:
    """Issue documents with each collection serialised as JSON text (NULL stays NULL).

    Objects keep every member, NULL ones as JSON null, in field order.
    """
    return documents.select(
        *SCALAR_COLUMNS,
        *[F.when(F.col(c).isNotNull(), _json_elements(c, fields)).alias(c) for c, fields in COLLECTIONS.items()],
    )


def issue_documents_json(tables: Tables, project_key: str | None) -> DataFrame:
    """One project's issue documents with the four collections as JSON text."""
    return documents_as_json(issue_documents(tables, project_key))
