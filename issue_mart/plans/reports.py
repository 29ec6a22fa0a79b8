"""Reports over the source tables: integrity checks, volumes and usage figures.

Every report aggregates before it joins where it can: child tables are first
reduced to one row per parent key (map-side partial aggregation keeps a hot key
to one partial row per task), and only then joined to their parents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issue_mart.plans.documents import change_events, custom_value_rows, custom_value_text_column
from issue_mart.operators.relational import resolve_user
from issue_mart.operators.typing import ISO_DATETIME

Tables = Mapping[str, DataFrame]


MICROS_PER_SECOND = 1_000_000.0
MICROS_PER_HOUR = 3_600_000_000.0


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end``, negative when ``end`` is earlier; they add up without rounding."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e)


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """``(key, rows)``: stored rows per non-NULL key, repeats counted."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))


def dangling_rows(child: DataFrame, key: str, parents: DataFrame, parent_key: str) -> DataFrame:
    """Number of child rows whose non-NULL key matches no parent key.

    Children are counted per key first, so the anti-join sees one row per key
    however skewed the child table is.
    """
    per_key = rows_per_key(child, key)
    ids = parents.select(F.col(parent_key).alias("key"))
    return per_key.join(ids, "key", "left_anti").agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("violations"))


def _check(name: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(name).alias("check"), F.col("violations"))


def source_integrity_report(tables: Tables) -> DataFrame:
    """One row per referential or key rule with the number of stored rows that break it."""
    issue, users = tables["issue"], tables["app_user"]
    roles = issue.select(F.explode(F.array("creator", "reporter", "assignee")).alias("user_key"))
    checks = [
        _check("issue_project_missing", dangling_rows(issue, "project", tables["project"], "id")),
        _check("issue_user_unknown", dangling_rows(roles, "user_key", users, "user_key")),
        _check("action_issue_missing", dangling_rows(tables["issueaction"], "issueid", issue, "id")),
        _check("label_issue_missing", dangling_rows(tables["issuelabel"], "issue", issue, "id")),
        _check("value_issue_missing", dangling_rows(tables["customfieldvalue"], "issue", issue, "id")),
        _check("group_issue_missing", dangling_rows(tables["changegroup"], "issueid", issue, "id")),
        _check("value_field_undefined", dangling_rows(tables["customfieldvalue"], "customfield", tables["customfield"], "id")),
        _check("item_group_missing", dangling_rows(tables["changeitem"], "groupid", tables["changegroup"], "id")),
        _check("action_repeated", repeated_rows(tables["issueaction"], "id")),
        _check("user_key_repeated", repeated_rows(users, "user_key")),
    ]
    report = checks[0]
    for c in checks[1:]:
        report = report.unionByName(c)
    return report


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per non-NULL key."""
    per_key = rows_per_key(df, key)
    return per_key.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("bigint").alias("violations"))


def user_activity(tables: Tables) -> DataFrame:
    """Per stored user key: issues created, reported and held, comments and change groups written."""
    zero = F.lit(0).cast("bigint")
    issue = tables["issue"]
    roles = issue.select(
        F.explode(
            F.array(
                F.struct(F.col("creator").alias("user_key"), F.lit(1).alias("c"), F.lit(0).alias("r"), F.lit(0).alias("a")),
                F.struct(F.col("reporter").alias("user_key"), F.lit(0).alias("c"), F.lit(1).alias("r"), F.lit(0).alias("a")),
                F.struct(F.col("assignee").alias("user_key"), F.lit(0).alias("c"), F.lit(0).alias("r"), F.lit(1).alias("a")),
            )
        ).alias("role")
    ).select("role.*")
    from_issues = (
        roles.where(F.col("user_key").isNotNull())
        .groupBy("user_key")
        .agg(
            F.sum("c").cast("bigint").alias("created"),
            F.sum("r").cast("bigint").alias("reported"),
            F.sum("a").cast("bigint").alias("assigned"),
        )
        .select("user_key", "created", "reported", "assigned", zero.alias("comments"), zero.alias("change_groups"))
    )
    from_comments = (
        tables["issueaction"]
        .where(F.col("author").isNotNull())
        .groupBy(F.col("author").alias("user_key"))
        .agg(F.count_distinct("id").alias("comments"))
        .select("user_key", zero.alias("created"), zero.alias("reported"), zero.alias("assigned"), "comments", zero.alias("change_groups"))
    )
    from_groups = (
        tables["changegroup"]
        .where(F.col("author").isNotNull())
        .groupBy(F.col("author").alias("user_key"))
        .agg(F.count(F.lit(1)).alias("change_groups"))
        .select("user_key", zero.alias("created"), zero.alias("reported"), zero.alias("assigned"), zero.alias("comments"), "change_groups")
    )
    combined = from_issues.unionByName(from_comments).unionByName(from_groups)
    return combined.groupBy("user_key").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("created", "reported", "assigned", "comments", "change_groups")]
    )


def label_usage(tables: Tables) -> DataFrame:
    """Per exact label: stored rows and distinct issues."""
    return (
        tables["issuelabel"]
        .where(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("label_rows"), F.count_distinct("issue").alias("issues"))
    )


def custom_field_coverage(tables: Tables) -> DataFrame:
    """Per field definition: value rows, distinct issues and filled rows (zeros when unused)."""
    values = tables["customfieldvalue"]
    filled = (
        F.col("stringvalue").isNotNull() | F.col("numbervalue").isNotNull() | F.col("textvalue").isNotNull() | F.col("datevalue").isNotNull()
    )
    usage = values.groupBy(F.col("customfield").alias("field_id")).agg(
        F.count(F.lit(1)).alias("value_rows"),
        F.count_distinct("issue").alias("issues"),
        F.sum(F.when(filled, 1).otherwise(0)).cast("bigint").alias("filled_rows"),
    )
    fields = tables["customfield"].select(F.col("id").alias("field_id"), "cfname")
    return fields.join(usage, "field_id", "left").select(
        "field_id",
        "cfname",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("value_rows", "issues", "filled_rows")],
    )


def distinct_comments(actions: DataFrame) -> DataFrame:
    """Comment rows with re-delivered copies removed (copies of an id are identical)."""
    return actions.dropDuplicates(["issueid", "id"])


def comment_thread_stats(tables: Tables) -> DataFrame:
    """Per issue comment thread: distinct comments and authors, first and last time, text length."""
    comments = distinct_comments(tables["issueaction"])
    return comments.groupBy(F.col("issueid").alias("issue")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("author").alias("authors"),
        F.min("created").alias("first_created"),
        F.max("created").alias("last_created"),
        F.coalesce(F.sum(F.char_length("actionbody")), F.lit(0)).cast("bigint").alias("body_chars"),
    )


def resolved_issues(tables: Tables) -> DataFrame:
    """Resolved issues of existing projects with their hours to resolution."""
    projects = tables["project"].select(F.col("id").alias("project_id"), "pkey")
    return (
        tables["issue"]
        .where(F.col("resolution").isNotNull() & F.col("resolutiondate").isNotNull())
        .join(projects, F.col("project") == F.col("project_id"), "inner")
        .select("project_id", "pkey", micros_between("created", "resolutiondate").alias("micros"))
        .withColumn("hours", F.col("micros") / MICROS_PER_HOUR)
    )


def resolution_times(tables: Tables) -> DataFrame:
    return (
        resolved_issues(tables)
        .groupBy("project_id", "pkey")
        .agg(F.count(F.lit(1)).alias("resolved"), (F.sum("micros") / F.count(F.lit(1)) / MICROS_PER_HOUR).alias("mean_hours"), F.max("hours").alias("max_hours"))
    )


def per_issue_children(tables: Tables) -> DataFrame:
    """One row per issue: project, resolution state and its child counts."""
    comments = distinct_comments(tables["issueaction"]).groupBy(F.col("issueid").alias("id")).agg(F.count(F.lit(1)).alias("comments"))
    labels = tables["issuelabel"].groupBy(F.col("issue").alias("id")).agg(F.count(F.lit(1)).alias("label_rows"))
    groups = tables["changegroup"].groupBy(F.col("issueid").alias("id")).agg(F.count(F.lit(1)).alias("change_groups"))
    df = tables["issue"].select("id", "project", F.col("resolution").isNull().alias("open"))
    for agg in (comments, labels, groups):
        df = df.join(agg, "id", "left")
    return df


def project_summary(tables: Tables) -> DataFrame:
    """Per project row: issues, unresolved issues and child-row volumes (zeros included)."""
    per_project = per_issue_children(tables).groupBy(F.col("project").alias("project_id")).agg(
        F.count(F.lit(1)).alias("issues"),
        F.sum(F.col("open").cast("int")).alias("unresolved"),
        F.sum("comments").alias("comments"),
        F.sum("label_rows").alias("label_rows"),
        F.sum("change_groups").alias("change_groups"),
    )
    projects = tables["project"].select(F.col("id").alias("project_id"), "pkey")
    cols = ("issues", "unresolved", "comments", "label_rows", "change_groups")
    return projects.join(per_project, "project_id", "left").select(
        "project_id", "pkey", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def comment_rows(tables: Tables) -> DataFrame:
    """Every stored comment row with its author's name (k rows for a key held by k users)."""
    df = resolve_user(tables["issueaction"], tables["app_user"], "author", "auteur")
    return df.select("id", "issueid", "created", "updated", "author", "auteur", "actionbody")


def field_option_match(tables: Tables) -> DataFrame:
    """Values whose stored text equals an option id, and whether the option is the value's own field's."""
    options = tables["customfieldoption"].select(
        F.col("id").alias("option_id"),
        F.col("id").cast("string").alias("__option_text"),
        F.col("customfield").alias("option_field"),
        "customvalue",
    )
    values = tables["customfieldvalue"]
    return values.join(options, F.col("stringvalue") == F.col("__option_text"), "inner").select(
        "id",
        "issue",
        "customfield",
        "option_id",
        "option_field",
        "customvalue",
        (F.col("option_field") == F.col("customfield")).alias("own_field"),
    )


def custom_value_text(tables: Tables) -> DataFrame:
    values = tables["customfieldvalue"]
    return values.select("id", custom_value_text_column(values).alias("value"))


def custom_field_values(tables: Tables) -> DataFrame:
    return custom_value_rows(tables["customfieldvalue"], tables["customfield"], tables["customfieldoption"])


def orphan_children(tables: Tables) -> DataFrame:
    """Child rows whose parent is missing, with the dangling key and the reason."""
    issue_ids = tables["issue"].select(F.col("id").alias("__parent"))
    field_ids = tables["customfield"].select(F.col("id").alias("__parent"))
    group_ids = tables["changegroup"].select(F.col("id").alias("__parent"))

    def orphans(name: str, df: DataFrame, row_id: Column, key: str, parents: DataFrame, reason: str) -> DataFrame:
        # Find the dangling keys first (one row per distinct key, combined
        # map-side), then pick their rows: the full child table is only
        # semi-joined to that small key set, never shuffled against all parents.
        dangling = (
            df.select(F.col(key).alias("__key")).distinct().join(parents, F.col("__key") == F.col("__parent"), "left_anti")
        )
        return df.join(dangling, F.col(key).eqNullSafe(F.col("__key")), "left_semi").select(
            F.lit(name).alias("source_table"),
            row_id.cast("bigint").alias("row_id"),
            F.col(key).cast("bigint").alias("parent_id"),
            F.lit(reason).alias("reason"),
        )

    parts = [
        orphans("issueaction", tables["issueaction"], F.col("id"), "issueid", issue_ids, "issue_missing"),
        orphans("issuelabel", tables["issuelabel"], F.lit(None), "issue", issue_ids, "issue_missing"),
        orphans("customfieldvalue", tables["customfieldvalue"], F.col("id"), "issue", issue_ids, "issue_missing"),
        orphans("customfieldvalue", tables["customfieldvalue"], F.col("id"), "customfield", field_ids, "field_undefined"),
        orphans("changegroup", tables["changegroup"], F.col("id"), "issueid", issue_ids, "issue_missing"),
        orphans("changeitem", tables["changeitem"], F.col("id"), "groupid", group_ids, "group_missing"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_transitions(tables: Tables) -> DataFrame:
    """Per project: counts of status changes from one raw status id to another."""
    events = change_events(tables["changegroup"], tables["changeitem"]).where(F.col("field") == F.lit("status"))
    issues = tables["issue"].select(F.col("id").alias("__issue"), "project")
    return (
        events.join(issues, F.col("issue") == F.col("__issue"), "inner")
        .groupBy("project", F.col("oldvalue").alias("from_status"), F.col("newvalue").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def first_response_times(tables: Tables, target_hours: float, bots: list[str]) -> DataFrame:
    """Per project and month of creation: issues, those answered, those answered in time, and the median wait.

    An answer is the first comment from then on by a person other than the reporter.
    """
    issues = tables["issue"].select("id", "project", "created", "reporter")
    people = tables["issueaction"].where(F.col("author").isNotNull() & ~F.col("author").isin(bots)).select("issueid", "author", F.col("created").alias("answered"))
    answers = people.join(issues.select("id", "created", "reporter"), F.col("issueid") == F.col("id"))
    answers = answers.where((F.col("answered") >= F.col("created")) & ~F.col("author").eqNullSafe(F.col("reporter"))).groupBy("id").agg(F.min("answered").alias("answered"))
    waits = issues.join(answers, "id", "left").withColumn("hours", micros_between("created", "answered") / MICROS_PER_HOUR)
    projects = tables["project"].select(F.col("id").alias("project_id"), "pkey")
    return waits.join(projects, F.col("project") == F.col("project_id")).groupBy("project_id", "pkey", F.trunc("created", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("issues"), F.count("hours").alias("answered"), F.count_if(F.col("hours") <= target_hours).alias("in_target"), F.median("hours").alias("median_hours")
    )


def issue_sla_breaches(tables: Tables) -> DataFrame:
    """Service-level values (JSON objects in fields of that type) per project, breach state and month of their start."""
    fields = tables["customfield"].where("customfieldtypekey = 'fieldtype:json'").select(F.col("id").alias("field_id"))
    values = tables["customfieldvalue"].join(fields, F.col("customfield") == F.col("field_id"), "left_semi").select("issue", F.try_parse_json("textvalue").alias("v"))
    member = lambda name, kind: F.try_variant_get("v", f"$.{name}", kind)
    is_a = lambda name, kind: F.schema_of_variant(member(name, "variant")) == kind
    started = F.when(is_a("started", "STRING") & member("started", "string").rlike(ISO_DATETIME), member("started", "string").try_cast("timestamp_ntz"))
    values = values.where(F.schema_of_variant("v").startswith("OBJECT")).select("issue", F.when(is_a("breached", "BOOLEAN"), member("breached", "boolean")).alias("breached"), F.trunc(started, "month").alias("month"))
    per_issue = values.groupBy("issue", "breached", "month").agg(F.count(F.lit(1)).alias("entries"))
    issues = tables["issue"].select(F.col("id").alias("issue"), "project").join(tables["project"].select(F.col("id").alias("project_id"), "pkey"), F.col("project") == F.col("project_id"))
    return per_issue.join(issues, "issue").groupBy("project_id", "pkey", "breached", "month").agg(F.sum("entries").alias("entries"), F.count(F.lit(1)).alias("issues"))
