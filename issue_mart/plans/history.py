"""Replaying change history: states as of a moment, time in status, value timelines.

Change items are paired with their group (edit header) and ordered per issue by
the group's date, then the item id. Where an answer only needs the first or
last item on either side of a moment, it is an aggregate (``max_by`` /
``min_by``), which Spark combines map-side, so a long-running issue with a huge
history never lands whole in one task. Spans between consecutive items pair
each item with the next one by position within its issue (a skew-safe
``lead`` built from a range partitioning and an equi-join), never by a window
that would hold an issue's whole history in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issue_mart.operators.ranking import with_next
from issue_mart.plans.documents import change_events
from issue_mart.plans.reports import MICROS_PER_HOUR, MICROS_PER_SECOND, micros_between

Tables = Mapping[str, DataFrame]


def _ts(value: dt.datetime | str):
    v = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return F.lit(v).cast("timestamp_ntz")


def field_events(tables: Tables, field: str | None = None) -> DataFrame:
    """Change items paired with their group, optionally of one exact field."""
    events = change_events(tables["changegroup"], tables["changeitem"])
    if field is not None:
        events = events.where(F.col("field") == F.lit(field))
    return events


def issue_state_as_of(tables: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Each issue created by ``as_of`` with its status and assignee at that moment."""
    moment = _ts(as_of)
    order = F.struct("date", "item_id")
    events = field_events(tables).where(F.col("field").isin("status", "assignee"))

    def before(field: str):
        return F.when((F.col("field") == F.lit(field)) & (F.col("date") <= moment), order)

    def after(field: str):
        return F.when((F.col("field") == F.lit(field)) & (F.col("date") > moment), order)

    per_issue = events.groupBy(F.col("issue").alias("id")).agg(
        F.max_by("newvalue", before("status")).alias("status_before"),
        F.count(before("status")).alias("n_status_before"),
        F.min_by("oldvalue", after("status")).alias("status_after"),
        F.count(after("status")).alias("n_status_after"),
        F.max_by("newvalue", before("assignee")).alias("assignee_before"),
        F.count(before("assignee")).alias("n_assignee_before"),
        F.min_by("oldvalue", after("assignee")).alias("assignee_after"),
        F.count(after("assignee")).alias("n_assignee_after"),
    )
    issues = tables["issue"].where(F.col("created") <= moment).select("id", "issuestatus", "assignee")
    joined = issues.join(per_issue, "id", "left")

    def resolved(field: str, current: str):
        return (
            F.when(F.coalesce(F.col(f"n_{field}_before"), F.lit(0)) > 0, F.col(f"{field}_before"))
            .when(F.coalesce(F.col(f"n_{field}_after"), F.lit(0)) > 0, F.col(f"{field}_after"))
            .otherwise(F.col(current))
        )

    return joined.select(F.col("id").alias("issue"), resolved("status", "issuestatus").alias("status"), resolved("assignee", "assignee").alias("assignee"))


def month_at_or_after(moment: Column) -> Column:
    """The first day, 00:00:00, of a month that is not before ``moment``, as a date."""
    month = F.trunc(moment, "month")
    return F.when(month.cast("timestamp_ntz") == moment, month).otherwise(F.add_months(month, 1))


def cumulative_flow(tables: Tables, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """How many issues of each project stood in each status at the start of every month.

    An issue adds one to its status in the month from which it stands there and
    takes one away in the month that finds it elsewhere; running sums over these
    events give every month's counts. So the rows that are shuffled and
    sorted number the changes, not the issues times the months. Of an issue's
    changes within a month only the last one counts, and an aggregate finds it
    without gathering a long history in one task.
    """
    first, last = F.lit(first_month), F.lit(last_month)
    order = F.struct("date", "item_id")
    from_first = F.greatest(month_at_or_after(F.col("created")), first)
    issues = tables["issue"].select("id", "project", from_first.alias("start"), "issuestatus").where(F.col("start") <= last)
    items = field_events(tables, "status").select("issue", "item_id", "date", "oldvalue", "newvalue")
    oldest = items.groupBy(F.col("issue").alias("id")).agg(F.min_by(F.struct("oldvalue"), order).alias("before"))
    started = issues.join(oldest, "id", "left").select(
        "id", "project", F.col("start").alias("month"), F.lit(False).alias("changed"), F.coalesce("before", F.struct(F.col("issuestatus").alias("oldvalue")))["oldvalue"].alias("status")
    )
    per_month = items.groupBy("issue", month_at_or_after(F.col("date")).alias("at")).agg(F.max_by(F.struct("newvalue"), order).alias("now"), F.max(order).alias("latest"))
    changed = per_month.join(issues.select("id", "project", "start"), F.col("issue") == F.col("id")).withColumn("month", F.greatest("at", "start")).where(F.col("month") <= last)
    changed = changed.groupBy("id", "project", "month").agg(F.max_by("now", "latest").alias("now"))
    # A change in the issue's first month takes the place of its first status.
    states = started.unionByName(changed.select("id", "project", "month", F.lit(True).alias("changed"), F.col("now.newvalue").alias("status")))
    states = states.groupBy("id", "project", "month").agg(F.max_by(F.struct("status"), "changed")["status"].alias("status"))
    following = F.lead("month").over(Window.partitionBy("id").orderBy("month"))  # at most one row per month
    spans = states.withColumn("until", following)
    plus = spans.select("project", "status", "month", F.lit(1).alias("change"))
    minus = spans.where("until IS NOT NULL").select("project", "status", F.col("until").alias("month"), F.lit(-1).alias("change"))
    events = plus.unionByName(minus).groupBy("project", "status", "month").agg(F.sum("change").alias("change"))
    by_month = Window.partitionBy("project", "status").orderBy("month")
    sums = events.select("project", "status", "month", F.sum("change").over(by_month).alias("issues"), F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("upto"))
    months = F.explode(F.sequence("month", "upto", F.expr("INTERVAL 1 MONTH")))
    return sums.where("issues > 0").select("project", months.alias("month"), "status", "issues")


def workflow_paths(tables: Tables) -> DataFrame:
    """The routes of issues through the statuses, with how many took each and for how long.

    A path holds raw status ids, ``?`` for an unknown one; equal neighbours
    are one step. The time runs from the issue's creation to its last change.
    """
    items = field_events(tables, "status").groupBy(F.col("issue").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("date", "item_id", "oldvalue", "newvalue"))).alias("items")
    )
    issues = tables["issue"].select("id", "project", "created", "issuestatus").join(items, "id", "left")
    named = lambda c: F.coalesce(c, F.lit("?"))
    began = F.filter(F.array(F.col("items")[0]["oldvalue"]), lambda s: s.isNotNull())
    steps = F.when(F.col("items").isNull(), F.array(named(F.col("issuestatus")))).otherwise(F.concat(began, F.transform("items", lambda i: named(i["newvalue"]))))
    steps = issues.select("project", steps.alias("steps"), F.coalesce(micros_between("created", F.element_at("items", -1)["date"]), F.lit(0)).alias("micros"))
    moved = F.filter("steps", lambda s, k: (k == 0) | (s != F.get(F.col("steps"), k - 1)))
    return steps.groupBy("project", F.array_join(moved, " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("issues"), (F.sum("micros") / F.count(F.lit(1)) / MICROS_PER_HOUR).alias("mean_hours")
    )


def time_in_status(tables: Tables, as_of: dt.datetime | str) -> DataFrame:
    """Seconds each issue spent in each status, from its status changes up to ``as_of``.

    Each status item is paired with the next one of its issue by a skew-safe
    ``lead`` (see ``operators.ranking.with_next``), so an issue with a huge
    history is spread over many tasks; the spans are then summed per issue
    and status with a map-side combined aggregate.
    """
    moment = _ts(as_of)
    issues = tables["issue"].select(F.col("id").alias("issue"), F.col("created").alias("issue_created"))
    events = (
        field_events(tables, "status")
        .where(F.col("date") <= moment)
        .join(issues, "issue", "inner")
        .select("issue", "issue_created", "item_id", "date", "oldvalue", "newvalue")
    )
    ordered = with_next(events, "issue", ["date", "item_id"], ["date"]).select(
        "issue", "issue_created", "date", "oldvalue", "newvalue",
        F.coalesce(F.col("next_date"), moment).alias("until"),
        (F.col("__pos") == 0).alias("first"),
    )
    after = ordered.select("issue", F.col("newvalue").alias("status"), micros_between("date", "until").alias("micros"))
    before = ordered.where(F.col("first") & F.col("oldvalue").isNotNull()).select(
        "issue", F.col("oldvalue").alias("status"), micros_between("issue_created", "date").alias("micros")
    )
    return after.unionByName(before).groupBy("issue", "status").agg((F.sum("micros") / MICROS_PER_SECOND).alias("seconds"))


def field_value_timeline(tables: Tables) -> DataFrame:
    """Validity interval of every recorded field value: until the next change of the same field."""
    events = field_events(tables).select("item_id", "issue", "field", "date", "newvalue", "newstring")
    paired = with_next(events, ["issue", "field"], ["date", "item_id"], ["date"])
    return paired.select(
        "item_id",
        "issue",
        "field",
        F.col("date").alias("valid_from"),
        F.col("next_date").alias("valid_to"),
        "newvalue",
        "newstring",
    )
