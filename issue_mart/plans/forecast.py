"""How long projects need for their open issues, forecast from their own recent pace.

A coming week is supposed to resolve as many issues as one of the past 52
weeks, each equally likely, and no new issues are added. The number of weeks
that then clear the backlog varies; the forecast gives the number that is
enough with a chance of 50, 85 and 95 percent.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAST_WEEKS = 52
CHANCES = (0.5, 0.85, 0.95)
#: Simulated futures per number of weeks; chances are off by 0.0035 (one standard deviation) at most.
FUTURES = 20_000


def weeks_needed(backlog: int, pace: Sequence[int], chances: Sequence[float] = CHANCES) -> list[int] | None:
    """For each chance, the fewest weeks that clear ``backlog`` with it; None if nothing was resolved.

    ``pace`` holds the issues resolved in each past week. How often each past
    week recurs within w weeks is drawn at once, so the cost hardly depends on
    the backlog. The same arguments always give the same weeks.
    """
    amounts, often = np.unique(np.asarray(pace, dtype=np.int64), return_counts=True)
    if not amounts[-1]:
        return None

    @cache
    def cleared(weeks: int) -> float:
        recurs = np.random.default_rng(weeks).multinomial(weeks, often / often.sum(), FUTURES)
        return float((recurs @ amounts >= backlog).mean())

    found = []
    for chance in chances:
        low, high = (backlog - 1) // int(amounts[-1]), math.ceil(backlog * len(pace) / sum(pace))
        step = 1 + math.isqrt(high)
        while cleared(high) < chance:
            low, high, step = high, high + step, 2 * step
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if cleared(middle) >= chance else (middle, high)
        found.append(high)
    return found


def backlog_forecast(tables: Mapping[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    """Per existing project with open issues at ``as_of``: how many, the past year's resolved ones, and the weeks needed.

    Issues are counted per project and week before anything else, so a project
    reaches its forecast as at most 53 small rows, however many issues it has.
    """
    moment = F.lit(as_of).cast(tables["issue"].schema["created"].dataType)
    resolved = F.col("resolution").isNotNull()
    # Whole days back from the moment; a span of seven days includes its end and not its start.
    week = F.floor(F.extract(F.lit("DAY"), moment - F.col("resolutiondate")) / 7)
    past = resolved & (F.col("resolutiondate") <= moment) & (week < PAST_WEEKS)
    still_open = (F.col("created") <= moment) & (~resolved | F.coalesce(F.col("resolutiondate") > moment, F.lit(False)))
    weekly = (
        tables["issue"]
        .select("project", F.when(past, week).alias("week"), still_open.cast("long").alias("open"))
        .where("week is not null or open = 1")
        .groupBy("project", "week")
        .agg(F.sum("open").alias("open"), F.count("week").alias("resolved"))
    )
    per_project = weekly.groupBy("project").agg(
        F.sum("open").alias("backlog"), F.sum("resolved").alias("resolved"), F.collect_list(F.when(F.col("week").isNotNull(), F.col("resolved"))).alias("pace")
    )

    @F.pandas_udf("array<bigint>")
    def forecast(backlog: pd.Series, pace: pd.Series) -> pd.Series:
        quiet = [0] * PAST_WEEKS
        return pd.Series([weeks_needed(int(b), sorted([*p, *quiet[len(p) :]])) for b, p in zip(backlog, pace, strict=True)], dtype=object)

    projects = tables["project"].select(F.col("id").alias("project_id"), "pkey")
    rows = per_project.where("backlog > 0").join(projects, F.col("project") == F.col("project_id"))
    # The rows are few and small but each takes a simulation, so they are spread by number, not by size.
    spread = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "project_id")
    weeks = [F.col("weeks")[k].alias(f"weeks_{round(100 * chance)}") for k, chance in enumerate(CHANCES)]
    return spread.withColumn("weeks", forecast("backlog", "pace")).select("project_id", "pkey", "backlog", "resolved", *weeks)
