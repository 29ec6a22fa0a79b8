"""The backlog forecast against exact chances and a plain count."""

import datetime as dt

import numpy as np
import pytest

from issue_mart import jobs
from issue_mart.plans.forecast import CHANCES, weeks_needed
from issue_mart.sources.schemas import SOURCE_DDL
from tests.helpers import data_dir, duck

AS_OF = dt.datetime(2024, 1, 1)


def exact_chance(weeks: int, backlog: int, pace: list[int]) -> float:
    """Chance that ``weeks`` weeks resolve ``backlog`` issues, from the whole distribution of their sum."""
    one = np.bincount(pace) / len(pace)
    total = np.ones(1)
    for _ in range(weeks):
        total = np.convolve(total, one)
    return float(total[backlog:].sum())


def assert_within_error(weeks: list[int], backlog: int, pace: list[int]):
    for w, chance in zip(weeks, CHANCES, strict=True):
        assert exact_chance(w, backlog, pace) >= chance - 0.02
        assert exact_chance(w - 1, backlog, pace) < chance + 0.02


@pytest.mark.parametrize("backlog, pace", [
    (1, [0] * 51 + [1]),
    (1, [3] * 52),
    (90, [3] * 52),
    (91, [3] * 52),
    (40, [0] * 51 + [7]),
    (500, list(range(52))),
    (75, [0, 1] * 26),
    (1000, [0] * 40 + [5] * 11 + [200]),
])
def test_weeks_keep_to_the_exact_chances(backlog, pace):
    assert_within_error(weeks_needed(backlog, pace), backlog, pace)


def test_large_backlogs_and_idle_projects():
    assert weeks_needed(5, [0] * 52) is None
    assert weeks_needed(10**12, [10**6] * 52) == [10**6] * 3


def test_spans_include_their_end_only(spark):
    def issue(id, project=1, created=dt.datetime(2020, 1, 1), resolution=None, resolved=None):
        values = {"id": id, "project": project, "created": created, "resolution": resolution, "resolutiondate": resolved}
        return tuple(values.get(c) for c in columns)

    columns = spark.createDataFrame([], SOURCE_DDL["issue"]).columns
    second = dt.timedelta(seconds=1)
    rows = [
        issue(1), issue(2, created=AS_OF), issue(3, created=AS_OF + second),
        issue(4, resolution="1", resolved=AS_OF + second),  # still open at the moment
        issue(5, resolution="1"),  # resolved at an unknown time
        issue(6, resolution="1", resolved=AS_OF), issue(7, resolution="1", resolved=AS_OF - dt.timedelta(days=7)),
        issue(8, resolution="1", resolved=AS_OF - dt.timedelta(days=364) + second),
        issue(9, resolution="1", resolved=AS_OF - dt.timedelta(days=364)),  # too long ago
        issue(10, resolved=AS_OF - second),  # reopened: a date without a resolution
        issue(11, project=2), issue(12, project=3, resolution="1", resolved=AS_OF), issue(13, project=99),
    ]
    tables = {
        "issue": spark.createDataFrame(rows, SOURCE_DDL["issue"]),
        "project": spark.createDataFrame([(k, f"P{k}", f"p{k}", None, None, None) for k in (1, 2, 3)], SOURCE_DDL["project"]),
    }
    got = {r.pkey: r for r in jobs.backlog_forecast(spark, tables, AS_OF).collect()}
    assert set(got) == {"p1", "p2"}
    assert (got["p1"].backlog, got["p1"].resolved) == (4, 3)
    assert_within_error(list(got["p1"][4:]), 4, [1] * 3 + [0] * 49)
    assert tuple(got["p2"])[2:] == (1, 0, None, None, None)


def test_every_project_against_a_plain_count(spark):
    location = data_dir("sf0.01")
    weekly = duck(location).sql(f"""
        SELECT p.id, count(*) FILTER (i.created <= m AND (i.resolution IS NULL OR i.resolutiondate > m)),
            list(date_diff('second', i.resolutiondate, m) // 604800) FILTER (i.resolution IS NOT NULL AND i.resolutiondate <= m AND i.resolutiondate > m - INTERVAL 364 DAY)
        FROM issue i JOIN project p ON p.id = i.project, (SELECT TIMESTAMP '{AS_OF}' AS m) GROUP BY p.id""").fetchall()
    expected = {p: (n, np.bincount(weeks or [0], minlength=52) if weeks else np.zeros(52, dtype=int)) for p, n, weeks in weekly if n}
    got = {r.project_id: r for r in jobs.backlog_forecast(spark, location, AS_OF).collect()}
    assert {p: (r.backlog, r.resolved) for p, r in got.items()} == {p: (n, pace.sum()) for p, (n, pace) in expected.items()}
    for p, (n, pace) in expected.items():
        if pace.any():
            assert_within_error(list(got[p][4:]), n, pace.tolist())
