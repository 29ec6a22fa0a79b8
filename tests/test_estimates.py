"""Approximate jobs checked against exact answers computed with DuckDB."""

import math

import pytest

from issue_mart import jobs
from tests.helpers import data_dir, duck


@pytest.fixture(scope="module")
def location():
    return data_dir("sf0.01")


def test_distinct_commenters_within_five_percent(spark, location):
    exact = dict(duck(location).sql(
        "SELECT i.project, count(DISTINCT a.author) FROM issueaction a JOIN issue i ON i.id = a.issueid "
        "JOIN project p ON p.id = i.project GROUP BY i.project"
    ).fetchall())
    got = {r.project_id: r.commenters for r in jobs.approx_distinct_commenters(spark, location).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * max(v, 1)


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= (q - slack) * n and above >= (1 - q - slack) * n


def test_comment_quantiles_within_rank_error(spark, location):
    rows = duck(location).sql(
        "SELECT i.project, (SELECT count(DISTINCT a.id) FROM issueaction a WHERE a.issueid = i.id) FROM issue i"
    ).fetchall()
    per_project = {}
    for p, n in rows:
        per_project.setdefault(p, []).append(n)
    got = {r.project: r for r in jobs.approx_comment_quantiles(spark, location).collect()}
    assert set(got) == set(per_project)
    for p, values in per_project.items():
        for q, v in ((0.5, got[p].p50), (0.9, got[p].p90), (0.99, got[p].p99)):
            assert _rank_ok(values, v, q), (p, q, v)


def test_resolution_percentiles_within_rank_error(spark, location):
    rows = duck(location).sql(
        "SELECT p.id, (epoch_us(i.resolutiondate) - epoch_us(i.created)) / 3600000000.0 FROM issue i JOIN project p ON p.id = i.project "
        "WHERE i.resolution IS NOT NULL AND i.resolutiondate IS NOT NULL"
    ).fetchall()
    per_project = {}
    for p, h in rows:
        per_project.setdefault(p, []).append(h)
    got = {r.project_id: r for r in jobs.approx_resolution_percentiles(spark, location).collect()}
    assert set(got) == set(per_project)
    for p, values in per_project.items():
        s = sorted(values)
        n = len(s)
        for q, v in ((0.5, got[p].p50_hours), (0.9, got[p].p90_hours)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert s[lo - 1] - 1e-9 <= v <= s[hi - 1] + 1e-9, (p, q, v)


def test_heavy_hitters(spark, location):
    rows = duck(location).sql("SELECT label, count(*) FROM issuelabel WHERE label IS NOT NULL GROUP BY label").fetchall()
    total = sum(n for _, n in rows)
    exact = {label: n / total for label, n in rows}
    got = {r.label: r.share for r in jobs.heavy_hitter_labels(spark, location).collect()}
    for label, share in exact.items():
        if share >= 0.01:
            assert label in got
        if share < 0.009:
            assert label not in got
    for label, share in got.items():
        assert abs(share - exact[label]) <= 0.1 * exact[label]
