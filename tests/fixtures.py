"""A small hand-written set of source tables with known documents.

All names, keys and texts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from issue_mart.sources.schemas import SOURCE_DDL

T1 = dt.datetime(2024, 1, 2, 3, 4, 5, 120000)
T2 = dt.datetime(2024, 2, 1)


def _issue(id, project, issuenum, issuetype=None, issuestatus=None, priority=None, resolution=None, security=None,
           creator=None, reporter=None, assignee=None, votes=None):
    return (id, project, issuenum, issuetype, issuestatus, priority, resolution, security, creator, reporter, assignee,
            f"Issue {id}", None, votes, None, T1, T1, None, None)


def golden_tables(spark: SparkSession) -> dict:
    rows = {
        "project": [(1, "Alpha", "AL", None, None, None), (2, "Beta", "BE", None, None, None)],
        "issueconstant": [
            ("issuetype", "1", "Sub-task", "subtask", 1, None),
            ("issuestatus", "1", "Open", None, 1, None),
            ("priority", "2", "High", None, 1, None),
            ("resolution", "1", "Fixed", None, 1, None),
        ],
        "schemeissuesecuritylevels": [(5, 1, "Staff", None)],
        "customfield": [(1, "Team", "fieldtype:select", None), (2, "Note", "fieldtype:text", None),
                        (3, "Points", "fieldtype:number", None), (4, "Start", "fieldtype:date", None)],
        "customfieldoption": [(7, 1, "Core", 1, "N")],
        "app_user": [(1, "K1", "ana"), (2, "K2", "bo")],
        "issue": [
            _issue(10, 1, 1, "1", "1", "2", "1", 5, "K1", "K2", "gone", 3),
            _issue(11, 1, 2, priority="9"),
            _issue(12, 2, 1),
            _issue(13, 99, 1),
        ],
        "issuelabel": [(10, "ui"), (10, "ui"), (10, None), (12, "other")],
        "issueaction": [(1, 10, "K1", "comment", T1, T2, 'é "x"'), (2, 10, "gone", "comment", T2, T2, None)],
        "customfieldvalue": [
            (1, 10, 1, None, "7", None, None, None),
            (2, 10, 2, None, "7", None, None, None),
            (3, 10, 2, None, "007", None, None, None),
            (4, 10, 2, None, "", 1.0, None, None),
            (5, 10, 3, None, None, 5.0, "x", None),
            (6, 10, 3, None, None, None, None, None),
            (7, 10, 4, None, None, None, None, T1),
            (8, 11, 99, None, "x", None, None, None),
        ],
        "changegroup": [(100, 10, "K2", T1), (101, 11, "K1", T2)],
        "changeitem": [(1000, 100, "system", "status", "1", "Open", "2", "Done"), (1001, 100, "system", "assignee", None, None, "K1", "ana")],
    }
    return {name: spark.createDataFrame(data, SOURCE_DDL[name]) for name, data in rows.items()}
