"""Declared schemas of the issue tracker's twelve source tables.

Every job reads its inputs with these types. A source whose stored columns or
types differ is rejected by name (see ``tables.validate_schema``) rather than
silently cast, so a changed upstream export fails loudly before anything is
written.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column lists of the source tables, as DDL, in stored order.
SOURCE_DDL: dict[str, str] = {
    "project": "id bigint, pname string, pkey string, lead string, projecttype string, description string",
    "issueconstant": "kind string, id string, pname string, pstyle string, sequence bigint, description string",
    "schemeissuesecuritylevels": "id bigint, scheme bigint, name string, description string",
    "customfield": "id bigint, cfname string, customfieldtypekey string, description string",
    "customfieldoption": "id bigint, customfield bigint, customvalue string, sequence bigint, disabled string",
    "app_user": "id bigint, user_key string, lower_user_name string",
    "issue": (
        "id bigint, project bigint, issuenum bigint, issuetype string, issuestatus string, "
        "priority string, resolution string, security bigint, creator string, reporter string, "
        "assignee string, summary string, description string, votes bigint, watches bigint, "
        "created timestamp_ntz, updated timestamp_ntz, resolutiondate timestamp_ntz, "
        "duedate timestamp_ntz"
    ),
    "issueaction": (
        "id bigint, issueid bigint, author string, actiontype string, created timestamp_ntz, "
        "updated timestamp_ntz, actionbody string"
    ),
    "issuelabel": "issue bigint, label string",
    "customfieldvalue": (
        "id bigint, issue bigint, customfield bigint, parentkey string, stringvalue string, "
        "numbervalue double, textvalue string, datevalue timestamp_ntz"
    ),
    "changegroup": "id bigint, issueid bigint, author string, created timestamp_ntz",
    "changeitem": (
        "id bigint, groupid bigint, fieldtype string, field string, oldvalue string, "
        "oldstring string, newvalue string, newstring string"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# Lookup tables: fixed size, independent of the number of issues.
LOOKUP_TABLES: tuple[str, ...] = (
    "project",
    "issueconstant",
    "schemeissuesecuritylevels",
    "customfield",
    "customfieldoption",
)


def source_schema(name: str) -> StructType:
    """The declared schema of one source table."""
    return StructType.fromDDL(SOURCE_DDL[name])
