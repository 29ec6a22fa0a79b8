"""Source tables: declared schemas, Parquet and JDBC readers, parameterised SQL."""

from issue_mart.sources.query import read_query
from issue_mart.sources.schemas import LOOKUP_TABLES, SOURCE_DDL, SOURCE_TABLES, source_schema
from issue_mart.sources.tables import (
    SchemaMismatchError,
    read_jdbc_tables,
    read_parquet_tables,
    register_views,
    validate_schema,
)

__all__ = [
    "LOOKUP_TABLES",
    "SOURCE_DDL",
    "SOURCE_TABLES",
    "SchemaMismatchError",
    "read_jdbc_tables",
    "read_parquet_tables",
    "read_query",
    "register_views",
    "source_schema",
    "validate_schema",
]
