"""User-supplied SQL over the source tables, with bound named parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from issue_mart.sources.tables import register_views


def read_query(
    spark: SparkSession,
    sql: str,
    params: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run a Spark SQL statement whose ``:name`` markers are bound to ``params``.

    Values are bound as literals by the SQL analyser, never spliced into the
    text, so quotes inside a value are data. ``tables`` are registered first as
    temporary views under their own names. The statement's select list defines
    the output; a statement that does not parse raises at once, because Spark
    parses and analyses it when the DataFrame is created.
    """
    if tables:
        register_views(tables)
    return spark.sql(sql, args=dict(params or {}))
