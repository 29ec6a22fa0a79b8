"""A consistent columnar snapshot of the source tables for later jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from issue_mart.sources.tables import validate_schema


def write_snapshot(spark: SparkSession, tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write every table unchanged to ``<target>/<name>`` after checking all their schemas.

    ``target`` must not hold these tables yet: a snapshot is never overwritten.

    All schemas are checked before the first write, so a mismatch anywhere
    writes nothing. Row counts are observed during the writes. Returns
    ``table_name, row_count, columns`` per table.
    """
    checked = {name: validate_schema(df, name) for name, df in tables.items()}
    results = []
    for name, df in checked.items():
        obs = Observation(f"snapshot_{name}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{name}")
        results.append((name, int(obs.get["rows"]), len(df.columns)))
    return spark.createDataFrame(results, "table_name string, row_count bigint, columns int")
