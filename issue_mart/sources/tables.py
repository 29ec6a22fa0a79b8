"""Reading the source tables: Parquet snapshots or a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issue_mart.sources.schemas import SOURCE_TABLES, source_schema


class SchemaMismatchError(ValueError):
    """A source table's stored columns or types differ from the declared ones."""

    def __init__(self, table: str, problems: list[str]):
        self.table = table
        self.problems = problems
        super().__init__(f"source table {table!r} does not match its declared schema: " + "; ".join(problems))


def schema_problems(df: DataFrame, table: str) -> list[str]:
    """Differences between a DataFrame's schema and the table's declared schema."""
    declared = source_schema(table)
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    declared_names = set(declared.fieldNames())
    for name in stored:
        if name not in declared_names:
            problems.append(f"unexpected column {name}")
    return problems


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise ``SchemaMismatchError``."""
    problems = schema_problems(df, table)
    if problems:
        raise SchemaMismatchError(table, problems)
    return df.select(*source_schema(table).fieldNames())


def read_parquet_tables(
    spark: SparkSession,
    location: str,
    names: Iterable[str] = SOURCE_TABLES,
    validate: bool | str = True,
) -> dict[str, DataFrame]:
    """Read ``<location>/<name>.parquet`` for each source table.

    ``validate=True`` reads each file's stored schema first and rejects a
    table whose columns or types differ, by name, before any job runs.
    ``validate="declared"`` skips that footer read and scans with the declared
    schema directly (the Parquet reader still fails on a column whose stored
    type cannot be read as declared). ``validate=False`` keeps the stored
    schema unchecked. Scans, filters and column pruning happen when a job's
    plan runs.
    """
    tables = {}
    for name in names:
        path = f"{location.rstrip('/')}/{name}.parquet"
        if validate == "declared":
            tables[name] = spark.read.schema(source_schema(name)).parquet(path)
            continue
        df = spark.read.parquet(path)
        tables[name] = validate_schema(df, name) if validate else df
    return tables


def read_jdbc_tables(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str] | None = None,
    names: Iterable[str] = SOURCE_TABLES,
    partitioning: Mapping[str, tuple[str, int, int, int]] | None = None,
    predicates: Mapping[str, list[str]] | None = None,
    fetchsize: int = 10_000,
    validate: bool = True,
) -> dict[str, DataFrame]:
    """Read source tables from a relational database over JDBC.

    ``partitioning`` maps a table to ``(column, lower, upper, partitions)`` so a
    large table is read by many tasks in parallel ranges of a numeric key
    instead of through one connection. Where a few keys hold many rows, give
    ``predicates`` instead: one condition per task, as ``ranges.scan_ranges``
    finds them. Numeric columns the database reports as
    ``decimal(p,0)`` are cast to the declared ``bigint``; everything else must
    already match the declared schema.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetchsize))
    tables = {}
    for name in names:
        if predicates and name in predicates:
            tables[name] = declared_columns(spark.read.jdbc(url, name, predicates=predicates[name], properties=props), name, validate)
            continue
        reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
        for key, value in props.items():
            reader = reader.option(key, value)
        if partitioning and name in partitioning:
            column, lower, upper, parts = partitioning[name]
            reader = (
                reader.option("partitionColumn", column)
                .option("lowerBound", str(lower))
                .option("upperBound", str(upper))
                .option("numPartitions", str(parts))
            )
        tables[name] = declared_columns(reader.load(), name, validate)
    return tables


def declared_columns(df: DataFrame, table: str, validate: bool = True) -> DataFrame:
    """``df`` with the table's declared columns in their declared types, whatever the case of its names."""
    declared = source_schema(table)
    lowered = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in lowered]
    if missing and validate:
        raise SchemaMismatchError(table, [f"missing column {c}" for c in missing])
    stored = lambda f: F.col(lowered[f.name.lower()]) if f.name.lower() in lowered else F.lit(None)
    return df.select(*[stored(f).cast(f.dataType).alias(f.name) for f in declared.fields])


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
