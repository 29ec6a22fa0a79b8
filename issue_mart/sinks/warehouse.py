"""A file-based warehouse of datasets whose tables are replaced by whole loads.

Layout under the warehouse root (any Hadoop-compatible path):

- ``_datasets/``: one row per dataset, appended the first time it is used.
- ``_loads/<load_id>/<attempt>/<table>/dataset=<name>/``: the rows of one
  table of one load. Every run of a load writes a fresh attempt folder, so
  writing never touches what readers currently see, and nothing is ever
  overwritten or deleted.
- ``_ledger/``: append-only; one row per table of each completed load, with
  its row count, schema and location. A load is published by appending its
  ledger rows in one file, after all its tables are written.

Readers resolve a table through the ledger to the latest completed load, so
they see either the previous load or the new one, never a partial write, and a
load that fails part-way leaves the previous one in place. A load replaces its
whole dataset: tables that only an earlier load had are gone. Rerunning a load
id writes a new attempt, which the ledger then names; datasets that already
have the load are not written or recorded again.

Columns keep their type from load to load. Values of another type that do not
fit go to a sibling column, see ``operators.typing.keep_types``.

With ``catalog=True`` every dataset is a database of Spark's catalog, and each
of its tables a view that shows the latest completed load.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from issue_mart.operators.typing import changed_types, keep_types

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("project_code", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("attempt", T.StringType()),
    ]
)
DATASET_SCHEMA = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("created_at", T.TimestampType())])
DATASET_COLUMN = "dataset"
COMPLETED = "completed"
#: Row ids are hexadecimal text, half of which this codec saves; Spark's standard one saves nothing there.
COMPRESSION = "zstd"


def quoted(*names: str) -> str:
    """A name of one or more parts as an SQL identifier."""
    return ".".join("`" + n.replace("`", "``") + "`" for n in names)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, catalog: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog = catalog

    # -- locations --------------------------------------------------------

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    @property
    def datasets_path(self) -> str:
        return f"{self.root}/_datasets"

    def load_path(self, load_id: str, attempt: str, table: str) -> str:
        return f"{self.root}/_loads/{load_id}/{attempt}/{table}"

    def exists(self, path: str) -> bool:
        """Whether ``path`` exists, asked of the path's own Hadoop file system."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def _read_or_empty(self, path: str, schema: T.StructType) -> DataFrame:
        if not self.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- datasets ---------------------------------------------------------

    def datasets(self) -> DataFrame:
        return self._read_or_empty(self.datasets_path, DATASET_SCHEMA)

    def create_datasets(self, names: Sequence[str]) -> None:
        """Register datasets that do not exist yet; existing ones are left alone."""
        wanted = sorted(set(names))
        known = {r[DATASET_COLUMN] for r in self.datasets().where(F.col(DATASET_COLUMN).isin(wanted)).select(DATASET_COLUMN).distinct().collect()}
        new = [n for n in wanted if n not in known]
        if new:
            rows = self.spark.createDataFrame([(n,) for n in new], "dataset string")
            rows.select(DATASET_COLUMN, F.current_timestamp().alias("created_at")).coalesce(1).write.mode("append").parquet(self.datasets_path)

    # -- ledger -----------------------------------------------------------

    def ledger(self) -> DataFrame:
        return self._read_or_empty(self.ledger_path, LEDGER_SCHEMA)

    def ledger_rows(self, load_id: str, datasets: Sequence[str]) -> DataFrame:
        """The ledger's rows of one load into these datasets; other datasets may use the same load id."""
        return self.ledger().where((F.col("load_id") == F.lit(load_id)) & F.col(DATASET_COLUMN).isin(list(datasets)))

    def recorded(self, load_id: str, datasets: Sequence[str]) -> set[str]:
        """Those of the datasets into which the load is already published."""
        done = self.ledger_rows(load_id, datasets).where(F.col("status") == COMPLETED)
        return {r[DATASET_COLUMN] for r in done.select(DATASET_COLUMN).distinct().collect()}

    def published_entries(self, datasets: Sequence[str] | None = None, load_id: str | None = None) -> dict:
        """The ledger entries of each dataset's latest completed load, or of ``load_id``, by (dataset, table).

        A small metadata read.
        """
        ledger = self.ledger().where(F.col("status") == COMPLETED)
        if datasets is not None:
            ledger = ledger.where(F.col(DATASET_COLUMN).isin(list(datasets)))
        if load_id is not None:
            ledger = ledger.where(F.col("load_id") == load_id)
        latest = ledger.groupBy(DATASET_COLUMN).agg(F.max_by("attempt", F.struct("loaded_at", "load_id", "attempt")).alias("attempt"))
        return {(r[DATASET_COLUMN], r["table_name"]): r for r in ledger.join(latest, [DATASET_COLUMN, "attempt"]).collect()}

    # -- reading ----------------------------------------------------------

    def read_table(self, dataset: str, table: str, load_id: str | None = None) -> DataFrame:
        """The table as of the latest completed load of ``dataset``, or as of ``load_id``."""
        entry = self.published_entries([dataset], load_id).get((dataset, table))
        if entry is None:
            raise LookupError(f"no completed load of {dataset}.{table}")
        return self._read_entry(entry)

    def tables_of(self, dataset: str) -> dict[str, DataFrame]:
        """All tables of the latest completed load of ``dataset``."""
        return {table: self._read_entry(entry) for (_, table), entry in self.published_entries([dataset]).items()}

    def _files(self, entry) -> str:
        return f"{self.load_path(entry['load_id'], entry['attempt'], entry['table_name'])}/{DATASET_COLUMN}={entry[DATASET_COLUMN]}"

    def _read_entry(self, entry) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(entry["schema_json"]))
        if entry["row_count"] == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._files(entry))

    # -- catalog names ----------------------------------------------------

    def switch_names(self, datasets: Iterable[str]) -> None:
        """Let ``dataset.table`` show each dataset's latest completed load, in any SQL of this catalog.

        Every view is replaced in one step, after the whole load is published;
        names of tables that the load does not have are dropped.
        """
        for dataset in datasets:
            entries = self.published_entries([dataset])
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(dataset)} LOCATION '{self.root}/_names/{dataset}'")
            for (_, table), entry in entries.items():
                self.spark.sql(f"CREATE OR REPLACE VIEW {quoted(dataset, table)} AS {self._select(entry)}")
            for row in self.spark.sql(f"SHOW VIEWS IN {quoted(dataset)}").where("NOT isTemporary").collect():
                if (dataset, row["viewName"]) not in entries:
                    self.spark.sql(f"DROP VIEW {quoted(dataset, row['viewName'])}")

    def _select(self, entry) -> str:
        """A statement that reads a published table; columns that its files lack are NULL."""
        schema = T.StructType.fromJson(json.loads(entry["schema_json"]))
        stored = set() if entry["row_count"] == 0 else set(self.spark.read.parquet(self._files(entry)).columns)
        columns = [quoted(f.name) if f.name in stored else f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}" for f in schema.fields]
        return f"SELECT {', '.join(columns)} FROM " + (f"parquet.{quoted(self._files(entry))}" if stored else "(SELECT 1) WHERE false")

    # -- writing ----------------------------------------------------------

    def _written_counts(self, load_id: str, attempt: str, tables: list[str], datasets: list[str]) -> DataFrame:
        """Rows per dataset and table of a written load, zero where a dataset got none.

        Counting needs no column of the files, so Spark answers it from the
        Parquet footers.
        """
        grid = self.spark.createDataFrame([(d, t) for d in datasets for t in tables], "dataset string, table_name string")
        written = self.spark.createDataFrame([], "dataset string, table_name string, row_count bigint")
        for t in tables:
            path = self.load_path(load_id, attempt, t)
            if self.exists(path):
                # The partition folders name the datasets; a schema without columns reads nothing else.
                rows = self.spark.read.schema(f"{DATASET_COLUMN} string").parquet(path)
                written = written.unionByName(rows.groupBy(DATASET_COLUMN).agg(F.count(F.lit(1)).alias("row_count")).withColumn("table_name", F.lit(t)))
        return grid.join(written, [DATASET_COLUMN, "table_name"], "left").select(
            DATASET_COLUMN, "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
        )

    def write_load(
        self,
        tables: Mapping[str, DataFrame],
        load_id: str,
        datasets: Mapping[str, str],
        dataset_column: str | None = None,
    ) -> DataFrame:
        """Stage every table of one load, then publish the load through the ledger.

        ``datasets`` maps a dataset name to its project code. With one dataset
        the tables are written as they are; with ``dataset_column`` each row
        names its dataset and one write per table fills every dataset. Datasets
        that already have this load are left out. Columns of the dataset's
        previous load that are gone stay as NULL, and changed types are kept.
        Row counts are observed during the writes themselves, or read from the
        written files for loads into many datasets.
        Returns the ledger rows of this load.
        """
        done = self.recorded(load_id, list(datasets))
        missing = {d: code for d, code in datasets.items() if d not in done}
        if missing:
            self._write_missing(tables, load_id, missing, dataset_column, partial=bool(done))
        if self.catalog:
            self.switch_names(datasets)
        return self.ledger_rows(load_id, list(datasets))

    def _write_missing(self, tables: Mapping[str, DataFrame], load_id: str, datasets: Mapping[str, str], dataset_column: str | None, partial: bool) -> None:
        self.create_datasets(list(datasets))
        single = None if dataset_column else next(iter(datasets))
        previous = {key: T.StructType.fromJson(json.loads(e["schema_json"])) for key, e in self.published_entries(list(datasets)).items()}
        # Every run writes into its own attempt folder: nothing written
        # before is overwritten, and only the attempt the ledger names is read.
        attempt = "a" + uuid.uuid4().hex
        observed: dict[str, Observation] = {}
        schemas: list[tuple[str, str, str]] = []
        writes = []
        for table, df in tables.items():
            path = self.load_path(load_id, attempt, table)
            if single is not None:
                df = keep_types(df, changed_types(df.schema, previous.get((single, table))))
                schemas.append((single, table, _extended(df.schema, previous.get((single, table))).json()))
                observed[table] = obs = Observation(f"rows_{table}")
                # One dataset: write its partition folder directly.
                writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
                writes.append((writer, f"{path}/{DATASET_COLUMN}={single}"))
                continue
            df = df.withColumnRenamed(dataset_column, DATASET_COLUMN)
            # Datasets whose columns had other types are written apart; nearly always there is one group.
            groups: dict[tuple, list[str]] = {}
            for d in datasets:
                groups.setdefault(tuple(sorted(changed_types(df.schema, previous.get((d, table))).items())), []).append(d)
            for changes, members in groups.items():
                part = df.where(F.col(DATASET_COLUMN).isin(members)) if partial or len(groups) > 1 else df
                part = keep_types(part, dict(changes))
                own = T.StructType([f for f in part.schema.fields if f.name != DATASET_COLUMN])
                schemas += [(d, table, _extended(own, previous.get((d, table))).json()) for d in members]
                writes.append((part.write.mode("append").partitionBy(DATASET_COLUMN), path))
        # The tables are independent: write them as concurrent Spark jobs. Writes into one folder follow each other.
        by_path: dict[str, list] = {}
        for writer, path in writes:
            by_path.setdefault(path, []).append(writer)
        with ThreadPoolExecutor(max_workers=len(by_path)) as pool:
            for done in [pool.submit(lambda p=path, ws=writers: [w.parquet(p, compression=COMPRESSION) for w in ws]) for path, writers in by_path.items()]:
                done.result()
        if single is not None:
            rows = [(single, t, int(obs.get["rows"])) for t, obs in observed.items()]
            counted = self.spark.createDataFrame(rows, "dataset string, table_name string, row_count bigint")
        else:
            counted = self._written_counts(load_id, attempt, list(tables), list(datasets))
        codes = self.spark.createDataFrame(list(datasets.items()), "dataset string, project_code string")
        schema_rows = self.spark.createDataFrame(schemas, "dataset string, table_name string, schema_json string")
        entries = (
            counted.join(codes, DATASET_COLUMN, "left")
            .join(schema_rows, [DATASET_COLUMN, "table_name"], "left")
            .select(
                DATASET_COLUMN,
                F.lit(load_id).alias("load_id"),
                "project_code",
                "table_name",
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(COMPLETED).alias("status"),
                F.current_timestamp().alias("loaded_at"),
                "schema_json",
                F.lit(attempt).alias("attempt"),
            )
        )
        entries.coalesce(1).write.mode("append").parquet(self.ledger_path)


def _extended(schema: T.StructType, previous: T.StructType | None) -> T.StructType:
    """``schema`` with the columns that only the previous load had behind its own; readers see them as NULL."""
    gone = [f for f in (previous.fields if previous else []) if f.name not in schema.names]
    return T.StructType([*schema.fields, *gone])
