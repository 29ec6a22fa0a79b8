"""What changed between two loads of an export, so that copies elsewhere can follow without a full transfer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issue_mart.operators.normalize import PARENT_ID, ROW_ID
from issue_mart.operators.row_changes import row_changes
from issue_mart.plans.documents import COLLECTIONS, SCALAR_COLUMNS
from issue_mart.plans.export import ROOT_TABLE, child_table
from issue_mart.sinks.warehouse import COMPRESSION, Warehouse


def load_tables(warehouse: Warehouse, dataset: str, load_id: str, root_table: str = ROOT_TABLE) -> dict[str, DataFrame]:
    """The data columns of a load's five tables; an issue with several root rows has its children once."""
    root = warehouse.read_table(dataset, root_table, load_id)
    one_parent = root.groupBy("id").agg(F.min(ROW_ID).alias(PARENT_ID)).select(PARENT_ID)
    out = {root_table: root.select(*SCALAR_COLUMNS)}
    for column, fields in COLLECTIONS.items():
        name = child_table(root_table, column)
        out[name] = warehouse.read_table(dataset, name, load_id).join(one_parent, PARENT_ID, "left_semi").select("id", *fields)
    return out


def write_load_changes(warehouse: Warehouse, dataset: str, before: str, after: str, target: str, root_table: str = ROOT_TABLE) -> DataFrame:
    """Write each table's removed and added rows to ``<target>/<table>``; returns their numbers per table and issue.

    Taking the removed rows from the first load and adding the added ones gives
    the second. Row ids, load ids and list positions are not compared.
    """
    old, new = (load_tables(warehouse, dataset, load, root_table) for load in (before, after))
    counts = []
    for table, rows in new.items():
        path = f"{target.rstrip('/')}/{table}"
        row_changes(old[table], rows, "id", rows.columns).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        sums = [F.count_if(F.col("change") == c).alias(c) for c in ("removed", "added")]
        counts.append(warehouse.spark.read.parquet(path).groupBy(F.col("id").alias("issue")).agg(*sums).select(F.lit(table).alias("table_name"), "issue", "removed", "added"))
    return reduce(DataFrame.unionByName, counts)
