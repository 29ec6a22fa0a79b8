"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from issue_mart.session import require_checkpoint_dir


#: Texts that are worked on together make up about this many bytes.
PORTION_BYTES = 1 << 20
#: Spark hands texts to Python in batches of at most this many rows.
BATCH_ROWS = 1000


def portions(rows: pa.RecordBatch, text: int | str = 1, limit: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with texts of about ``limit`` bytes each, so that what is derived from them stays small."""
    size = np.cumsum(pc.fill_null(pc.binary_length(rows.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(size // limit)) + 1).tolist(), rows.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if b > a:
            yield rows.slice(a, b - a)


def bound_batches(spark: SparkSession) -> None:
    """Let the session hand rows to Python in small batches from now on; a lower limit of its own stays.

    Spark's standard batch of 10,000 texts lies whole in the executor and in
    its Python worker at once, for each task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def fresh_folder(spark, purpose: str) -> str:
    """A new folder name below the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/corpus/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, never a
    recomputation whose rows might come out in another order.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
