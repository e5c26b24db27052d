"""Reading the corpus tables, bounded Arrow batches and small helpers the operators share."""

from __future__ import annotations

import contextlib
import posixpath
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from relaylens.operators.sequence import stored
from relaylens.session import remove_own_folder
from relaylens.sources.raw import table_path

# Texts differ in length by orders of magnitude, so batches are bounded by bytes, not rows.
BATCH_BYTES = 8 << 20
BATCH_ROWS = 4096


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """``columns`` of one table; every other column is left unread."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


@contextlib.contextmanager
def _settings(spark: SparkSession, **values: str) -> Iterator[None]:
    names = {k.replace("__", "."): v for k, v in values.items()}
    before = {k: spark.conf.get(k, None) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def bounded_batches(spark: SparkSession) -> None:
    """Limits what one Arrow batch of a Python stage holds, also for results that are run later."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def step(df: DataFrame, name: str) -> DataFrame:
    """One finished step: ``df`` written to the shared work folder and read back.

    The shuffle files of the step go as soon as it is written, so the disk holds
    those of one step at a time.
    """
    with _settings(
        df.sparkSession, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true",
        spark__sql__parquet__compression__codec="zstd",
    ):
        return stored(df, name)


def forget(finished: DataFrame) -> None:
    """Removes the table that ``step`` wrote for ``finished``, once every later step has read it; any other table stays."""
    for folder in {posixpath.dirname(unquote(f)) for f in finished.inputFiles()}:
        remove_own_folder(finished.sparkSession, folder)
