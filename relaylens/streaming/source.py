"""The raw log as a stream of appended Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaylens.schemas import RAW_SCHEMA
from relaylens.session import is_folder
from relaylens.sources.raw import RAW_TABLE, table_path


def read_raw_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Deliveries ``payload, received_at, ingestion_date`` from files in ``folder``
    whose names match ``pattern``, in arrival order of the files.

    The schema is declared, never inferred.  Each file is read once; which files
    were read is kept in the query's checkpoint, so a restart resumes after them.
    """
    reader = spark.readStream.schema(RAW_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, tables_dir: str, table: str = RAW_TABLE) -> DataFrame:
    """The deliveries of one log table as a stream, whether the table is one file or a folder of them."""
    path = table_path(tables_dir, table)
    if is_folder(spark, path):
        return read_raw_stream(spark, path)
    return read_raw_stream(spark, tables_dir, f"{table}.parquet")
