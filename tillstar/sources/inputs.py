"""Batch and streaming readers that load the input tables with their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import MissingInputError
from tillstar.schemas import INPUT_TABLES, Schema, schema_to_ddl
from tillstar.sources.files import Files, join
from tillstar.sources.store import Workspace

DEFAULT_BATCH_BYTES = 64 * 2**30

# By default Spark silently skips files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "365000d"

# Input table name -> (store name, table name) in a workspace.
_WORKSPACE_TABLES = {
    "raw_sales": ("snapshot", "raw_sales"),
    "wh_sales": ("warehouse", "fact_sales"),
    "wh_customers": ("warehouse", "dim_customer"),
    "wh_products": ("warehouse", "dim_product"),
    "wh_countries": ("warehouse", "dim_country"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder of files.

    If that path is missing and ``data_dir`` is a workspace, fall back to its snapshot or warehouse store.
    """
    if name in _WORKSPACE_TABLES and not Files(spark, str(data_dir)).exists(
        join(data_dir, f"{name}.parquet")
    ):
        store_name, table_name = _WORKSPACE_TABLES[name]
        if table_name in (
            version := Workspace(spark, data_dir).store(store_name).current()
        ):
            return version.read(table_name).select(*INPUT_TABLES[name])
    return spark.read.schema(schema_to_ddl(INPUT_TABLES[name])).parquet(
        _table_path(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables with ``read_table``."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream."""
    return stream_files(spark, _table_path(spark, data_dir, name), INPUT_TABLES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: Schema,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they arrive, reading about ``batch_bytes`` per micro-batch."""
    if Files(spark, path).is_file(path):
        # The file source only accepts folders and globs, so convert a single file path to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(schema_to_ddl(schema)).parquet(path)


def _table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = join(data_dir, f"{name}.parquet")
    if not Files(spark, path).exists(path):
        raise MissingInputError(
            f"The input table {name} is missing: nothing is stored at {path}."
        )
    return path
