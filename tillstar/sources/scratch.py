"""Materialize intermediate results in a shared scratch directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.errors import TillstarError
from tillstar.sources.files import Files, join

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Dictionary encoding and statistics double the write cost, which isn't worth it for files read only a few times.
_FAST_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise TillstarError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the scratch directory for one run's output."""
    return join(get_scratch_dir(spark), "tillstar", f"output-{uuid4().hex}")


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the scratch directory, preserving its partitioning and ordering."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(frame.sparkSession))
    return frame.checkpoint()


def materialize_to_parquet(
    frame: DataFrame, folder: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using a new scratch subdirectory by default.

    Unlike a checkpoint, this gives Spark accurate size statistics and enables column pruning on later reads.
    """
    path = join(folder or new_run_dir(frame.sparkSession), "rows")
    frame.write.options(**_FAST_WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def staged(frame: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Stage a DataFrame with ``materialize_to_parquet`` and delete the files on exit."""
    spark = frame.sparkSession
    staging_root = join(get_scratch_dir(spark), "tillstar")
    with Files(spark, staging_root).temporary_folder(staging_root) as folder:
        yield materialize_to_parquet(frame, folder, partition_by)
