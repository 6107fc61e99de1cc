"""Read WARC archives in parallel splits, ignoring records embedded in other records' payloads.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so each task only reports
candidate offsets and the offsets of their successors. The real records are those reachable from the start of the
file. Pointer jumping finds that chain in O(log n) steps for a file with n splits.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.errors import TillstarError
from tillstar.llm.warc_records import open_range, split_block
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize_to_parquet

SPLIT_BYTES = 8 * 2**20

_LOCATION_FIELDS = {"path": pa.string(), "offset": pa.int64()}
_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_LINK_SCHEMA = pa.schema(
    {**_LOCATION_FIELDS, "successor": pa.int64(), "exit": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        **_LOCATION_FIELDS,
        "headers": _HEADERS_TYPE,
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)


class DamagedArchiveError(TillstarError):
    """Raised when the record chain ends before the end of the file."""


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    allow_damaged: bool = False,
) -> DataFrame:
    """Read WARC archives into one row per record: ``path``, ``offset``, ``headers``, ``http_headers``, ``payload``.

    Files may be uncompressed or gzipped per record, on any file system that both Spark and Arrow support. Header
    names are lowercased. Empty files have no records. A broken record chain raises ``DamagedArchiveError`` unless
    ``allow_damaged`` is set, in which case the records before the break are returned. Payloads are not shuffled.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = files.agg(F.sum(n_splits), F.max(n_splits)).first()
    n_partitions = min(total_splits or 1, get_shuffle_partitions(spark))
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.select("path", starts.alias("start")).repartition(n_partitions)
    runs = _reachable_runs(
        materialize_to_parquet(_candidate_links(splits, split_bytes)), max_splits or 1
    )
    if not allow_damaged:
        _validate_complete_archives(files, runs)
    return runs.repartition(n_partitions).mapInArrow(
        _read_run_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def _candidate_links(splits: DataFrame, split_bytes: int) -> DataFrame:
    """Return each candidate's ``offset``, ``successor`` and ``exit`` (where its chain leaves the split or breaks)."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in _iter_tuples(batches):
            with open_range(path, start, start + split_bytes) as archive:
                successors = dict(archive.candidates())
            exits = dict(successors)
            for offset, successor in reversed(successors.items()):
                exits[offset] = exits.get(successor, successor)
            yield pa.record_batch(
                [
                    [path] * len(exits),
                    [*exits],
                    [*successors.values()],
                    [*exits.values()],
                ],
                _LINK_SCHEMA,
            )

    return splits.mapInArrow(scan_splits, from_arrow_schema(_LINK_SCHEMA))


def _reachable_runs(links: DataFrame, max_splits: int) -> DataFrame:
    """Return the entry ``offset`` and ``exit`` of each split reachable from the start of its file.

    After ``k`` rounds of pointer jumping, every pointer spans ``2 ** k`` splits, and all entries fewer than that many
    hops from the start are marked as reached.
    """
    is_file_start = F.col("offset") == 0
    targets = links.select(
        "path", F.explode(F.array(F.lit(0).cast("long"), "exit")).alias("offset")
    ).distinct()
    entries = links.join(targets, ["path", "offset"], "semi")
    entries = materialize_to_parquet(
        entries.select(
            "path",
            "offset",
            "exit",
            F.col("exit").alias("jump"),
            is_file_start.alias("reached"),
        )
    )
    for _ in range((max_splits - 1).bit_length()):
        reached_targets = entries.where("reached AND jump IS NOT NULL").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps = entries.selectExpr("path", "offset AS jump", "jump AS onward")
        joined = entries.join(reached_targets, ["path", "offset"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        entries = materialize_to_parquet(
            joined.selectExpr(
                "path",
                "offset",
                "exit",
                "onward AS jump",
                "reached OR landed IS NOT NULL AS reached",
            )
        )
    return entries.where("reached").select("path", "offset", "exit")


def _validate_complete_archives(files: DataFrame, runs: DataFrame) -> None:
    chain_ends = files.join(
        runs.groupBy("path").agg(F.max("exit").alias("end")), "path", "left"
    ).fillna({"end": 0})
    if (
        damaged_file := chain_ends.where("end < length")
        .agg(F.min(F.struct("path", "end", "length")))
        .first()[0]
    ):
        raise DamagedArchiveError(
            f"{damaged_file.path} has no whole record at byte {damaged_file.end} of {damaged_file.length}."
        )


def _read_run_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, offset, end in _iter_tuples(batches):
        rows = []
        with open_range(path, offset, end) as archive:
            while offset < end:
                headers, block, successor = archive.record(offset)
                rows.append((path, offset, headers, *split_block(headers, block)))
                offset = successor
        yield pa.record_batch([list(column) for column in zip(*rows)], _RECORD_SCHEMA)


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())
