"""Versioned storage for job outputs, with atomic commits.

Spark writes each run's files to new folders, and the run commits by adding a small numbered manifest
that lists them. Readers use the latest manifest, so failed jobs leave no visible changes and
reruns never affect active readers. Stored files are never overwritten or deleted.
"""

import json
import time
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from posixpath import dirname
from typing import Any, TypedDict
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.errors import ConcurrentWriteError, MissingInputError
from tillstar.functions.dates import month_key
from tillstar.schemas import Schema
from tillstar.session import run_concurrently
from tillstar.sources.files import Files, join
from tillstar.sources.formats import FORMATS, PARQUET, Format
from tillstar.sources.scratch import new_run_dir

MONTH_KEY = "month_key"
_RUN_PREFIX = "run-"


class StoredTable(TypedDict):
    """A manifest entry. ``folders`` (the data) and ``location`` (the latest write) are relative to the store root."""

    format: str
    schema: Schema
    location: str
    folders: list[str]


@dataclass
class Version:
    """A consistent snapshot of a store: its tables and the job metadata in ``notes``."""

    spark: SparkSession
    root: str
    number: int = 0
    published_at: float = 0.0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str, months: Collection[int] | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally pruning a month-partitioned table to ``months``."""
        folders = [
            folder
            for folder in self.folders(name)
            if months is None or parse_partition_month(folder) in months
        ]
        return self.read_folders(name, folders)

    def read_folders(self, name: str, folders: list[str]) -> DataFrame:
        """Read only the given ``folders`` of a table."""
        table = self._table(name)
        try:
            return FORMATS[table["format"]].read(self.spark, folders, table["schema"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise MissingInputError(
                f"Files of {name} are gone from {self.root}; run its job again."
            ) from error

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, or an empty list if the table doesn't exist."""
        return (
            [join(self.root, folder) for folder in self.tables[name]["folders"]]
            if name in self
            else []
        )

    def location(self, name: str) -> str:
        """Return the latest write's path, for external readers of a table that was produced by a single write."""
        return join(self.root, self._table(name)["location"])

    def _table(self, name: str) -> StoredTable:
        if name not in self:
            raise MissingInputError(
                f"No complete table {name} is stored at {self.root}; run the job that writes it."
            )
        return self.tables[name]


@dataclass
class DraftVersion(Version):
    """An uncommitted version, visible only to its writer.

    ``monthly_by`` names the date or timestamp column used to partition a table by month.
    """

    run: str = field(
        default_factory=lambda: f"{_RUN_PREFIX}{time.strftime('%Y%m%dT%H%M%S')}-{uuid4().hex[:8]}"
    )

    def write(
        self,
        name: str,
        rows: DataFrame,
        file_format: Format = PARQUET,
        monthly_by: str | None = None,
        sorted_by: Sequence[Column | str] = (),
        sort_tasks: int | None = None,
    ) -> None:
        """Replace the table's contents with ``rows``.

        ``sorted_by`` sets the sort order, within each month if partitioned, and should end in a high-cardinality key.
        ``sort_tasks`` sets the sort parallelism. By default Spark sizes tasks by compressed bytes, not row count.
        """
        location = join(self.run, f"{name}-{uuid4().hex[:8]}")
        path = join(self.root, location)
        if monthly_by:
            # Both sorting and rebalancing coalesce small months into few files and split large ones across tasks.
            with_month_df = rows.selectExpr(
                "*", f"{month_key(monthly_by)} AS {MONTH_KEY}"
            )
            sort_keys = [MONTH_KEY, *sorted_by]
            output_df = (
                _sorted(with_month_df, sort_keys, sort_tasks)
                if sorted_by
                else with_month_df.hint("rebalance", MONTH_KEY)
            )
            file_format.write(output_df, path, [MONTH_KEY])
            folders = [
                join(location, f)
                for f in Files(self.spark, path).names(path)
                if f.startswith(MONTH_KEY)
            ]
        else:
            file_format.write(
                _sorted(rows, sorted_by, sort_tasks) if sorted_by else rows, path
            )
            folders = [location]
        self.tables[name] = StoredTable(
            format=file_format.name,
            schema=dict(rows.dtypes),
            location=location,
            folders=folders,
        )

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: Format = PARQUET
    ) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.write, name, rows, file_format)
                for name, rows in tables.items()
            ),
        )

    def append(
        self,
        name: str,
        rows: DataFrame,
        monthly_by: str | None = None,
        sorted_by: Sequence[Column | str] = (),
        replacing: Collection[int] = (),
        file_format: Format = PARQUET,
    ) -> None:
        """Append rows to a Parquet table, replacing the month partitions in ``replacing`` and keeping the rest."""
        existing_folders = self.tables[name]["folders"] if name in self else []
        self.write(name, rows, file_format, monthly_by, sorted_by)
        self.tables[name]["folders"][:0] = [
            folder
            for folder in existing_folders
            if parse_partition_month(folder) not in replacing
        ]

    def forget(self, name: str, folders: Collection[str]) -> None:
        """Remove ``folders`` from a table's manifest entry. The files are kept for readers of earlier versions."""
        table = self._table(name)
        table["folders"] = [
            folder
            for folder in table["folders"]
            if join(self.root, folder) not in folders
        ]

    def added(self, name: str) -> DataFrame:
        """Return the rows added by the latest write to a table."""
        return self.read_folders(
            name, [f for f in self.folders(name) if f.startswith(self.location(name))]
        )


class Store:
    """A folder containing one job's versioned tables. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Files(spark, str(path))
        self.path = self._files.absolute(str(path))
        self._manifests = join(self.path, "_manifests")

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        return self.version(self._newest_number())

    def version(self, number: int) -> Version:
        """Load a published version by number."""
        manifest = (
            json.loads(self._files.read_text(self._manifest(number))) if number else {}
        )
        return Version(self.spark, self.path, **manifest)

    @contextmanager
    def update(self) -> Iterator[DraftVersion]:
        """Yield a draft based on the current version and publish it only if the block succeeds."""
        base = self.current()
        draft = DraftVersion(
            self.spark, self.path, base.number + 1, tables=base.tables, notes=base.notes
        )
        yield draft
        self._publish(draft)

    @contextmanager
    def rebuild(self, keeping: Collection[str] = ()) -> Iterator[DraftVersion]:
        """Like ``update``, but start with empty ``notes`` and only the tables listed in ``keeping``."""
        with self.update() as draft:
            draft.tables = {
                name: table for name, table in draft.tables.items() if name in keeping
            }
            draft.notes.clear()
            yield draft

    def unused_folders(self) -> list[str]:
        """Return the topmost run, table and month folders that the current version doesn't reference.

        They can be expired once no job or reader is running.
        """
        version = self.current()
        referenced = {
            folder for name in version.tables for folder in version.folders(name)
        }
        ancestors = {dirname(folder) for folder in referenced} | set(
            map(version.location, version.tables)
        )
        ancestors |= set(map(dirname, ancestors))

        def find_unreferenced(folder: str) -> Iterator[str]:
            if folder in ancestors - referenced:
                for name in self._files.names(folder):
                    if not name.startswith(("_", ".")):
                        yield from find_unreferenced(join(folder, name))
            elif folder not in referenced:
                yield folder

        run_folders = (
            join(self.path, name)
            for name in self._files.names(self.path)
            if name.startswith(_RUN_PREFIX)
        )
        return [
            folder
            for run_folder in run_folders
            for folder in find_unreferenced(run_folder)
        ]

    def _manifest(self, number: int) -> str:
        return join(self._manifests, f"{number:010d}.json")

    def _newest_number(self) -> int:
        """Find the latest version number by exponential search, which relies on gapless manifest numbering."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._manifest(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _publish(self, draft: DraftVersion) -> None:
        draft.published_at = time.time()
        manifest = dict(
            number=draft.number,
            published_at=draft.published_at,
            tables=draft.tables,
            notes=draft.notes,
        )
        pending_path = join(self._manifests, f"{draft.run}.pending")
        self._files.create_text(pending_path, json.dumps(manifest, indent=1))
        if not self._files.rename_if_free(pending_path, self._manifest(draft.number)):
            raise ConcurrentWriteError(
                f"Another job wrote to {self.path} meanwhile; run this one again."
            )


class Workspace:
    """The root folder for job stores: ``output_dir`` if given, otherwise a new scratch subdirectory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = str(output_dir) if output_dir else new_run_dir(spark)

    def store(self, name: str) -> Store:
        return Store(self.spark, join(self.path, name))

    def stores(self) -> list[Store]:
        """List the workspace's stores, including those with no published version yet."""
        return [
            self.store(name) for name in Files(self.spark, self.path).names(self.path)
        ]


def months_of(rows: DataFrame, time_column: str) -> set[int]:
    """Return the distinct months in ``time_column`` as ``yyyyMM``. Low cardinality makes them safe to collect."""
    return {
        month
        for (month,) in rows.selectExpr(month_key(time_column)).distinct().collect()
    }


def parse_partition_month(folder: str) -> int | None:
    """Parse the month from a partition path, or return None if the table isn't partitioned by month."""
    month = folder.rpartition(f"/{MONTH_KEY}=")[2]
    return int(month) if month.isdigit() else None


def _sorted(
    rows: DataFrame, sort_keys: Sequence[Column | str], num_partitions: int | None
) -> DataFrame:
    return (
        rows.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        if num_partitions
        else rows.orderBy(*sort_keys)
    )
