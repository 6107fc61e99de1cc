"""Register the warehouse as a catalog database of external tables and mart views."""

import hashlib
import re
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame

from tillstar.errors import MissingInputError, TillstarError
from tillstar.operators.reshape import row_counts, target_partition_count
from tillstar.schemas import (
    STAGING_SCHEMA,
    STAR_TABLES,
    conform_to_schema,
    schema_to_ddl,
)
from tillstar.sources.store import MONTH_KEY, DraftVersion, Store, Version
from tillstar.warehouse.marts import VIEWS
from tillstar.warehouse.star import Star

TABLES = {"staging": STAGING_SCHEMA, **STAR_TABLES}
FACT = "fact_sales"

# Sorting co-locates each invoice's lines again after the cleaning shuffle, so downstream order counts
# can partially aggregate them before shuffling.
FACT_LAYOUT = {
    "monthly_by": "invoice_ts",
    "sorted_by": ("invoice_ts", "invoice_no", "sales_key"),
}

# Partition locations are recorded in table properties, because the catalog only returns them one partition at a time.
_FOLDER_PROPERTY = "tillstar."


def write_table(
    draft: DraftVersion, name: str, rows: DataFrame, fact_rows: int = 0
) -> None:
    """Write a warehouse table with its declared schema. ``fact_rows`` determines how many tasks sort the fact table."""
    layout = (
        FACT_LAYOUT
        | {"sort_tasks": target_partition_count(rows.sparkSession, fact_rows)}
        if name == FACT
        else {}
    )
    draft.write(name, conform_to_schema(rows, TABLES[name]), **layout)


class Warehouse:
    """A store of warehouse tables and the catalog database that exposes them.

    The files are the source of truth and the catalog only references them, so ``register`` can rebuild the
    database at any time. The default database name is derived from a hash of the store's path.
    """

    def __init__(self, store: Store, database: str | None = None):
        self.store = store
        self.spark = store.spark
        self.database = (
            database
            or f"tillstar_{hashlib.sha256(store.path.encode()).hexdigest()[:12]}"
        )
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(
                f"A database name takes letters, digits and underscores only, not {self.database!r}."
            )

    def table(self, name: str) -> DataFrame:
        """Return a registered table or view."""
        return self.spark.table(self._qualified(name))

    def registered_tables(self) -> dict[str, DataFrame]:
        """Register and return the loaded tables by name. Filters on the fact table's ``month_key`` prune partitions."""
        version = self.store.current()
        if FACT not in version:
            raise MissingInputError(f"No warehouse is loaded at {self.store.path}.")
        self.register()
        return {name: self.table(name) for name in TABLES if name in version}

    def star(self) -> Star:
        """Read the star schema tables directly from the store's current files."""
        return Star.stored(self.store.current())

    def has_sales(self) -> bool:
        """Return whether the fact table has been loaded and has at least one row."""
        version = self.store.current()
        return FACT in version and not version.read(FACT).isEmpty()

    def register(self) -> None:
        """Point the catalog tables at the store's current files, and define the six views over them.

        Registered tables are never dropped or truncated. Dimensions are updated before the fact table so that new
        rows' foreign keys resolve, and only the changed fact partitions are updated.
        """
        version = self.store.current()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {{path}}",
            path=self.store.path,
        )
        for name in filter(version.__contains__, TABLES):
            if self.spark.catalog.tableExists(self._qualified(name)):
                self._repoint(name, version)
            else:
                self._create(name, version)
        qualified_names = {name: self._qualified(name) for name in TABLES}
        for name, query in VIEWS.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query.format(**qualified_names)}"
            )

    def view_count(self) -> int:
        return (
            self.spark.sql(f"SHOW VIEWS IN {self.database}")
            .filter("NOT isTemporary")
            .count()
        )

    def row_counts(self, *names: str) -> DataFrame:
        """Return ``object_name``, ``kind`` and ``row_count`` for the given registered tables and views."""
        counts = row_counts({name: self.table(name) for name in names}, "object_name")
        kind_expr = f"IF(object_name IN {tuple(VIEWS)}, 'view', 'table') AS kind"
        return counts.selectExpr("object_name", kind_expr, "row_count")

    def _create(self, name: str, version: Version) -> None:
        """Create an external table. The fact table uses a temporary name until all its partitions are registered."""
        table = self._qualified(f"{name}_{uuid4().hex[:8]}" if name == FACT else name)
        partition_clause = f"PARTITIONED BY ({MONTH_KEY} INT)" if name == FACT else ""
        ddl = f"CREATE TABLE {table} ({schema_to_ddl(TABLES[name])}) USING parquet {partition_clause} LOCATION {{path}}"
        self.spark.sql(ddl, path=version.location(name))
        if name == FACT:
            self._move_months(table, version, registered=set(), unchanged=set())
            self.spark.sql(f"ALTER TABLE {table} RENAME TO {self._qualified(name)}")

    def _repoint(self, name: str, version: Version) -> None:
        table = self._qualified(name)
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise TillstarError(
                f"{table} wasn't made by this job, and changing it could delete data."
            )
        self.spark.sql(
            f"ALTER TABLE {table} SET LOCATION {{path}}", path=version.location(name)
        )
        if name == FACT:
            registered_specs = {
                spec for (spec,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
            }
            properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
            registered_paths = {
                properties.get(_FOLDER_PROPERTY + spec) for spec in registered_specs
            }
            self._move_months(table, version, registered_specs, registered_paths)

    def _move_months(
        self, table: str, version: Version, registered: set[str], unchanged: set[str]
    ) -> None:
        """Sync monthly partitions to the catalog. Each has its own location, because a merge rewrites only some."""
        partition_paths = version.folders(FACT)
        changed_paths = {
            f"path{i}": path
            for i, path in enumerate(partition_paths)
            if path not in unchanged
        }
        specs = {field: basename(path) for field, path in changed_paths.items()}
        additions = [
            f"PARTITION ({spec}) LOCATION {{{field}}}"
            for field, spec in specs.items()
            if spec not in registered
        ]
        clauses = [f"ADD {' '.join(additions)}"] if additions else []
        clauses += [
            f"PARTITION ({spec}) SET LOCATION {{{field}}}"
            for field, spec in specs.items()
            if spec in registered
        ]
        clauses += [
            f"DROP PARTITION ({spec})"
            for spec in registered - set(map(basename, partition_paths))
        ]
        if properties := ", ".join(
            f"'{_FOLDER_PROPERTY}{spec}' = {{{field}}}" for field, spec in specs.items()
        ):
            clauses.append(f"SET TBLPROPERTIES ({properties})")
        for clause in clauses:
            self.spark.sql(f"ALTER TABLE {table} {clause}", **changed_paths)

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"
