"""File formats configured to round-trip arbitrary strings and nulls without loss."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstar.schemas import Schema, schema_to_ddl


@dataclass(frozen=True)
class Format:
    """A Spark data source with matching read and write options."""

    name: str
    write_options: Mapping[str, object] = field(default_factory=dict)
    read_options: Mapping[str, object] = field(default_factory=dict)
    header_prefix: str = ""

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write a DataFrame to ``path``, which must not already exist."""
        if self.header_prefix:
            df = df.withColumnRenamed(df.columns[0], self.header_prefix + df.columns[0])
        df.write.format(self.name).options(**self.write_options).partitionBy(
            *partition_by
        ).save(path)

    def read(
        self, spark: SparkSession, path: str | list[str], schema: Schema
    ) -> DataFrame:
        return (
            spark.read.format(self.name)
            .options(**self.read_options)
            .schema(schema_to_ddl(schema))
            .load(path)
        )


_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would drop NUL characters from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **_TIMESTAMP_OPTIONS,
}

PARQUET = Format("parquet")
# Smaller pages improve page skipping for lookups on sorted data.
SEARCHABLE_PARQUET = Format("parquet", {"parquet.page.row.count.limit": 2000})
JSON = Format(
    "json",
    {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
    {"mode": "FAILFAST", **_TIMESTAMP_OPTIONS},
)

# Multiline CSV files are not splittable, so records per file are capped. Nulls are written as empty
# fields and empty strings as "". The reader distinguishes them only if nullValue is set to
# something else, here a Unicode noncharacter. The byte order mark makes spreadsheet
# programs read the files as UTF-8.
CSV = Format(
    "csv",
    {**_CSV_DIALECT, "lineSep": "\n", "maxRecordsPerFile": 1_000_000},
    {
        **_CSV_DIALECT,
        "multiLine": True,
        "nullValue": chr(0xFFFF),
        "enforceSchema": False,
        "mode": "FAILFAST",
    },
    header_prefix="\N{BYTE ORDER MARK}",
)

FORMATS = {file_format.name: file_format for file_format in (PARQUET, JSON, CSV)}
