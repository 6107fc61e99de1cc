"""Write and read the source workbook as CSV, with one folder per sheet and the original headers."""

import csv
import json
from collections.abc import Sequence
from dataclasses import replace
from io import StringIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import MissingInputError, TillstarError
from tillstar.functions import alias_exprs_once, alias_exprs, parsing
from tillstar.functions.text import recode, strip
from tillstar.operators.ordering import SortedRows
from tillstar.operators.reshape import union_by_name
from tillstar.schemas import LINE_COLUMNS, PRICE, quote_identifier
from tillstar.session import run_concurrently
from tillstar.sources.files import Files, join
from tillstar.sources.formats import CSV

# The source's column headers, in the order of ``LINE_COLUMNS``.
HEADERS = (
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
)

SHEET_PARTITION_COLUMN = "sheet"
# If an encoded sheet name is longer than this, its folder is named by a hash and the name goes in a sidecar file.
_MAX_DIR_NAME_LENGTH = 100
_SHEET_NAME_FILE = "_name.json"
_MAX_HEADER_BYTES = 2**16
# For row_number limits up to this threshold, Spark applies a window group limit in each task before the shuffle.
_SMALL_LIMIT_THRESHOLD = 1000
_TEXT_COLUMNS = ("invoice", "stock_code", "description", "country")
_NUMERIC_COLUMNS = ("quantity", "price", "customer_id")

# Sheets don't distinguish empty cells from missing ones, so both are read as null.
SHEET_CSV = replace(
    CSV,
    write_options={**CSV.write_options, "quoteAll": True},
    read_options={**CSV.read_options, "nullValue": ""},
    header_prefix="",
)


def land_sheets(sheet_rows: DataFrame, folder: str) -> None:
    """Write each sheet to ``<folder>/sheet=<name>/`` with the source headers."""
    land_cells(
        sheet_rows.select(*LINE_COLUMNS, "_source_sheet").toDF(
            *HEADERS, "_source_sheet"
        ),
        folder,
    )


def land_cells(df: DataFrame, folder: str) -> None:
    """Append rows to a landing folder, partitioned by ``_source_sheet``, with the other column names as headers.

    Sheet names are URL-encoded, with ``~`` in place of ``%``, so that they are always valid folder names.
    """
    spark = df.sparkSession
    encoded_name = F.replace(F.url_encode("_source_sheet"), F.lit("%"), F.lit("~"))
    is_too_long = F.length(encoded_name) > _MAX_DIR_NAME_LENGTH
    landing_df = df.withColumn(
        SHEET_PARTITION_COLUMN,
        F.when(is_too_long, F.sha2("_source_sheet", 256)).otherwise(encoded_name),
    )
    writer = (
        landing_df.drop("_source_sheet")
        .write.options(**SHEET_CSV.write_options)
        .partitionBy(SHEET_PARTITION_COLUMN)
    )
    long_names_df = (
        landing_df.select("_source_sheet")
        .distinct()
        .filter(is_too_long)
        .select(F.sha2("_source_sheet", 256), "*")
    )
    _, hashed_names = run_concurrently(
        spark, lambda: writer.csv(folder, mode="append"), long_names_df.collect
    )
    for digest, name in hashed_names:
        Files(spark, folder).create_text(
            join(folder, f"{SHEET_PARTITION_COLUMN}={digest}", _SHEET_NAME_FILE),
            json.dumps(name),
        )


def read_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Read all landed sheets as strings, mapping headers to column names and adding ``_source_sheet``.

    Headers are matched exactly, in any order. Missing columns are filled with nulls, and unknown headers become
    extra string columns. All files of a sheet must have the same headers.
    """
    fs = Files(spark, folder)
    if not fs.exists(folder):
        raise MissingInputError(f"No source sheets are landed at {folder}.")
    paths_by_headers: dict[tuple[str, ...], list[str]] = {}
    sheet_name = F.coalesce(
        F.try_url_decode(F.replace(SHEET_PARTITION_COLUMN, F.lit("~"), F.lit("%"))),
        SHEET_PARTITION_COLUMN,
        F.lit(""),
    )
    names_by_digest = {}
    for name in fs.names(folder):
        path = join(folder, name)
        file_names = (
            fs.names(path) if name.startswith(f"{SHEET_PARTITION_COLUMN}=") else []
        )
        if _SHEET_NAME_FILE in file_names:
            names_by_digest[name.partition("=")[2]] = json.loads(
                fs.read_text(join(path, _SHEET_NAME_FILE))
            )
        samples = (
            fs.read_text(join(path, file), _MAX_HEADER_BYTES)
            for file in file_names
            if file[0] not in "_."
        )
        if sample := next(filter(str.strip, samples), None):
            paths_by_headers.setdefault(
                tuple(next(filter(None, csv.reader(StringIO(sample, newline=""))))), []
            ).append(path)
    sheet_name = recode(SHEET_PARTITION_COLUMN, names_by_digest, sheet_name)
    sheet_dfs = [
        _read_sheet_files(spark, folder, paths, headers, sheet_name)
        for headers, paths in paths_by_headers.items()
    ]
    return union_by_name(
        [
            SHEET_CSV.read(
                spark, [], dict.fromkeys((*LINE_COLUMNS, "_source_sheet"), "string")
            ),
            *sheet_dfs,
        ]
    )


def _read_sheet_files(
    spark: SparkSession,
    folder: str,
    paths: list[str],
    headers: Sequence[str],
    sheet_name: Column,
) -> DataFrame:
    column_names = [
        dict(zip(HEADERS, LINE_COLUMNS)).get(header, header) for header in headers
    ]
    reserved_names = {
        name.lower()
        for name in (
            *HEADERS,
            *LINE_COLUMNS,
            "_source_sheet",
            SHEET_PARTITION_COLUMN,
            "",
        )
    }
    if len({*map(str.lower, headers)}) < len(headers) or reserved_names & {
        *map(str.lower, {*headers} - {*HEADERS})
    }:
        raise TillstarError(
            f"The headers of {paths[0]} are empty, repeated or clash with known ones: {headers}."
        )
    csv_format = replace(
        SHEET_CSV, read_options={**SHEET_CSV.read_options, "basePath": folder}
    )
    raw_df = csv_format.read(
        spark, paths, dict.fromkeys((*headers, SHEET_PARTITION_COLUMN), "string")
    )
    return raw_df.withColumn(SHEET_PARTITION_COLUMN, sheet_name).toDF(
        *column_names, "_source_sheet"
    )


def type_cells(df: DataFrame) -> DataFrame:
    """Parse the numeric and timestamp columns. Empty and unparseable values become null; no rows are dropped."""
    trimmed_df = df.withColumns(
        {name: strip(name) for name in (*_NUMERIC_COLUMNS, "invoice_date")}
    )
    parsed_df = trimmed_df.withColumns(
        {name: parsing.parse_number(name) for name in _NUMERIC_COLUMNS}
    )
    typed_columns = alias_exprs_once(
        quantity=parsing.truncate_to_bigint("quantity"),
        invoice_date=parsing.parse_timestamp(F.col("invoice_date")),
        price=F.col("price").try_cast(PRICE),
        customer_id=parsing.truncate_to_bigint("customer_id"),
    )
    text_columns = alias_exprs(
        **{name: f"nullif({name}, '')" for name in _TEXT_COLUMNS}
    )
    extra_columns = [
        quote_identifier(name) for name in df.columns if name not in LINE_COLUMNS
    ]
    return parsed_df.select(*text_columns, typed_columns, *extra_columns).select(
        *LINE_COLUMNS, *extra_columns
    )


def first_rows_per_sheet(sheet_rows: DataFrame, rows_per_sheet: int) -> DataFrame:
    """Return each sheet's first rows by the unique ``row_id``, numbered in ``sheet_row_no``; 0 means all rows.

    For small limits, only files overlapping the required ``row_id`` ranges are read in full. Larger limits use a
    distributed sort to avoid shuffling a whole sheet into one task.
    """
    if rows_per_sheet < 0:
        raise ValueError("rows_per_sheet must not be negative.")
    if 0 < rows_per_sheet <= _SMALL_LIMIT_THRESHOLD:
        row_number_expr = "row_number() OVER (PARTITION BY _source_sheet ORDER BY row_id) AS sheet_row_no"
        numbered_df = sheet_rows.filter(
            _build_head_predicate(sheet_rows, rows_per_sheet)
        ).selectExpr("*", row_number_expr)
    else:
        numbered_df = SortedRows(
            sheet_rows, ["row_id"], groups=["_source_sheet"]
        ).running_sums(sheet_row_no="1")
    limited_df = (
        numbered_df.filter(f"sheet_row_no <= {rows_per_sheet}")
        if rows_per_sheet
        else numbered_df
    )
    return limited_df.select(
        "row_id", F.col("sheet_row_no").cast("bigint"), *LINE_COLUMNS, "_source_sheet"
    )


def _build_head_predicate(sheet_rows: DataFrame, rows_per_sheet: int) -> str:
    """Build a SQL predicate with one ``row_id`` range covering each sheet's first rows, using counts per ID block."""
    block_stats_df = sheet_rows.groupBy(
        "_source_sheet", *alias_exprs(block="row_id >> 10")
    ).agg(*alias_exprs(size="count(*)", low="min(row_id)", high="max(row_id)"))
    sheet_window = "OVER (PARTITION BY _source_sheet ORDER BY block)"
    first_blocks_df = block_stats_df.selectExpr(
        "*", f"row_number() {sheet_window} AS place"
    ).filter(f"place <= {rows_per_sheet}")
    required_blocks_df = first_blocks_df.selectExpr(
        "*", f"sum(size) {sheet_window} - size AS before"
    ).filter(f"before < {rows_per_sheet}")
    ranges = (
        required_blocks_df.groupBy("_source_sheet")
        .agg(F.min("low"), F.max("high"))
        .collect()
    )
    return (
        " OR ".join(f"row_id >= {low} AND row_id <= {high}" for _, low, high in ranges)
        or "false"
    )
