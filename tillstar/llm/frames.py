"""Column expressions and DataFrame transformations shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and malformed UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Return a null-safe struct join key whose text hash distinguishes rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would recompute it for each array element."""
    return F.transform(F.array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def left_join_column(
    docs: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join column ``name`` from ``lookup_df``, which must be unique on ``key``. Unmatched rows get null."""
    key_name = unique_column_name(docs, "key")
    lookup_df = lookup_df.select(F.col("key").alias(key_name), name)
    return (
        docs.drop(name)
        .withColumn(key_name, key)
        .join(lookup_df, key_name, "left")
        .drop(key_name)
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. Using ``explode`` prevents downstream filters from recomputing the struct."""
    temp_name = unique_column_name(df, "fields")
    with_struct = df.select("*", F.explode(F.array(struct)).alias(temp_name))
    return with_struct.withColumns(
        {
            name: F.col(temp_name)[name]
            for name in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)
