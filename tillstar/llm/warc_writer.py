"""Write web pages as WARC 1.1 archives with payload deduplication."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.lookup import lookup
from tillstar.sources.scratch import staged

MIN_REVISIT_BYTES = 100

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new ``output_dir``, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: pages with the smallest ID become ``response`` records, and the rest become
    ``revisit`` records that reference that ID and contain only the HTTP headers. A page with a null ID is always a
    response, duplicate rows produce duplicate records, a null URL omits ``WARC-Target-URI``, and line breaks in a URL
    are percent-encoded. Other columns are ignored.

    Only digests are compared across tasks. Spark commits the files, so task retries do not duplicate output.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit(""))
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    candidates_df = hashed_df.filter(F.col("size") >= min_revisit_bytes).drop("payload")
    with staged(candidates_df) as digests_df:
        originals_df = digests_df.groupBy("digest").agg(
            F.min("page_id").alias("original"), F.count("*").alias("copies")
        )
        duplicates_df = lookup(
            digests_df, originals_df.filter("copies > 1"), "digest", "inner"
        ).filter("page_id > original")
        with staged(duplicates_df) as revisits_df:
            join_key = F.struct("page_id", "digest").alias("key")
            responses_df = hashed_df.select("*", join_key).join(
                revisits_df.select(join_key), "key", "anti"
            )
            revisit_fields = {
                "WARC-Refers-To": _record_id(F.col("original")),
                "WARC-Profile": F.lit(_REVISIT_PROFILE),
            }
            records_df = responses_df.select(
                _format_record("response", warc_date, F.col("payload"), {})
            ).union(
                revisits_df.select(
                    _format_record("revisit", warc_date, F.lit(""), revisit_fields)
                )
            )
            records_df.write.text(output_dir, lineSep=2 * _LINE_END)


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID written by ``write_archives``. Other record IDs yield null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id: Column) -> Column:
    return F.format_string(
        "<urn:page:%s:%s>", page_id.cast("string"), F.substring("digest", 1, 16)
    )


def _format_record(
    record_type: str, warc_date: str, payload: Column, extra_fields: dict[str, Column]
) -> Column:
    """Format a WARC record without its two trailing CRLFs."""
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        **extra_fields,
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    return F.concat(
        _format_header("WARC/1.1", warc_fields), http_header, payload
    ).alias("record")


def _format_header(start_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_LINE_END, F.lit(start_line), *lines, F.lit(_LINE_END))
