import gzip
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text, run_reference_query, table, write_corpus
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_records,
    collect_records,
    settings,
    values,
)
from tillstar.llm import queries
from tillstar.llm.warc_reader import DamagedArchiveError, read_archives
from tillstar.llm.warc_writer import write_archives


def record(block, length=None):
    """Build a synthetic WARC record, optionally overriding its Content-Length."""
    content_length = len(block) if length is None else length
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:\r\n %d\r\n\r\n%b\r\n\r\n"
        % (content_length, block)
    )


# Payloads containing entire archives, a nested record that ends exactly where the outer one does, and bare magic bytes.
BLOCKS = [
    b"plain",
    b"".join(record(b"quoted %d" % i) for i in range(30)),
    record(b"tail")[:-4],
    b"",
    b"WARC/1.1\r\n" * 50 + record(b"", 10**12),
    gzip.compress(record(b"zipped")) * 9 + bytes(range(256)),
    *(b"filler %d" % i for i in range(25)),
]


@pytest.mark.parametrize("split_bytes", [150, 10**6])
def test_reads_only_top_level_records_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    (tmp_path / "plain one.warc").write_bytes(b"".join(map(record, BLOCKS)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in BLOCKS)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block)) for block in BLOCKS)
    )
    (tmp_path / "empty.warc").touch()
    assert Counter(
        values(read_archives(spark, str(tmp_path), split_bytes), "payload")
    ) == Counter(3 * BLOCKS)


def test_damaged_archive_raises_unless_allowed(spark, tmp_path):
    # The third record is deliberately corrupted for the test.
    (tmp_path / "cut.warc").write_bytes(
        record(b"a") + record(b"b") + record(b"c", 7) + record(b"d")
    )
    with pytest.raises(DamagedArchiveError, match=f"byte {2 * len(record(b'a'))} of"):
        read_archives(spark, str(tmp_path))
    assert values(
        read_archives(spark, str(tmp_path), allow_damaged=True), "payload"
    ) == [b"a", b"b"]


def test_edge_case_pages_round_trip(spark, tmp_path):
    min_dedup_payload = "é" * 50
    nested_archive = BLOCKS[1].decode()
    responses = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        min_dedup_payload,
        nested_archive,
        "\x00\r\n\r\n",
        generate_text(1, 300_000),
    ]
    expected = [
        (page_id, html, None)
        for page_id, html in [
            *enumerate(responses),
            (4, min_dedup_payload),
            (None, nested_archive),
        ]
    ]
    expected += [
        (20, min_dedup_payload, 4),
        (20, min_dedup_payload, 4),
        *((page_id, nested_archive, 5) for page_id in range(30, 60)),
    ]
    urls = [None, "", "http://example.com/é\r\nContent-Length: 0\r\n\r\n"]
    pages = [
        (page_id, urls[i % 3], html) for i, (page_id, html, _) in enumerate(expected)
    ]
    with settings(spark, LARGE_DATA_CONF):
        actual = values(
            queries.warc_round_trip(spark, write_corpus(tmp_path, pages=pages))
        )
    assert Counter(actual) == Counter(
        (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, html, original_id in expected
        for payload in [(html or "").encode()]
    )


def test_deduplicates_payloads_despite_column_name_collisions(spark, tmp_path):
    html = generate_text(2, 100)
    pages = table(
        spark,
        "pages",
        [(page_id, f"http://example.com/{page_id}", html) for page_id in (3, -1, 2)],
    )
    write_archives(
        pages.withColumns({name: F.lit(0) for name in ("digest", "size", "key")}),
        str(tmp_path / "out"),
    )
    actual = read_archives(spark, str(tmp_path / "out")).selectExpr(
        "headers['warc-target-uri'] AS url", "payload"
    )
    assert values(actual) == [
        (f"http://example.com/{n}", html.encode() if n < 0 else b"") for n in (-1, 2, 3)
    ]


def test_sample_pages_round_trip_matches_reference_query(spark, medium_shop):
    expected = run_reference_query("warc_round_trip", medium_shop)
    assert_same_records(
        collect_records(queries.warc_round_trip(spark, medium_shop)), expected
    )
