"""Streams give the batch result whatever the arrival order, batch boundaries and restarts."""

import os
import time
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_shop import write_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_records,
    collect_records,
    spec_records,
    values,
)
from tillstar.errors import MissingInputError
from tillstar.schemas import INPUT_TABLES
from tillstar.sources.inputs import stream_files, stream_table
from tillstar.sources.store import Store
from tillstar.streaming import deliveries, marts, queries

SOURCES = {
    queries.stream_clean_ingest: "daily_feed",
    queries.stream_feed_quality: "daily_feed",
    queries.stream_invoice_totals: "daily_feed",
    queries.stream_revenue_monthly: "wh_sales",
    queries.stream_dashboard_cube: "wh_sales",
    queries.stream_customer_rfm: "wh_sales",
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("shop"), seed=3)


@pytest.mark.parametrize("query", SOURCES)
def test_shuffled_rows_in_backdated_files_and_a_replay_give_the_batch_result(
    spark, shop, tmp_path, monkeypatch, query
):
    arriving = tmp_path / "in" / f"{SOURCES[query]}.parquet"
    arriving.mkdir(parents=True)
    for name in ("wh_products.parquet", "wh_countries.parquet"):
        (tmp_path / "in" / name).write_bytes(Path(shop, name).read_bytes())
    rows = pq.read_table(Path(shop, arriving.name))
    order = Random(5).sample(range(len(rows)), len(rows))
    publish = Store._publish

    def deliver(part):
        pq.write_table(rows.take(order[part::3]), arriving / f"{part}.parquet")
        os.utime(arriving / f"{part}.parquet", (time.time() - part * 30 * 86_400,) * 2)
        return query(spark, str(tmp_path / "in"), tmp_path / "out")

    def stop_right_after_publishing(store, draft):
        publish(store, draft)
        raise RuntimeError("stopped")

    deliver(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Store, "_publish", stop_right_after_publishing)
        deliver(1)
    assert_same_records(collect_records(deliver(2)), spec_records(query.__name__, shop))


def test_a_batch_that_fails_half_way_is_applied_once_on_restart(spark, store, tmp_path):
    pq.write_table(arrow_table("wh_sales", [{}, {}]), tmp_path / "lines.parquet")
    source = stream_files(
        spark, str(tmp_path / "lines.parquet"), INPUT_TABLES["wh_sales"]
    )

    def stop_before_publishing(draft, batch):
        marts.CUSTOMER_RFM.apply(draft, batch)
        raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(marts.CUSTOMER_RFM, apply=stop_before_publishing).catch_up(
            source, store
        )
    assert values(
        marts.CUSTOMER_RFM.catch_up(source, store), "frequency", "monetary"
    ) == [(1, 2)]


def test_a_stream_that_lost_its_progress_is_refused_rather_than_skipping_batches(
    spark, store, shop
):
    with store.update() as draft:
        draft.notes["batch_id"] = 5
    with pytest.raises(MissingInputError, match="progress"):
        marts.CUSTOMER_RFM.start(stream_table(spark, shop, "wh_sales"), store)


def test_a_running_job_picks_up_new_files(spark, store, tmp_path):
    (tmp_path / "feed").mkdir()
    source = stream_files(spark, str(tmp_path / "feed"), INPUT_TABLES["daily_feed"])
    job = deliveries.INVOICE_TOTALS
    assert job.catch_up(source, store).collect() == []
    running = job.start(source, store, every="100 milliseconds")
    try:
        for day, quantity in (("02", 5), ("03", 0)):
            rows = arrow_table(
                "daily_feed", [dict(quantity=quantity, _loaded_at=f"2021-03-{day}")]
            )
            pq.write_table(rows, tmp_path / "upload.parquet")
            (tmp_path / "upload.parquet").rename(tmp_path / "feed" / f"{day}.parquet")
            running.processAllAvailable()
            assert values(job.result(store.current()), "units") == [quantity]
    finally:
        running.stop()
