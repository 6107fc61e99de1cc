"""Tests for the output store: atomic versions, monthly partitions, upserts and lossless file formats."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.awkward_shop import EDGE_CASE_TEXTS
from tests.support import count_scanned_rows, table, values
from tillstar.errors import ConcurrentWriteError, MissingInputError, TillstarError
from tillstar.operators.reshape import literal_rows
from tillstar.sources.formats import FORMATS
from tillstar.sources.scratch import CHECKPOINT_DIR_SETTING, get_scratch_dir, staged
from tillstar.sources.store import Workspace
from tillstar.sources.upserts import KeyedTable, append_sorted, append_new_rows


def days(spark, *rows):
    return literal_rows(spark, rows, {"day": "date", "n": "int"})


def test_failed_rebuild_preserves_previous_version(spark, store):
    with store.rebuild() as draft:
        draft.write("numbers", spark.range(2))
        draft.notes["run"] = 1
    with pytest.raises(RuntimeError), store.rebuild() as draft:
        draft.write("numbers", spark.range(5))
        raise RuntimeError("stopped")
    assert values(store.current().read("numbers")) == [0, 1]
    assert store.current().notes == {"run": 1}


def test_rebuild_replaces_tables_with_snapshot_isolation(spark, store):
    with store.rebuild() as first_draft:
        first_draft.write_all({"numbers": spark.range(2), "other": spark.range(1)})
    snapshot_df = store.current().read("numbers")
    with store.rebuild() as second_draft:
        second_draft.write("numbers", spark.range(7, 8))
    assert (values(snapshot_df), values(store.current().read("numbers"))) == (
        [0, 1],
        [7],
    )
    assert "other" not in store.current()
    assert store.unused_folders() == [f"{store.path}/{first_draft.run}"]


def test_second_concurrent_commit_is_rejected(store):
    with pytest.raises(
        ConcurrentWriteError
    ), store.update(), store.update() as inner_draft:
        inner_draft.notes["winner"] = True
    assert store.current().notes == {"winner": True}


def test_missing_tables_and_files_are_reported(spark, store):
    with pytest.raises(MissingInputError, match="No complete table numbers"):
        store.current().read("numbers")
    with store.rebuild() as draft:
        draft.write("numbers", spark.range(1))
        draft.tables["numbers"]["folders"] = ["lost"]
    with pytest.raises(MissingInputError, match="Files of numbers are gone"):
        store.current().read("numbers")


def test_partition_overwrite_preserves_files_of_other_months(spark, store):
    with store.update() as draft:
        draft.write(
            "t",
            days(spark, ("2020-01-31", 1), ("2020-02-01", 2), ("2020-03-01", 3)),
            monthly_by="day",
        )
    january_files = store.current().read("t", months={202001}).inputFiles()
    with store.update() as draft:
        draft.append(
            "t",
            days(spark, ("2020-02-09", 4)),
            monthly_by="day",
            replacing={202002, 202003},
        )
    assert values(store.current().read("t"), "n") == [1, 4]
    assert values(draft.added("t"), "n") == [4]
    assert store.current().read("t", months={202001}).inputFiles() == january_files
    assert [folder[-6:] for folder in store.unused_folders()] == ["202002", "202003"]


def test_upsert_replaces_all_rows_per_key_and_compacts(spark, store):
    target, expected = KeyedTable("t", key=["key"], max_writes=3), {}
    for batch in ({1: [1, 2], 2: [3]}, {1: [4]}, {3: [5]}, {2: [6, 7]}, {1: [8]}):
        rows = [(key, n) for key, numbers in batch.items() for n in numbers]
        with store.update() as draft:
            target.upsert(draft, literal_rows(spark, rows, {"key": "int", "n": "int"}))
        expected |= batch
        assert values(target.read(store.current())) == [
            (key, n) for key in sorted(expected) for n in expected[key]
        ]
        assert len(store.current().folders("t")) <= 3


@pytest.mark.parametrize(
    "key",
    [
        "id",
        "concat(IF(id % 9 = 0, 'C', ''), id)",
        "date_add(DATE '1900-01-01', int(id))",
    ],
)
def test_sparse_key_lookup_scans_small_fraction_of_table(spark, store, key):
    target = KeyedTable("t", key=["key"])
    df = spark.range(200_000).selectExpr(f"{key} AS key", "id")
    with store.update() as draft:
        target.upsert(draft, df.repartition(5))
    matched_df = target.read(
        store.current(),
        keys_of=df.filter("id IN (9, 70000) OR id >= 199500").checkpoint(),
    )
    assert values(matched_df, "id") == [9, 70_000, *range(199_500, 200_000)]
    assert count_scanned_rows(matched_df) < 15_000


def test_small_appends_are_compacted_without_rewriting_large_initial_batch(
    spark, store
):
    for batch_index, batch_df in enumerate(
        [spark.range(50_000), *(spark.range(-n - 1, -n) for n in range(6))]
    ):
        with store.update() as draft:
            append_sorted(draft, "t", batch_df, near="id", max_folders=3)
        assert (
            draft.added("t").count() == batch_df.count()
            and draft.read("t").count() == 50_000 + batch_index
        )
        assert len(draft.folders("t")) <= 3 and draft.folders("t")[0] == store.version(
            1
        ).location("t")


@pytest.mark.parametrize("by_month", [False, True])
def test_append_new_rows_skips_duplicates(spark, store, by_month):
    initial_rows = [("2020-01-01", 1), ("2020-02-01", None), ("2020-02-01", None)]
    for rows in (
        initial_rows,
        [("2020-02-01", None), ("2020-02-01", 1), ("2020-03-01", 2)],
    ):
        with store.update() as draft:
            append_new_rows(
                draft, "t", days(spark, *rows), near="day", by_month=by_month
            )
    assert values(draft.added("t"), "n") == [1, 2]
    assert values(store.current().read("t"), "n") == [None, 1, 1, 2]


@pytest.mark.parametrize("name", FORMATS)
def test_formats_round_trip_edge_case_values_and_nulls(spark, store, name):
    text_rows = [
        dict(invoice=text, description=text, _source_sheet=text)
        for text in EDGE_CASE_TEXTS
    ]
    edge_row = dict(
        quantity=2**63 - 1,
        price="99999999.9999",
        invoice_date="2018-11-04 00:15:00.000001",
        customer_id=None,
    )
    df = table(spark, "raw_sales", [*text_rows, edge_row])
    with store.rebuild() as draft:
        draft.write("t", df, FORMATS[name])
    assert store.current().read("t").dtypes == df.dtypes
    assert values(store.current().read("t")) == values(df)


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert path.is_relative_to(spark.conf.get(CHECKPOINT_DIR_SETTING))
    assert not path.exists()


def test_workspaces_default_to_unique_paths_under_checkpoint_dir(spark):
    first_path = Workspace(spark).path
    second_path = Workspace(spark).path
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(TillstarError, match=CHECKPOINT_DIR_SETTING):
        get_scratch_dir(cluster_session)
