"""Tests for publishing, upserts and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from tests.support import collect_sorted_rows
from tidewell.operators.frames import from_rows
from tidewell.operators.graphs import connected_components
from tidewell.storage import scratch, store
from tidewell.storage.store import ConcurrentWriteError, Store, save

SCHEMA = "key INT, value STRING"


def make_key_value_df(spark, *rows):
    return from_rows(spark, rows, SCHEMA).coalesce(1)


def test_writes_are_invisible_until_published(spark, path):
    writer = Store(spark, path)
    writer.append("one", make_key_value_df(spark, (1, "a")))
    writer.state["mark"] = 7
    assert "one" not in Store(spark, path)

    writer.publish()
    reader = Store(spark, path)
    assert collect_sorted_rows(reader["one"].read()) == [(1, "a")]
    assert reader.state == {"mark": 7}


def test_readers_have_snapshot_isolation(spark, path):
    save(make_key_value_df(spark, (1, "old")), path, "one")
    old_snapshot = Store(spark, path)["one"]
    save(make_key_value_df(spark, (2, "new")), path, "one")

    assert collect_sorted_rows(old_snapshot.read()) == [(1, "old")]
    assert collect_sorted_rows(Store(spark, path)["one"].read()) == [(2, "new")]
    assert Store(spark, path).unused_paths() == [f"{path}/{old_snapshot.folders[0]}"]


@pytest.mark.parametrize(("version", "winner"), [((), "a"), (["value"], "b")])
def test_read_by_key_and_read_apply_upserts_identically(spark, path, version, winner):
    table = Store(spark, path)
    table.declare("one", StructType.fromDDL(SCHEMA), ["key"], version)
    table.append("one", make_key_value_df(spark, (None, "b"), (1, "b"), (2, None)))
    table.append("one", make_key_value_df(spark, (None, "a"), (1, "a")))
    table.append("one", make_key_value_df(spark))

    expected = [(None, winner), (1, winner), (2, None)]
    assert (
        collect_sorted_rows(table["one"].read_by_key())
        == collect_sorted_rows(table["one"].read())
        == expected
    )


def test_second_concurrent_writer_fails_to_publish(spark, path):
    first_writer = Store(spark, path)
    second_writer = Store(spark, path)
    first_writer.state["by"], second_writer.state["by"] = "fast", "slow"
    first_writer.publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.publish()
    assert Store(spark, path).state == {"by": "fast"}


def test_append_rejects_schema_mismatch(spark, path):
    table = Store(spark, path)
    table.declare("one", StructType.fromDDL(SCHEMA))
    with pytest.raises(ValueError, match="value:string"):
        table.append("one", from_rows(spark, [(1, 2)], "key INT, value INT"))


def test_small_upserts_are_compacted_without_rewriting_base_data(
    spark, path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_FOLDERS", 2)
    table = Store(spark, path)
    table.declare("one", StructType.fromDDL(SCHEMA), keys=["key"])
    expected = {key: f"bulk {key}" for key in range(5000)}
    table.append("one", make_key_value_df(spark, *expected.items()))
    base_folder = table["one"].folders[0]

    for upserts in ({0: "a", -1: "a"}, {0: "b"}, {1: "c", -1: "c"}):
        table.append("one", make_key_value_df(spark, *upserts.items()))
        table.publish()
        expected |= upserts

    published = Store(spark, path)["one"]
    assert dict(published.read().collect()) == expected
    assert len(published.folders) == 2
    assert published.folders[0] == base_folder


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, count = scratch.materialize_with_count(spark.range(5))
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY)).as_uri()
    assert count == 5
    assert {
        file.startswith(checkpoint_uri) for file in materialized_df.inputFiles()
    } == {True}


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_spark = Mock(conf={})
    cluster_spark.sparkContext = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.new_scratch_path(cluster_spark, "step")


def test_replaced_folders_are_purged_while_sibling_dataset_is_in_use(spark, path):
    table = Store(spark, path)
    for name in "ab":
        table.declare(name, StructType.fromDDL(SCHEMA), keys=["key"])
    for rows in ([(1, "a"), (2, "b")], [(1, "a")]):
        table.append_routed(
            make_key_value_df(spark, *rows).selectExpr("*", f"value AS {store.ROUTE}"),
            "ab",
        )
    replaced_paths = sorted(f"{path}/{folder}" for folder in table["a"].folders)
    table.compact("a")
    table.publish()

    unused_paths = table.unused_paths()
    assert len(unused_paths) == 2 and all(
        map(str.startswith, replaced_paths, unused_paths)
    )
    assert Store(spark, path).purge() == unused_paths
    assert table.purge() == []
    assert [collect_sorted_rows(table[name].read()) for name in "ab"] == [
        [(1, "a")],
        [(2, "b")],
    ]


def test_store_loads_latest_commit(spark, path):
    table = Store(spark, path)
    for commit_no in range(1, 20):
        table.publish()
        assert Store(spark, path).commit_no == commit_no


def test_releasing_intermediate_results_deletes_scratch_files(spark, path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: path)
    materialized_df = scratch.materialize(spark.range(3))
    with scratch.releasing_steps():
        edges = spark.range(0, 300, numPartitions=4).selectExpr(
            "id AS a", "id + 1 AS b"
        )
        assert connected_components(edges).select("component").distinct().count() == 1
        assert len(list(Path(path).rglob("step-*"))) == 2
    scratch.release(materialized_df.select("id"))
    assert materialized_df.count() == 3
    scratch.release(materialized_df)
    assert not list(Path(path).rglob("step-*"))


def test_materialize_result_cleans_up_only_its_own_intermediates(
    spark, path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: path)
    other_thread_dfs = []

    def build_doubled_ids(size: int):
        with ThreadPoolExecutor() as pool:
            other_thread_dfs.append(
                pool.submit(scratch.materialize, spark.range(5)).result()
            )
        ids_df = scratch.materialize_result(
            lambda: scratch.materialize(spark.range(size))
        )
        return ids_df.selectExpr("2 * id AS id")

    def materialize_then_fail():
        scratch.materialize(spark.range(3))
        raise ValueError("made up for the test")

    result = scratch.materialize_result(build_doubled_ids, 2)
    with pytest.raises(ValueError, match="made up"):
        scratch.materialize_result(materialize_then_fail)
    assert (
        collect_sorted_rows(result) == [(0,), (2,)] and other_thread_dfs[0].count() == 5
    )
    assert len(list(Path(path).rglob("step-*"))) == 2
